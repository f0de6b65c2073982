"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celltrail.schemas import ACTIVATE, DEACTIVATE, FEEDS, Feed

HOUR_5 = "2023-10-01-5"
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

_EVENT_TYPES = {"A": ACTIVATE, "D": DEACTIVATE, "R": "request"}
_SQL_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def make_call(call_id, start, end, phone, hour=5, **overrides) -> dict:
    """Build a call leg row, by default an outgoing leg in the 2023-10-01 partition."""
    return {
        "call_id": call_id,
        "start_ts": start,
        "end_call_ts": end,
        "from_phone_enc": phone,
        "call_type": "MO",
        "part_date": "2023-10-01",
        "part_hour": hour,
        **overrides,
    }


def make_events(phone, timeline: str, label=HOUR_5, **overrides) -> list[dict]:
    """Build event rows from `<type><cell>@<time>` tokens, e.g. "A1@98 R3@100 D5@199"."""
    rows = []
    for token in timeline.split():
        eci, time = map(int, token[1:].split("@"))
        row = {
            "event_id": _EVENT_TYPES[token[0]],
            "msisdn": phone,
            "eci": eci,
            "event_time": time,
        }
        rows.append({**row, "date_hour": label, **overrides})
    return rows


def _to_arrow_table(feed: Feed, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(feed.schema))


def make_feed_df(spark, feed: Feed, rows: list[dict]):
    """Create a DataFrame with the feed's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(feed, rows))


def make_df(spark, schema_ddl: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def write_feeds(folder, **rows_by_feed) -> str:
    """Append one Parquet file to each given feed in `folder`; create other missing feeds empty."""
    for feed in FEEDS:
        path = Path(folder) / f"{feed.name}.parquet"
        if feed.name in rows_by_feed or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            file = path / f"delivery-{len(list(path.iterdir()))}.parquet"
            pq.write_table(_to_arrow_table(feed, rows_by_feed.get(feed.name, [])), file)
    return str(folder)


def collect_rows(df, *columns) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted_values(df, column) -> list:
    """Collect one column's values in sorted order, nulls first."""
    return sorted((row[0] for row in df.select(column).collect()), key=_value_sort_key)


def get_physical_plan(df) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def side_table(table, suffix: str):
    """Read `<table>_<suffix>` by its catalog name, as a SQL user would."""
    return table.spark.table(f"{table.sql_name}_{suffix}")


def list_data_files(table, partition: str = "") -> set[Path]:
    """Return the Parquet files in a table or in one of its partition directories."""
    return set(Path(table.folder.path, partition).rglob("*.parquet"))


def _connect(folder):
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(folder) / f"{feed.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {feed.name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(folder, statement: str) -> list[tuple]:
    """Run a DuckDB query over the feeds in `folder` and return its rows."""
    return _connect(folder).execute(statement).fetchall()


def _value_sort_key(value):
    return (value is not None, value)


def _row_sort_key(row):
    return [_value_sort_key(value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def assert_matches_sql(df, folder, statement: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    connection = _connect(folder)
    connection.execute(f"CREATE TABLE wanted AS {statement}")
    sql_schema = connection.execute("DESCRIBE wanted").fetchall()
    expected_dtypes = [
        (name, _SQL_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"

    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(
        connection.execute("SELECT * FROM wanted").fetchall(), key=_row_sort_key
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    return len(actual)


@contextmanager
def stopped_at(owner, method: str, when=lambda *args: True):
    """Inject a failure at the first `method` call matching `when`, and assert the job raises it."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args)

    with patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
