"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_df

_SYLLABLES = "ka lo mi ren sto vu nap ter dil or be sha qui fen go ul".split()
_COMMON_WORDS = "the of and to a in is that it was".split()
_RARE_WORDS = sorted(
    {a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES}
)
VOCABULARY = _COMMON_WORDS + random.Random(0).sample(_RARE_WORDS, len(_RARE_WORDS))
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(VOCABULARY))))

#: Column names that operators use internally and must also tolerate in their input.
CONFLICTING_COLUMNS = """position variant start length ids bytes spans score verdict prefix_tokens node region
    row first count kind sequence_id offset quality target features kept part"""


def words(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` random words, split into sentences and paragraphs."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words(rng, num_words), separators)
    ).rstrip()


def generate_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Generate null, empty, blank, long and non-ASCII texts with null, duplicate and extreme ids."""
    rng = random.Random(seed)
    duplicate_text = generate_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, "Ünïcödé 漢字 😀\u00a0\u2028 \0 " * 9),
        (9006, generate_text(rng, 20_000)),
        (9007, "x" * 3_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9008, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, None),
        (-(2**63), generate_text(rng, 30)),
        (2**63 - 1, generate_text(rng, 30)),
    ]


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from `(doc_id, text)` pairs, adding `CONFLICTING_COLUMNS`."""
    extra_columns = [
        f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS.split(), "dotted.name")
    ]
    df = make_df(spark, "doc_id long, text string", rows)
    return df.repartition(num_partitions, "text").selectExpr("*", *extra_columns)


def write_table(folder, name: str, column_types: dict[str, str], rows) -> str:
    """Write tuples to `<name>.parquet` using the given Arrow column types."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        Path(folder, f"{name}.parquet"),
    )
    return str(folder)


def write_documents(folder, rows) -> str:
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
    }
    document_rows = [(doc_id, text, None, len(text or "")) for doc_id, text in rows]
    return write_table(folder, "documents", column_types, document_rows)


def stored(folder, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_sql_rows(folder, query: str) -> Counter:
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    return Counter(connection.execute(query).fetchall())
