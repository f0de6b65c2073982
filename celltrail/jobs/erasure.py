"""Process erasure requests: delete a subscriber's rows and mask their number in others' calls."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.calls import is_incoming, partition_path
from celltrail.functions.phones import is_non_empty, number_in
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.schemas import LONG, TEXT, build_schema
from celltrail.scratch import materialise, workspace
from celltrail.settings import Settings
from celltrail.sinks.tables import (
    Partition,
    PartitionedTable,
    Table,
    list_tables,
    open_table,
)
from celltrail.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PHONE_COLUMNS = ("msisdn", "subscriber", "to_phone_enc", "from_phone_enc")
_AUDIT_KEYS = ("table_name", "partition_path")
_BEFORE = ("rows_before", "rows_deleted", "rows_masked")
_AFTER = ("rows_after", "numbers_after")
_AUDIT_SCHEMA = build_schema(
    **dict.fromkeys(_AUDIT_KEYS, TEXT),
    **dict.fromkeys((*_BEFORE, *_AFTER), LONG),
    run_id=TEXT,
)


def _get_phone_columns(table: Table) -> list[str]:
    return [name for name in _PHONE_COLUMNS if name in table.schema.names]


def _audit_key_columns(table: Table) -> list[Column]:
    """Return audit keys. Quarantined rows count under their main table and partition, if any."""
    if "part_date" in table.schema.names:
        path = F.when(is_non_empty("part_date"), partition_path())
    else:
        label = F.col("date_hour") if "date_hour" in table.schema.names else F.lit("")
        path = F.nullif(label, F.lit(""))
    name = F.lit(table.name.removesuffix("_quarantine"))
    return [name.alias("table_name"), path.alias("partition_path")]


def _apply_erasure(
    table: PartitionedTable,
    numbers: DataFrame,
    partitions: list[Partition] | None = None,
) -> DataFrame:
    """Return the table's rows with requested numbers nulled, plus `deleted` and `masked` flags."""
    df = table.read(partitions)
    matches = {
        phone_col: F.isnotnull(f"{phone_col}_asked")
        for phone_col in _get_phone_columns(table)
    }
    for phone_col in matches:
        request_col = f"{phone_col}_asked"
        df = df.join(
            numbers.toDF(request_col),
            number_in(phone_col) == F.col(request_col),
            "left",
        )
    any_match = is_deleted = F.array_max(F.array(*matches.values()))
    if "call_type" in table.schema.names:
        is_deleted = F.when(is_incoming(), matches["to_phone_enc"]).otherwise(
            matches["from_phone_enc"]
        )
    masked_cols = {
        phone_col: F.when(~is_match, F.col(phone_col))
        for phone_col, is_match in matches.items()
    }
    return df.withColumns(
        {**masked_cols, "deleted": is_deleted, "masked": any_match & ~is_deleted}
    )


def _counts_before(table: PartitionedTable, numbers: DataFrame) -> DataFrame:
    """Return pre-erasure counts by audit key and physical partition (column `in_<table name>`)."""
    counts = F.count("*"), F.count_if("deleted"), F.count_if("masked")
    return (
        _apply_erasure(table, numbers)
        .groupBy(*_audit_key_columns(table), *table.partition_by)
        .agg(*(count.alias(name) for count, name in zip(counts, _BEFORE, strict=True)))
        .select(
            *_AUDIT_KEYS,
            *_BEFORE,
            F.struct(*table.partition_by).alias(f"in_{table.name}"),
        )
    )


def _get_affected_partitions(
    table: PartitionedTable, counts_before: DataFrame
) -> list[Partition]:
    """Return the table's partitions with a requested number, given all tables' `_counts_before`."""
    partition_col = f"in_{table.name}"
    affected_df = filter_not_null(counts_before, partition_col).filter(
        "rows_deleted > 0 OR rows_masked > 0"
    )
    return table.partitions_of(affected_df.select(f"{partition_col}.*"))


def _counts_after(tables: list[PartitionedTable]) -> DataFrame:
    def explode_numbers(table: PartitionedTable) -> DataFrame:
        numbers = F.posexplode(
            F.array(*map(number_in, _get_phone_columns(table)))
        ).alias("nth", "number")
        return table.read().select(*_audit_key_columns(table), numbers)

    counts = F.count_if(F.col("nth") == 0), F.count_distinct("number")
    return (
        union_by_name(*map(explode_numbers, tables))
        .groupBy(*_AUDIT_KEYS)
        .agg(*counts)
        .toDF(*_AUDIT_KEYS, *_AFTER)
    )


def _add_audit_counts(
    audit_table: PartitionedTable, run_id: str, step: str, counts: DataFrame
) -> None:
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in (*_BEFORE, *_AFTER))
    totals_df = (
        union_by_name(audit_table.read([(run_id,)]), counts)
        .groupBy(*_AUDIT_KEYS)
        .agg(*totals)
    )
    audit_table.rewrite(
        totals_df.withColumn("run_id", F.lit(run_id)), [(run_id,)], f"{run_id}-{step}"
    )


def _tables_with_phones(warehouse: Warehouse) -> list[PartitionedTable]:
    tables = [open_table(warehouse, name) for name in list_tables(warehouse)]
    for table in filter(_get_phone_columns, tables):
        if not isinstance(table, PartitionedTable):
            logger.warning(
                "%s is not erased: make it again from erased input", table.sql_name
            )
        elif any(warehouse.folder.names_in(f"_staging/{table.name}")):
            logger.warning(
                "%s: remove what stopped runs have left in _staging", table.sql_name
            )
    return [
        table
        for table in tables
        if _get_phone_columns(table) and isinstance(table, PartitionedTable)
    ]


def erase_numbers(
    warehouse: Warehouse, requests: DataFrame, run_id: str
) -> PartitionedTable:
    """Erase each `phone` in `requests`, in any format, from a warehouse's partitioned tables.

    This includes quarantine and detection tables. Only partitions containing a requested number
    are rewritten. The returned audit table `erasures` holds counts but no phone numbers. Reuse the
    `run_id` to resume an interrupted run; each new request list needs a new one.
    """
    audit_table = PartitionedTable(warehouse, "erasures", _AUDIT_SCHEMA, ["run_id"])
    if not (tables := _tables_with_phones(warehouse)):
        return audit_table
    with workspace(warehouse.spark):
        numbers = requests.select(number_in("phone").alias("number"))
        numbers = materialise(filter_not_null(numbers, "number").distinct())
        counts_before = materialise(
            union_by_name(*(_counts_before(table, numbers) for table in tables))
        )
        _add_audit_counts(audit_table, run_id, "before", counts_before)
        for table in tables:
            if affected_partitions := _get_affected_partitions(table, counts_before):
                retained_df = _apply_erasure(
                    table, numbers, affected_partitions
                ).filter(~F.col("deleted"))
                table.rewrite(
                    retained_df.select(*table.schema.names),
                    affected_partitions,
                    f"erase-{run_id}",
                )
    _add_audit_counts(audit_table, run_id, "after", _counts_after(tables))
    return audit_table


def erase_requested(
    spark: SparkSession, settings: Settings, requests: str, run_id: str
) -> PartitionedTable:
    """Erase the subscribers listed in the `phone` column of the Parquet files at `requests`."""
    return erase_numbers(
        settings.open_warehouse(spark), spark.read.parquet(requests), run_id
    )
