"""Quarantine invalid rows so that no input row is silently dropped."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.functions.phones import is_non_empty
from celltrail.sinks.tables import Table


def _validate_rows(
    table: Table, df: DataFrame, commit: str, **reject_rules: Column
) -> DataFrame:
    """Quarantine rows matching any reject rule and return the rest. Rules must never yield null."""
    is_invalid = reduce(or_, reject_rules.values())
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reject_rules.items())
    )
    table.log("quarantine", commit, df.filter(is_invalid).withColumn("reason", reason))
    return df.filter(~is_invalid)


def validate_calls(table: Table, calls: DataFrame, commit: str) -> DataFrame:
    """Return legs with a key and partition values, and write the rest to `<table>_quarantine`."""
    missing_partition = ~is_non_empty("part_date") | F.isnull("part_hour")
    return _validate_rows(
        table,
        calls,
        commit,
        missing_key=F.isnull("call_id"),
        missing_partition=missing_partition,
    )


def validate_events(table: Table, events: DataFrame, commit: str) -> DataFrame:
    """Return events with an hour label, and write the rest to `<table>_quarantine`."""
    return _validate_rows(
        table, events, commit, missing_partition=~is_non_empty("date_hour")
    )
