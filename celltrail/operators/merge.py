"""Upsert a batch of rows into existing data by key."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import greatest_per_key
from celltrail.schemas import SchemaError
from celltrail.scratch import materialise


class ConflictPolicy(StrEnum):
    """Which row to keep when a batch key already exists in the target."""

    INCOMING = "incoming"
    NEWEST = "newest"


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    policy: ConflictPolicy = ConflictPolicy.INCOMING,
    measure_batch: bool = False,
) -> DataFrame:
    """Upsert `batch` into `target`, leaving one row per batch key and other keys unchanged.

    The batch is deduplicated by keeping each key's greatest row by `order_by`. With
    `ConflictPolicy.INCOMING` that row replaces the existing rows; with `ConflictPolicy.NEWEST` an
    existing row with a greater `order_by` value is kept instead. Keys must not be null.

    Only the batch's keys are joined to the target, so a small batch does not shuffle the target.
    Spark cannot tell that a batch is small when it is a filter over a large feed. `measure_batch`
    materialises the deduplicated batch first, which gives the planner its actual size.
    """
    missing = [
        name
        for name in (*keys, *order_by, *target.columns)
        if name not in batch.columns
    ]
    if missing:
        raise SchemaError(
            f"the batch lacks columns: {', '.join(dict.fromkeys(missing))}"
        )
    latest = greatest_per_key(batch.select(*target.columns), keys, order_by)
    if measure_batch:
        latest = materialise(latest)
    batch_keys = latest.select(*keys)

    if policy == ConflictPolicy.NEWEST:
        matched = lookup_join(target, batch_keys, keys, "left_semi").withColumn(
            "_incoming", F.lit(False)
        )
        candidates = latest.withColumn("_incoming", F.lit(True)).unionByName(matched)
        latest = greatest_per_key(candidates, keys, [*order_by, "_incoming"]).drop(
            "_incoming"
        )
    return latest.unionByName(lookup_join(target, batch_keys, keys, "left_anti"))
