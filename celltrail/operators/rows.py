"""Operators for filtering, deduplicating and replicating rows."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.functions.times import floor_div

#: Target number of distinct rows held in memory per task. This many events take under 200 MB.
ROWS_PER_TASK = 500_000


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return each key's greatest row by `order_by`, breaking ties on other columns left to right.

    Nulls rank lowest and strings compare by code point, so the result never depends on row order.
    This uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    `count_as` names an extra column holding the key's row count.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    count_cols = [F.col("_rows").alias(count_as)] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_by, *other_cols)).alias("_row"),
            F.count("*").alias("_rows"),
        )
        .select(*keys, "_row.*", "_rows")
        .select(*df.columns, *count_cols)
    )


def frequent_items(column: str, min_share: float) -> Column:
    """Return an aggregate expression listing non-null values with a share of at least `min_share`.

    Each entry has an `item` and an estimated `count`. Only a sketch is shuffled. Its error is at
    most `min_share` / 8, so there are no false negatives, but values with as little as three
    quarters of `min_share` may be included.
    """
    top_k = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(top_k), F.lit(16 * top_k)
    )
    min_count = F.count(column) * (min_share * 7 / 8)
    return F.filter(
        sketch, lambda entry: entry.item.isNotNull() & (entry["count"] >= min_count)
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `frequent_items`, with `estimated_rows` and the group's `total_rows`."""
    return (
        filter_not_null(df, column)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("total_rows"),
            frequent_items(column, min_share).alias("_top"),
        )
        .select(
            *group_by, "total_rows", F.inline("_top").alias(column, "estimated_rows")
        )
        .select(*group_by, column, "total_rows", "estimated_rows")
    )


def is_heavily_duplicated(df: DataFrame, min_share: float = 0.001) -> Column:
    """Return a non-null predicate for rows whose duplicates make up at least `min_share` of `df`.

    Building the sketch costs one scan. False positives are possible, so use the predicate to choose
    how a row is processed, never to determine the result.
    """
    row_hash = F.xxhash64(*df.columns)
    heavy_hitters = find_heavy_hitters(
        df.select(row_hash.alias("digest")), "digest", min_share
    )
    return row_hash.isin(
        [row.digest for row in heavy_hitters.filter("estimated_rows > 1").collect()]
    )


def find_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing`, using null-safe equality.

    Map-side deduplication would make each scan task hold all its input in memory for almost no
    gain. So only heavily duplicated rows are deduplicated before the shuffle, and all rows are then
    compared with a partition count sized to the row count.
    """
    tagged = existing.select(*df.columns, F.lit(True).alias("_seen"))
    min_partitions = math.ceil(union_by_name(df, tagged).count() / ROWS_PER_TASK)
    n_partitions = max(min_partitions, df.sparkSession.sparkContext.defaultParallelism)
    is_hot = is_heavily_duplicated(df)
    return (
        union_by_name(df.filter(~is_hot), df.filter(is_hot).distinct(), tagged)
        .repartition(n_partitions, *df.columns)
        .groupBy(*df.columns)
        .agg(F.count("_seen").alias("_seen"))
        .filter(F.col("_seen") == 0)
        .drop("_seen")
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Large counts are split into chunks and rebalanced across the cluster, so no single array or
    task has to hold all copies of a row.
    """
    count = F.col(count_col)
    chunks = (
        df.filter(count > 0)
        .withColumn(
            "_chunk", F.explode(F.sequence(F.lit(0), floor_div(count - 1, chunk)))
        )
        .hint("rebalance", *df.columns, "_chunk")
    )
    n_copies = F.least(count - F.col("_chunk") * chunk, F.lit(chunk))
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies))).drop(
        count_col, "_chunk", "_copy"
    )
