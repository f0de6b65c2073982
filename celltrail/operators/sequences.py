"""Ordered per-key computations that avoid sorting an entire key in a single task.

A standard window puts all rows of a key in one partition. These operators split each key into
blocks and pass state between blocks through a few extra context rows. `block` must be an integer
that is non-decreasing in the sort order, such as the timestamp divided by a block length.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.times import HOUR, floor_div
from celltrail.operators.joins import keyed_bucket_id, lookup_join
from celltrail.operators.rows import filter_not_null, union_by_name

_BLOCK_COL = "_block"
_CONTEXT_COL = "_context"

#: Maps each output column name to its aggregate function and input expression.
_AggregateSpecs = Mapping[str, tuple[Callable[[Column | str], Column], Column]]


def time_block(time_col: str) -> Column:
    """Return a four-hour block ID. At one row per key and second, blocks have up to 14,400 rows."""
    return floor_div(F.col(time_col), 4 * HOUR)


def _add_context_rows(
    df: DataFrame, context_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    combined = union_by_name(df, context_df.withColumn(_CONTEXT_COL, F.lit(True)))
    return combined.withColumn(_BLOCK_COL, keyed_bucket_id(keys, F.col(_BLOCK_COL)))


def _drop_context_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_CONTEXT_COL).isNull()).drop(_BLOCK_COL, _CONTEXT_COL)


def _aggregate_preceding_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    aggs: _AggregateSpecs,
    span: int | None,
) -> DataFrame:
    """Return one context row per block, aggregating all preceding blocks of the same key."""
    blocks = df.groupBy(*keys, block.alias("_inner")).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    block_aggs = {name: (agg_fn, F.col(name)) for name, (agg_fn, _) in aggs.items()}
    if span:
        outer_block = floor_div(F.col("_inner"), span)
        context_df = _aggregate_preceding_blocks(
            blocks, keys, outer_block, block_aggs, None
        )
        blocks = _accumulate(
            blocks, context_df, keys, ["_inner"], outer_block, block_aggs, upto=-1
        )
    else:
        key_window = Window.partitionBy(*keys).orderBy("_inner")
        preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = {
            name: agg_fn(name).over(preceding) for name, (agg_fn, _) in aggs.items()
        }
        blocks = blocks.withColumns(prefix_aggs)
    return blocks.withColumnRenamed("_inner", _BLOCK_COL).dropna(
        how="all", subset=list(aggs)
    )


def _accumulate(
    df: DataFrame,
    context_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    aggs: _AggregateSpecs,
    upto: int,
) -> DataFrame:
    values = {name: value for name, (_, value) in aggs.items()}
    combined = _add_context_rows(
        df.withColumns({**values, _BLOCK_COL: block}), context_df, keys
    )
    running_window = (
        Window.partitionBy(_BLOCK_COL, *keys)
        .orderBy(F.col(_CONTEXT_COL).asc_nulls_last(), *order_by)
        .rowsBetween(Window.unboundedPreceding, upto)
    )
    running_aggs = {
        name: agg_fn(name).over(running_window) for name, (agg_fn, _) in aggs.items()
    }
    return _drop_context_rows(combined.withColumns(running_aggs))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    include_current: bool = True,
    ungrouped: DataFrame | None = None,
    block_span: int | None = None,
) -> DataFrame:
    """Add the running sum and maximum columns named in `sums` and `maxima`.

    `order_by` must be unique within a key. If `df` is an aggregate, pass its input as `ungrouped`
    so that block totals come from that input and the aggregate is not computed twice. If a key has
    too many blocks for one task, set `block_span` to group them into outer blocks of that size.
    """
    aggs = {name: (F.sum, value) for name, value in (sums or {}).items()}
    aggs |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    source = df if ungrouped is None else ungrouped
    context = _aggregate_preceding_blocks(source, keys, block, aggs, block_span)
    return _accumulate(
        df, context, keys, order_by, block, aggs, upto=0 if include_current else -1
    )


def compute_running_counts(
    df: DataFrame, keys: Sequence[str], time: str, **conditions: Column
) -> DataFrame:
    """Return one row per key and second, with a count and a running count for each condition.

    `<name>` counts the matching rows in that second. `<name>_so_far` is the cumulative count up to
    and including that second.
    """
    flags = (
        F.when(cond, 1).otherwise(0).alias(name) for name, cond in conditions.items()
    )
    flagged = df.select(*keys, time, *flags)
    counts = flagged.groupBy(*keys, time).agg(
        *(F.sum(name).alias(name) for name in conditions)
    )
    sums = {f"{name}_so_far": F.col(name) for name in conditions}
    return with_running_aggregates(
        counts, keys, [time], time_block(time), sums, ungrouped=flagged
    )


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add `previous` and `next` structs with the lag and lead of the `order_by` columns per key.

    `order_by` must be unique within a key. Each block receives the last row of the previous block
    and the first row of the next block as context rows.
    """
    sort_key = F.struct(*order_by)
    blocked = df.withColumn(_BLOCK_COL, block)
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK_COL)
    boundary_rows = F.array(
        F.lag("_last").over(key_window), F.lead("_first").over(key_window)
    )
    context_df = (
        blocked.groupBy(_BLOCK_COL, *keys)
        .agg(F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last"))
        .withColumn("_frame", boundary_rows)
        .select(*keys, _BLOCK_COL, F.inline(F.array_compact("_frame")))
    )
    window = Window.partitionBy(_BLOCK_COL, *keys).orderBy(*order_by)
    adjacent = {
        "previous": F.lag(sort_key).over(window),
        "next": F.lead(sort_key).over(window),
    }
    return _drop_context_rows(
        _add_context_rows(blocked, context_df, keys).withColumns(adjacent)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    value: str,
) -> DataFrame:
    """Add the time and `value` of the latest `right` row at or before each `left` row, per key.

    Timestamp ties resolve to the greatest value, and `right` rows with a null value are ignored.
    The lookback is unbounded. Unmatched rows, including those with null keys or times, get nulls.
    """
    timeline = union_by_name(
        filter_not_null(right, value).select(
            *keys, F.col(right_time).alias(left_time), value
        ),
        left.select(*keys, left_time, F.lit(True).alias("_asked")),
    )
    timeline = filter_not_null(timeline, *keys, left_time)
    per_second = timeline.groupBy(*keys, left_time).agg(
        F.max(value).alias(value), F.max("_asked").alias("_asked")
    )
    right_record = F.when(
        F.isnotnull(value), F.struct(F.col(left_time).alias(right_time), value)
    )
    forward_filled = with_running_aggregates(
        per_second,
        keys,
        [left_time],
        time_block(left_time),
        maxima={"_mark": right_record},
        ungrouped=timeline,
    )
    matches = forward_filled.filter("_asked").select(*keys, left_time, "_mark.*")
    return lookup_join(left, matches, [*keys, left_time])
