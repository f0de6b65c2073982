"""Keyed time-range joins and a skew-tolerant lookup join.

Joining on the key alone and filtering by range afterwards compares every call of a subscriber with
every one of their events, in a single task. These joins add a time bucket to the join key, so a hot
subscriber is spread over many tasks and rows are only compared when they are close in time.

Both sides are shuffled directly below each join, which lets adaptive query execution (AQE) split
any partition that is still too large, such as one holding many duplicates of a single row.

The time joins always use sort-merge. Both sides grow with the feeds, and Spark would otherwise
choose a broadcast based on compressed file sizes, before the rows are exploded into buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.functions.times import saturating_add, is_within_tolerance
from celltrail.operators.rows import union_by_name
from celltrail.scratch import materialise

_BUCKET_COL = "_slot"
_BUCKET_BITS_COL = "_slot_bits"
_KEY_HASH_COL = "_key_hash"


def keyed_bucket_id(keys: Sequence[str], bucket: Column) -> Column:
    """Return a bucket ID that is unique within a key and rarely collides across keys.

    Place it before the keys in joins and windows. Most sort comparisons then need only one
    integer, which is much cheaper than comparing phone numbers with a common prefix.
    """
    return bucket.bitwiseXOR(F.hash(*keys)) if keys else bucket


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise `TypeError` if the join key types differ between the two sides.

    Equal numbers of different widths hash differently, and would silently fail to match.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")


def band_join(
    left: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
    how: str = "inner",
) -> DataFrame:
    """Join `left` to `marks` (the right side) on equal keys and times at most `tolerance` apart.

    `how` is "inner", "left", "left_semi" or "left_anti". Apart from the keys, the two sides must
    not share column names. Null keys and times never match.

    Each left row has one bucket and each right row is replicated to every bucket within tolerance,
    so no pair is duplicated. If `marks` is first reduced to one row per key and second, a left row
    has at most 2 * tolerance + 1 matches however dense the data is.
    """
    if tolerance < 0:
        raise ValueError(f"tolerance must not be negative, got {tolerance}")
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a band join cannot be of type {how!r}")
    _check_key_types(left, marks, keys)
    # Buckets span at least 8 * tolerance, so at most a quarter of the right rows need a second one.
    bucket_bits = (8 * tolerance).bit_length()
    first_bucket, last_bucket = (
        F.shiftright(saturating_add(F.col(right_time), offset), bucket_bits)
        for offset in (-tolerance, tolerance)
    )
    right_keys = {key: f"_mark_{key}" for key in (_BUCKET_COL, *keys)}
    bucketed_right = (
        marks.withColumn(_BUCKET_COL, F.explode(F.sequence(first_bucket, last_bucket)))
        .withColumn(_BUCKET_COL, keyed_bucket_id(keys, F.col(_BUCKET_COL)))
        .withColumnsRenamed(right_keys)
    )
    conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    conditions.append(
        is_within_tolerance(F.col(right_time), F.col(left_time), tolerance)
    )
    return (
        left.withColumn(
            _BUCKET_COL, keyed_bucket_id(keys, F.shiftright(left_time, bucket_bits))
        )
        .join(bucketed_right.hint("merge"), conditions, how)
        .drop(_BUCKET_COL, *right_keys.values())
    )


def _join_by_bucket(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_cols: Sequence[str],
    slot_bits: int,
    ring_slots: int | None = None,
) -> DataFrame:
    def bucket_id(bucket: Column) -> Column:
        return keyed_bucket_id(
            keys, F.pmod(bucket, F.lit(ring_slots)) if ring_slots else bucket
        )

    _check_key_types(intervals, points, keys)
    start, end, point_time = map(F.col, time_cols)
    first_bucket, last_bucket, point_bucket = (
        F.shiftright(name, slot_bits) for name in time_cols
    )
    if ring_slots:
        last_bucket = F.least(last_bucket, saturating_add(first_bucket, ring_slots - 1))
    bucketed_intervals = (
        intervals.filter(start <= end)
        .withColumn(_BUCKET_COL, F.explode(F.sequence(first_bucket, last_bucket)))
        .withColumn(_BUCKET_COL, bucket_id(F.col(_BUCKET_COL)))
    )
    # A sort-merge join buffers one right-side bucket in memory, so the larger side goes left.
    return (
        points.withColumn(_BUCKET_COL, bucket_id(point_bucket))
        .join(bucketed_intervals.hint("merge"), [_BUCKET_COL, *keys])
        .filter(point_time.between(start, end))
        .select(
            *intervals.columns, *(name for name in points.columns if name not in keys)
        )
    )


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    point_time: str,
    slot_bits: int = 6,
    max_buckets: int = 4_096,
    short_history: bool = False,
) -> DataFrame:
    """Join each interval to the points with equal keys between `start` and `end`, inclusive.

    Buckets span 2 ** `slot_bits` seconds, which should be near the typical interval length. An
    interval that covers more than `max_buckets`, such as one starting at time 0, uses coarser
    buckets and is joined to points prefiltered by key. Reversed intervals and null keys or times
    produce no rows.

    Set `short_history` if a key's points mostly span less than `max_buckets`, as when the hour is
    part of the key. Bucketing modulo `max_buckets` then works equally well and saves a pass.
    """
    time_cols = start, end, point_time
    if short_history:
        return _join_by_bucket(
            intervals, points, keys, time_cols, slot_bits, ring_slots=max_buckets
        )

    def fits_limit(bits: int) -> Column:
        return (
            F.try_subtract(F.shiftright(end, bits), F.shiftright(start, bits))
            < max_buckets
        )

    min_bits = F.coalesce(
        *(F.when(fits_limit(bits), bits) for bits in range(slot_bits, 63, 6)), F.lit(63)
    )
    tiered = materialise(
        intervals.filter(F.col(start) <= F.col(end)).withColumn(
            _BUCKET_BITS_COL, min_bits
        )
    )
    results = []
    for bits in {
        slot_bits,
        *(bits for (bits,) in tiered.select(_BUCKET_BITS_COL).distinct().collect()),
    }:
        tier = tiered.filter(F.col(_BUCKET_BITS_COL) == bits).drop(_BUCKET_BITS_COL)
        tier_keys = tier.select(*keys).distinct()
        candidates = (
            points
            if bits == slot_bits
            else lookup_join(points, tier_keys, keys, "left_semi")
        )
        results.append(_join_by_bucket(tier, candidates, keys, time_cols, bits))
    return union_by_name(*results)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregated `table` that has one row per key, tolerating key skew.

    A plain join would reuse the aggregate's partitioning, which prevents AQE from splitting skewed
    partitions. Adding the keys' hash to the join key gives both sides their own shuffle.
    """
    _check_key_types(df, table, keys)
    key_hash = F.hash(*keys)
    return (
        df.withColumn(_KEY_HASH_COL, key_hash)
        .join(table.withColumn(_KEY_HASH_COL, key_hash), [_KEY_HASH_COL, *keys], how)
        .drop(_KEY_HASH_COL)
    )
