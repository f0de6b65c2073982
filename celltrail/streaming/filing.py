"""Partitioning helpers for streaming state tables.

Feeds may contain arbitrary hour labels and timestamps. Malformed labels and out-of-range times
map to a few fallback partitions, so that bad data does not bloat the catalog.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltrail.functions.phones import is_non_empty
from celltrail.functions.times import HOUR, floor_to

#: Default number of hash partitions for tables that are looked up by key.
NUM_SHARDS = 32

_HOUR_LABEL_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{1,2}\z"
_MALFORMED_LABEL_SHARDS = 16

# The start of the years 2000 and 2100, in epoch seconds.
_EARLIEST, _LATEST = 946_684_800, 4_102_444_800


def shard_column_name(shards: int) -> str:
    """Return the partition column name, which embeds `shards` so tables reject a changed count."""
    return f"shard_of_{shards}"


def shard_for_key(key: Column | str, shards: int) -> Column:
    """Return the hash partition for a key."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).alias(shard_column_name(shards))


def filed_under(time_column: str) -> Column:
    """Return the partition value for a row's `date_hour`.

    Unlabelled rows occur in every batch. They are partitioned by `time_column`, since a single
    partition would grow without bound and be rescanned on each batch.
    """
    label = F.col("date_hour")
    malformed_partition = F.format_string(
        "other-%d", shard_for_key(label, _MALFORMED_LABEL_SHARDS)
    )
    return (
        F.when(label.rlike(_HOUR_LABEL_PATTERN), label)
        .when(is_non_empty("date_hour"), malformed_partition)
        .otherwise(F.format_string("unlabelled-%d", partition_for_time(time_column)))
        .alias("filed_under")
    )


def is_hour_label(partition: str) -> bool:
    """Return whether a `filed_under` value is a `date_hour` label rather than a fallback."""
    return not partition.startswith(("other-", "unlabelled-"))


def partition_for_time(time_column: str) -> Column:
    """Return a timestamp's partition by clamping it to the valid range and flooring to the hour."""
    return floor_to(
        F.greatest(F.lit(_EARLIEST), F.least(F.col(time_column), F.lit(_LATEST))), HOUR
    )
