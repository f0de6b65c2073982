"""Column expressions for a call leg's subscriber, hourly partition and outcome."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of `call_type`: the caller's leg and the callee's leg.
OUTGOING = "MO"
INCOMING = "MT"


def is_incoming() -> Column:
    """Return whether the leg is incoming. Unknown and null call types count as outgoing."""
    return F.col("call_type").eqNullSafe(INCOMING)


def subscriber() -> Column:
    """Return the subscriber's phone number, which links the leg to its radio events."""
    phone = F.when(is_incoming(), F.col("to_phone_enc")).otherwise(
        F.col("from_phone_enc")
    )
    return phone.alias("subscriber")


def contact() -> Column:
    """Return the other party's phone number."""
    phone = F.when(is_incoming(), F.col("from_phone_enc")).otherwise(
        F.col("to_phone_enc")
    )
    return phone.alias("contact")


def date_hour() -> Column:
    """Format the leg's partition as an event hour label; null if the date or hour is null."""
    return F.concat("part_date", F.lit("-"), F.col("part_hour").cast("string")).alias(
        "date_hour"
    )


def partition_path() -> Column:
    """The leg's partition as audit records name it, such as 2023-10-01/5."""
    path = F.concat("part_date", F.lit("/"), F.col("part_hour").cast("string"))
    return path.alias("partition_path")


def is_answered() -> Column:
    """Return whether the call was answered."""
    return F.col("answer_ts").isNotNull()


def is_dropped() -> Column:
    """Return whether the network dropped the leg. Never null."""
    return F.col("stop_reason").eqNullSafe("DROP")
