"""Arithmetic on epoch seconds and parsing of the hour labels that partition both feeds."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1

# A UTC date and an unpadded hour, such as 2023-10-01-5.
_CLOCK_HOUR_LABEL = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})-(1?[0-9]|2[0-3])\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative values."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return quotient - (value % divisor < 0).cast("long")


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def saturating_add(time: Column, seconds: int) -> Column:
    """Return `time + seconds`, clamped to the 64-bit range to avoid overflow errors on bad data."""
    if seconds >= 0:
        return F.when(time > _LONG_MAX - seconds, _LONG_MAX).otherwise(time + seconds)
    return F.when(time < _LONG_MIN - seconds, _LONG_MIN).otherwise(time + seconds)


def is_within_tolerance(time: Column, reference: Column, tolerance: int) -> Column:
    """Return whether `time` is within `tolerance` seconds of `reference`, inclusive."""
    return time.between(
        saturating_add(reference, -tolerance), saturating_add(reference, tolerance)
    )


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds between two time columns; null unless 0 < start <= end."""
    return F.when(
        (F.col(start) > 0) & (F.col(end) >= F.col(start)), F.col(end) - F.col(start)
    )


def hour_start_col(label: Column) -> Column:
    """Parse an hour label to epoch seconds; null unless it has a valid date and unpadded hour."""
    day = F.regexp_extract(label, _CLOCK_HOUR_LABEL, 1).try_cast("date")
    hour = F.regexp_extract(label, _CLOCK_HOUR_LABEL, 2).try_cast("long")
    return F.unix_date(day).cast("long") * DAY + hour * HOUR


def hour_start(label: str) -> int:
    """Parse an hour label to epoch seconds. Hour 24 rolls over to hour 0 of the next day."""
    day_text, _, hour_text = label.rpartition("-")
    try:
        day = date.fromisoformat(day_text)
        hour = int(hour_text)
    except ValueError:
        raise ValueError(f"{label!r} is not an hour such as 2023-10-01-5") from None
    return (
        int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp())
        + hour * HOUR
    )
