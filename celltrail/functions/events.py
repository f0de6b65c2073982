"""Column expressions for a bearer event's type and location."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltrail.schemas import ACTIVATE, DEACTIVATE

# The low eight bits of a cell ID identify the cell within its site.
_CELL_BITS = 8


def is_activation() -> Column:
    """Return whether the event activates a bearer."""
    return F.col("event_id") == ACTIVATE


def is_deactivation() -> Column:
    """Return whether the event deactivates a bearer."""
    return F.col("event_id") == DEACTIVATE


def is_bearer_boundary() -> Column:
    """Return whether the event activates or deactivates a bearer."""
    return F.col("event_id").isin(ACTIVATE, DEACTIVATE)


def has_cell_and_time() -> Column:
    """Return whether the event has a cell ID and a positive timestamp (unset clocks report 0)."""
    return F.col("eci").isNotNull() & (F.col("event_time") > 0)


def site_id(eci: Column | str = "eci") -> Column:
    """Extract the site ID from a cell ID."""
    return F.shiftright(eci, _CELL_BITS).alias("site_id")
