"""Predict the destination cell of a handset's next handover.

The default prediction is the current cell's most frequent destination. More specific contexts can
override it: the previous cell (through traffic on a road) and, with higher priority, the SIM itself
(a commuter). Contexts with few samples are noisy, so an override applies only when its lead over
the default is statistically significant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.models import TRIAL_CUTOFF
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import filter_not_null
from celltrail.plans.mobility import MAX_MOVE_SECONDS, extract_moves
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_events

_CONTEXT_COLS = ("imsi", "earlier_eci")


def _count_destinations(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    return moves.groupBy(*keys, "to_eci").agg(F.count("*").alias("moves"))


def _most_frequent_destination() -> Column:
    return F.min(F.struct(-F.col("moves"), "to_eci")).to_eci


def _find_context_overrides(
    training: DataFrame, defaults: DataFrame, context: str, min_z: float
) -> DataFrame:
    """Return the contexts whose top destination beats the cell's default in a sign test."""
    keys = [context, "from_eci"]
    counts = lookup_join(
        _count_destinations(filter_not_null(training, context), keys),
        defaults,
        ["from_eci"],
    )
    top_count = F.max("moves")
    default_count = F.max(
        F.when(F.col("to_eci") == F.col("usual"), F.col("moves")).otherwise(0)
    )
    return (
        counts.groupBy(*keys)
        .agg(
            _most_frequent_destination().alias(f"by_{context}"),
            ((top_count - default_count) / F.sqrt(top_count + default_count)).alias(
                "z"
            ),
        )
        .filter(F.col("z") >= min_z)
        .drop("z")
    )


def predict_next_cells(events: DataFrame, cutoff: int, min_z: float = 2.2) -> DataFrame:
    """Return each move at or after `cutoff` with a `predicted_eci` learned from earlier moves.

    The prediction is null only if the source cell has no outgoing moves in the training data.
    """
    moves = materialise(extract_moves(events, memory=MAX_MOVE_SECONDS))
    training = moves.filter(F.col("move_time") < cutoff)
    defaults = _count_destinations(training, ["from_eci"]).groupBy("from_eci")
    defaults = defaults.agg(_most_frequent_destination().alias("usual"))

    scored = lookup_join(
        moves.filter(F.col("move_time") >= cutoff), defaults, ["from_eci"]
    )
    for context in _CONTEXT_COLS:
        scored = lookup_join(
            scored,
            _find_context_overrides(training, defaults, context, min_z),
            [context, "from_eci"],
        )
    prediction = F.coalesce(*(f"by_{context}" for context in _CONTEXT_COLS), "usual")
    return scored.select(
        "imsi", "move_time", "from_eci", "to_eci", prediction.alias("predicted_eci")
    )


def predict_next_cell(
    spark: SparkSession, inputs: Inputs, cutoff: int = TRIAL_CUTOFF
) -> DataFrame:
    """Return the predicted and actual destination of every handover at or after `cutoff`."""
    return predict_next_cells(read_events(spark, inputs), cutoff)
