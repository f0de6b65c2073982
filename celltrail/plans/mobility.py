"""Mobility reports on handovers between cells."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.times import floor_div, saturating_add
from celltrail.operators.joins import keyed_bucket_id
from celltrail.operators.rows import filter_not_null
from celltrail.sources.feeds import Inputs, read_events

#: Maximum gap between consecutive events for a cell change to count as a handover.
MAX_MOVE_SECONDS = 60


def extract_moves(
    events: DataFrame, memory: int = 0, max_gap: int = MAX_MOVE_SECONDS
) -> DataFrame:
    """Return one row per SIM move from `from_eci` to `to_eci`, timestamped by the later event.

    `earlier_eci` is the source cell of the SIM's previous move, if that move happened at most
    `memory` seconds earlier.

    Each SIM's events are partitioned into short time blocks to avoid sorting them all at once.
    Each block also gets a copy of the preceding events within the lookback that a move depends on.
    """
    lookback_seconds = max_gap + memory
    block_seconds = 16 * max(lookback_seconds, 1)
    move_time = F.col("move_time")
    block = F.col("block")
    event_block = floor_div(move_time, block_seconds)
    bucketed_events = (
        filter_not_null(events, "imsi", "event_time", "eci")
        .select(
            "imsi", F.col("event_time").alias("move_time"), F.col("eci").alias("to_eci")
        )
        .distinct()
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    event_block,
                    floor_div(
                        saturating_add(move_time, lookback_seconds), block_seconds
                    ),
                )
            ),
        )
        .withColumn("slot", keyed_bucket_id(["imsi"], block))
    )
    sim_window = Window.partitionBy("slot", "imsi").orderBy(move_time, "to_eci")

    def lag_within(column: str, seconds: int) -> Column:
        is_recent = F.lag(move_time).over(sim_window) >= saturating_add(
            move_time, -seconds
        )
        return F.when(is_recent, F.lag(column).over(sim_window))

    return (
        bucketed_events.withColumn("from_eci", lag_within("to_eci", max_gap))
        .filter(F.col("from_eci") != F.col("to_eci"))
        .withColumn("earlier_eci", lag_within("from_eci", memory))
        .filter(block == event_block)
        .select("imsi", "move_time", "earlier_eci", "from_eci", "to_eci")
    )


def count_cell_links(events: DataFrame) -> DataFrame:
    """Count moves in both directions for each cell pair, with `low_eci` < `high_eci`."""
    return (
        _with_unordered_cell_pair(extract_moves(events))
        .groupBy("low_eci", "high_eci")
        .agg(F.count("*").alias("moves"))
    )


def _with_unordered_cell_pair(moves: DataFrame) -> DataFrame:
    return moves.withColumns(
        {
            "low_eci": F.least("from_eci", "to_eci"),
            "high_eci": F.greatest("from_eci", "to_eci"),
        }
    )


def build_handover_matrix(events: DataFrame) -> DataFrame:
    """Count moves and distinct SIMs per cell and neighbour, with the neighbour's share and rank."""
    pair_counts = (
        extract_moves(events)
        .groupBy("from_eci", "to_eci")
        .agg(F.count("*").alias("moves"), F.count_distinct("imsi").alias("sims"))
    )
    # Each window partition has one row per neighbour, so high-traffic cells do not cause skew.
    cell_window = Window.partitionBy("from_eci")
    rank = F.row_number().over(cell_window.orderBy(F.desc("moves"), "to_eci"))
    return pair_counts.withColumns(
        {
            "move_share": F.col("moves") / F.sum("moves").over(cell_window),
            "neighbour_rank": rank.cast("long"),
        }
    )


def find_ping_pongs(events: DataFrame, return_seconds: int = 30) -> DataFrame:
    """Find cell pairs where a SIM's next move reversed the previous one within `return_seconds`."""
    if return_seconds > MAX_MOVE_SECONDS:
        raise ValueError(
            f"a return cannot take longer than a move: {MAX_MOVE_SECONDS} seconds"
        )
    is_ping_pong = F.col("earlier_eci") == F.col("to_eci")
    return (
        _with_unordered_cell_pair(extract_moves(events, memory=return_seconds))
        .groupBy("low_eci", "high_eci")
        .agg(
            F.count_if(is_ping_pong).alias("ping_pongs"),
            F.count_distinct(F.when(is_ping_pong, F.col("imsi"))).alias("sims"),
            F.count("*").alias("moves"),
        )
        .filter(F.col("ping_pongs") > 0)
        .withColumn("ping_pong_rate", F.col("ping_pongs") / F.col("moves"))
    )


def cell_handover_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each cell's neighbours by handover count, for neighbour planning."""
    return build_handover_matrix(read_events(spark, inputs))


def ping_pong_cell_pairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report cell pairs with ping-pong handovers, which suggest a poorly tuned cell boundary."""
    return find_ping_pongs(read_events(spark, inputs))
