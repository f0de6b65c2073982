"""Trip extraction and detection of co-travelling SIMs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.events import has_cell_and_time, site_id
from celltrail.functions.times import HOUR, floor_div
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.operators.sequences import (
    with_adjacent_rows,
    with_running_aggregates,
    time_block,
)
from celltrail.plans.subscribers import UTC_OFFSET_HOURS
from celltrail.scratch import frees_scratch, materialise
from celltrail.sources.feeds import Inputs, read_events

#: Minimum dwell time, in seconds, for a site visit to count as a stay.
MIN_DWELL_SECONDS = 1_800

_ROUTE_KEYS = ("from_site", "to_site", "local_hour")
_PAIR_KEYS = ("low_imsi", "high_imsi")


def _extract_observations(events: DataFrame) -> DataFrame:
    return filter_not_null(events.filter(has_cell_and_time()), "imsi").select(
        "imsi", "event_time", "eci"
    )


def trips(events: DataFrame, min_dwell_seconds: int = MIN_DWELL_SECONDS) -> DataFrame:
    """Return one trip for each pair of a SIM's consecutive stays at different sites."""
    event_time = F.col("event_time")
    order_cols = ["event_time", "eci"]
    block = time_block("event_time")
    observations = with_adjacent_rows(
        _extract_observations(events).distinct(), ["imsi"], order_cols, block
    )
    is_arrival, is_departure = (
        ~site_id().eqNullSafe(site_id(eci)) for eci in ("previous.eci", "next.eci")
    )
    boundaries = materialise(observations.filter(is_arrival | is_departure))
    visits = with_running_aggregates(
        boundaries,
        ["imsi"],
        order_cols,
        block,
        maxima={"arrival": F.when(is_arrival, event_time)},
    )
    # The minimum dwell time bounds the stays per SIM, so a plain window is safe from skew.
    sim_window = Window.partitionBy("imsi").orderBy(*order_cols)
    return (
        visits.filter(
            is_departure & (event_time - F.col("arrival") >= min_dwell_seconds)
        )
        .select(
            "imsi",
            F.lag(site_id()).over(sim_window),
            site_id(),
            F.lag(event_time).over(sim_window),
            "arrival",
        )
        .toDF("imsi", "from_site", "to_site", "departure", "arrival")
        .filter(F.col("from_site") != F.col("to_site"))
    )


def trip_matrix(journeys: DataFrame) -> DataFrame:
    """Compute trip count, distinct SIMs and median duration per route and local departure hour."""
    local_hour = F.pmod(
        floor_div(F.col("departure"), HOUR) + UTC_OFFSET_HOURS, F.lit(24)
    )
    duration = F.col("arrival") - F.col("departure")
    journeys = journeys.withColumns(
        {"local_hour": local_hour.cast("int"), "seconds": duration}
    )
    route_window = Window.partitionBy(*_ROUTE_KEYS)
    is_upper_half = 2 * F.sum("count").over(route_window.orderBy("seconds")) >= F.sum(
        "count"
    ).over(route_window)
    histogram = journeys.groupBy(*_ROUTE_KEYS, "seconds").count()
    upper_half = histogram.withColumn(
        "seconds", F.when(is_upper_half, F.col("seconds"))
    )
    return (
        union_by_name(upper_half, journeys.select(*_ROUTE_KEYS, "imsi").distinct())
        .groupBy(*_ROUTE_KEYS)
        .agg(
            F.sum("count").alias("trips"),
            F.count("imsi").alias("sims"),
            F.min("seconds").alias("median_travel_seconds"),
        )
    )


def _pair_nearby_presences(presences: DataFrame) -> DataFrame:
    """Pair different SIMs' presences in the same cell and the same or nearby time buckets.

    The self-join uses blocks of two buckets plus the preceding bucket, and emits each pair once.
    Both sides have the same rows and column names, so Spark reuses the scan and shuffle.
    """
    blocks = F.sequence(floor_div(F.col("slot"), 2), floor_div(F.col("slot") + 1, 2))
    block_rows = presences.select(
        "eci", "imsi", "times", F.posexplode(blocks).alias("carried", "block")
    )
    return (
        block_rows.alias("a")
        .join(block_rows.alias("b"), ["eci", "block"])
        .filter("a.imsi < b.imsi AND (a.carried = 0 OR b.carried = 0)")
        .selectExpr("eci", "a.imsi", "a.times", "b.imsi AS other", "b.times AS theirs")
    )


def _lookup_pair_presences(pair_sites: DataFrame, presences: DataFrame) -> DataFrame:
    """Look up nearby presences for each (`imsi`, `other`) pair, at its `site_id` only."""
    sim_presences = presences.join(pair_sites, ["imsi", "site_id"])
    expanded_presences = sim_presences.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    )
    other_presences = presences.select("eci", "slot", "imsi", "times").toDF(
        "eci", "slot", "other", "theirs"
    )
    return expanded_presences.join(other_presences, ["other", "eci", "slot"])


def _meetings(close: DataFrame, reach: int) -> DataFrame:
    """Return the first and last co-location times of presence pairs within `reach` seconds."""
    earlier = F.least("times", "theirs")
    later = F.greatest("times", "theirs")
    first_met = F.get(F.filter(earlier, lambda ts: ts >= later[0] - reach), 0)
    return close.filter(F.array_max(earlier) >= later[0] - reach).select(
        F.least("imsi", "other").alias("low_imsi"),
        F.greatest("imsi", "other").alias("high_imsi"),
        "eci",
        first_met.alias("first_met"),
        F.least(F.array_max("times"), F.array_max("theirs")).alias("last_met"),
    )


def _aggregate_by_pair(colocations: DataFrame) -> DataFrame:
    """Aggregate co-locations per SIM pair.

    Repartitioning first means the task that joins a hot cell need not hold its output in memory.
    """
    cells = F.collect_set("eci")
    sites = F.array_distinct(F.transform(cells, lambda eci: site_id(eci)))
    by_pair = colocations.repartition(*_PAIR_KEYS).groupBy(*_PAIR_KEYS)
    return by_pair.agg(
        F.size(sites).alias("sites"),
        F.size(cells).alias("cells"),
        F.min("first_met").alias("first_met"),
        F.max("last_met").alias("last_met"),
    )


def _top_peak_sites(hot_presences: DataFrame, most: int) -> DataFrame:
    """Collect each SIM's visited sites with the highest `peak`, up to a limit of `most`."""
    rank = F.row_number().over(
        Window.partitionBy("imsi").orderBy(F.desc("peak"), "site_id")
    )
    visited_sites = hot_presences.select("imsi", "site_id", "peak").distinct()
    top_sites = visited_sites.withColumn("rank", rank).filter(F.col("rank") <= most)
    return top_sites.groupBy("imsi").agg(F.collect_list("site_id").alias("spared"))


def _candidates(pair_totals: DataFrame, spared: DataFrame, min_sites: int) -> DataFrame:
    """Return pairs that have reached or can reach `min_sites`, with each SIM's deferred sites.

    `spared` lists the sites excluded from the self-join for each SIM. The length of the shorter
    list is an upper bound on the number of additional sites at which a pair is co-located.
    """
    for side in ("low", "high"):
        pair_totals = pair_totals.join(
            spared.toDF(f"{side}_imsi", f"{side}_spared"), f"{side}_imsi", "left"
        )
    sizes = (F.zeroifnull(F.array_size(name)) for name in ("low_spared", "high_spared"))
    return pair_totals.filter(F.col("sites") + F.least(*sizes) >= min_sites)


@frees_scratch
def travel_companions(
    events: DataFrame, reach: int = 300, min_sites: int = 3, crowd: int = 100
) -> DataFrame:
    """Find SIM pairs seen in the same cell within `reach` seconds, at `min_sites` or more sites.

    A qualifying pair must also be co-located outside either SIM's `min_sites` - 1 hottest sites.
    To limit skew, those sites are excluded from the self-join and checked only for candidate pairs.
    A site is hot if any of its cells has more than `crowd` SIMs in one time bucket. This threshold
    does not affect the result.
    """
    presences = materialise(
        _extract_observations(events)
        .groupBy(
            "imsi",
            "eci",
            site_id(),
            floor_div(F.col("event_time"), reach + 1).alias("slot"),
        )
        .agg(F.sort_array(F.collect_set("event_time")).alias("times"))
    )
    hot_buckets = (
        presences.groupBy("site_id", "eci", "slot")
        .count()
        .filter(F.col("count") > crowd)
    )
    site_peaks = materialise(
        hot_buckets.groupBy("site_id").agg(F.max("count").alias("peak"))
    )
    hot_presences = materialise(presences.join(site_peaks, "site_id"))
    deferred_sites = materialise(_top_peak_sites(hot_presences, min_sites - 1))
    deferred_site_id = F.explode("spared").alias("site_id")

    remaining_presences = presences.join(
        deferred_sites.select("imsi", deferred_site_id), ["imsi", "site_id"], "anti"
    )
    pair_totals = _aggregate_by_pair(
        _meetings(_pair_nearby_presences(remaining_presences), reach)
    )
    candidate_pairs = materialise(_candidates(pair_totals, deferred_sites, min_sites))

    both_directions = F.stack(
        F.lit(2), *_PAIR_KEYS, "low_spared", *reversed(_PAIR_KEYS), "high_spared"
    )
    directed_pairs = candidate_pairs.select(
        both_directions.alias("imsi", "other", "spared")
    )
    hot_colocations = _meetings(
        _lookup_pair_presences(
            directed_pairs.select("imsi", "other", deferred_site_id), hot_presences
        ),
        reach,
    )
    # The two inputs cover disjoint sites for each pair, so their counts can be summed.
    return (
        union_by_name(candidate_pairs, _aggregate_by_pair(hot_colocations))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("sites").alias("sites"),
            F.sum("cells").alias("cells"),
            F.min("first_met").alias("first_met"),
            F.max("last_met").alias("last_met"),
        )
        .filter(F.col("sites") >= min_sites)
    )


def co_travelling_sims(
    spark: SparkSession, inputs: Inputs, reach: int = 300, min_sites: int = 3
) -> DataFrame:
    """Report SIM pairs co-located at several sites, such as those sharing a vehicle or SIM box."""
    return travel_companions(read_events(spark, inputs), reach, min_sites)
