"""Reports on the handover, shared-SIM and call graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.calls import is_answered
from celltrail.functions.phones import is_digits, normalise_phone
from celltrail.graphs.clustering import balanced_parts, communities
from celltrail.graphs.contraction import to_undirected, drop_self_loops
from celltrail.graphs.ranking import page_rank
from celltrail.graphs.traversal import connected_components, find_nearest_seeds
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import filter_not_null
from celltrail.plans.mobility import count_cell_links
from celltrail.plans.subscribers import select_phone_sim_events
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_calls, read_events


def build_call_graph(calls: DataFrame) -> DataFrame:
    """Build a directed graph of normalised phone numbers, weighted by answered call count.

    The two legs of a call are deduplicated so that the call counts once.
    """
    return (
        calls.filter(is_answered())
        .select(
            "call_id",
            normalise_phone("from_phone_enc").alias("src"),
            normalise_phone("to_phone_enc").alias("dst"),
        )
        .filter(is_digits("src") & is_digits("dst") & (F.col("src") != F.col("dst")))
        .distinct()
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def _cell_loads(events: DataFrame) -> DataFrame:
    return (
        filter_not_null(events, "eci")
        .groupBy(F.col("eci").alias("node"))
        .agg(F.count("*").alias("load"))
    )


def _distinct_phone_sims(events: DataFrame) -> DataFrame:
    return materialise(
        select_phone_sim_events(events).select("phone", "imsi").distinct()
    )


def cluster_cells(events: DataFrame, min_handovers: int = 5) -> DataFrame:
    """Group cells into connected components over edges with at least `min_handovers` handovers."""
    edges = (
        count_cell_links(events)
        .toDF("src", "dst", "moves")
        .filter(F.col("moves") >= min_handovers)
    )
    cells = connected_components(_cell_loads(events).select("node"), edges)
    clusters = cells.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_cells")
    )
    return (
        lookup_join(cells, clusters, ["component"])
        .drop("component")
        .withColumnRenamed("node", "eci")
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Assign each observed phone-SIM pair to an identity group using connected components.

    A number is represented by its smallest IMSI, so only numbers with multiple SIMs add edges.
    """
    phone_sims = _distinct_phone_sims(events)
    phone_sims = lookup_join(
        phone_sims,
        phone_sims.groupBy("phone").agg(F.min("imsi").alias("node")),
        ["phone"],
    )
    edges = drop_self_loops(
        phone_sims.select(F.col("node").alias("src"), F.col("imsi").alias("dst"))
    )
    components = connected_components(phone_sims, edges)
    groups = components.groupBy("component").agg(
        F.min("imsi").alias("group_id"),
        F.count_if(F.col("imsi") == F.col("node")).alias("group_phones"),
        F.count_distinct("imsi").alias("group_sims"),
    )
    return lookup_join(components, groups, ["component"]).drop("component", "node")


def compute_caller_influence(calls: DataFrame) -> DataFrame:
    """Compute each number's incoming and outgoing call counts and PageRank from answered calls."""
    return page_rank(build_call_graph(calls)).toDF(
        "phone", "calls_in", "calls_out", "score"
    )


def find_suspect_contacts(
    calls: DataFrame, events: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Find numbers within `max_hops` of a suspect (a number that shared a SIM) in the call graph."""
    phone_sims = _distinct_phone_sims(events).filter(is_digits("phone"))
    shared_sims = phone_sims.groupBy("imsi").count().filter(F.col("count") > 1)
    suspects = lookup_join(phone_sims, shared_sims, ["imsi"], "left_semi").select(
        F.col("phone").alias("node")
    )
    contacts = find_nearest_seeds(
        to_undirected(build_call_graph(calls)), suspects.distinct(), max_hops
    )
    return contacts.toDF("phone", "hops", "nearest_suspect")


def detect_phone_communities(calls: DataFrame) -> DataFrame:
    """Return each number's call count and community in the call graph."""
    return communities(to_undirected(build_call_graph(calls))).toDF(
        "phone", "calls", "community"
    )


def plan_tracking_areas(events: DataFrame, cells_per_area: int = 50) -> DataFrame:
    """Assign each cell to a tracking area and add the area's cell and event counts.

    `border_moves` counts the cell's incoming and outgoing handovers (`moves`) that would cross an
    area boundary and therefore trigger a location update.
    """
    edges = materialise(
        to_undirected(count_cell_links(events).toDF("src", "dst", "weight"))
    )
    cells = balanced_parts(_cell_loads(events), edges, cells_per_area)
    crosses_boundary = F.col("src_area") != F.col("dst_area")
    traffic = (
        edges.join(cells.select("node", "part").toDF("src", "src_area"), "src")
        .join(cells.select("node", "part").toDF("dst", "dst_area"), "dst")
        .groupBy(F.col("src").alias("eci"))
        .agg(
            F.sum("weight").alias("moves"),
            F.sum(F.when(crosses_boundary, F.col("weight"))).alias("border_moves"),
        )
    )
    plan = cells.select("node", "part", "load").toDF("eci", "area_no", "event_rows")
    areas = plan.groupBy("area_no").agg(
        F.count("*").alias("area_cells"), F.sum("event_rows").alias("area_events")
    )
    return (
        plan.join(traffic, "eci", "left")
        .join(areas, "area_no")
        .select(*plan.columns, "moves", "border_moves", "area_cells", "area_events")
        .fillna(0)
    )


def handover_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find clusters of cells connected by frequent handovers."""
    return cluster_cells(read_events(spark, inputs))


def identity_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve phone numbers and SIMs into identities to reveal SIM chains and fleets."""
    return resolve_identities(read_events(spark, inputs))


def caller_influence_rank(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score phone numbers by PageRank in the graph of answered calls."""
    return compute_caller_influence(read_calls(spark, inputs))


def shared_sim_contact_rings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find phone numbers within a few hops of any number that shared a SIM, for fraud review."""
    return find_suspect_contacts(read_calls(spark, inputs), read_events(spark, inputs))


def calling_communities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect communities of phone numbers that mostly call each other."""
    return detect_phone_communities(read_calls(spark, inputs))


def tracking_area_plan(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Partition cells into areas with balanced signalling load and few cross-area handovers."""
    return plan_tracking_areas(read_events(spark, inputs))
