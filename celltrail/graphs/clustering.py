"""Community detection and balanced partitioning for weighted undirected graphs."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.graphs.contraction import (
    with_cluster_paths,
    seeded_uniform,
    coarsen,
    merge_by_affinity,
    contract_edges,
    sum_parallel_edges,
    drop_self_loops,
)
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import union_by_name
from celltrail.operators.sequences import with_running_aggregates
from celltrail.scratch import frees_scratch, materialise

#: Tolerance for floating-point differences caused by summation order.
_MODULARITY_EPSILON = 1e-13

#: Maximum number of node IDs to broadcast as a filter. Above this, all rows are shuffled.
_FEW_NODES = 200_000


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("volume")
    )


def _modularity(cluster_edges: DataFrame, total: float) -> float:
    """Compute the modularity of a clustering from its contracted graph."""
    internal_fraction = (
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0))
        / total
    )
    terms = cluster_edges.groupBy("src").agg(
        (internal_fraction - (F.sum("weight") / total) ** 2).alias("term")
    )
    return terms.agg(F.sum("term")).first()[0]


def _pulls(edges: DataFrame, members: DataFrame, asked: DataFrame) -> DataFrame:
    """Sum the edge `weight` from each node in `asked` to its own and adjacent `target` clusters."""
    targets = members.select(
        F.col("node").alias("dst"), F.col("cluster").alias("target")
    )
    adjacent = (
        drop_self_loops(edges).join(targets, "dst").withColumnRenamed("src", "node")
    )
    own_cluster = asked.select(
        "node", F.col("cluster").alias("target"), F.lit(0).alias("weight")
    )
    weights = (
        union_by_name(adjacent, own_cluster)
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    return weights.join(asked.drop("target"), "node")


def _merge_for_modularity(edges: DataFrame, level: int, total: float) -> DataFrame:
    volumes = _weighted_degrees(edges)
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, volumes.toDF(endpoint, f"{endpoint}_volume"), [endpoint], "inner"
        )
    product = F.col("src_volume").cast("double") * F.col("dst_volume")
    gain = F.col("weight") - product / total
    merges = merge_by_affinity(edges.filter(gain > 0), gain / F.sqrt(product), level)
    return merges.drop("centre")


def _merge_clusters(
    cluster_edges: DataFrame, members: DataFrame, total: float
) -> DataFrame | None:
    """Return assignments at the best coarsening level, or None if no level improves modularity."""
    levels = []
    modularities = [_modularity(cluster_edges, total) + _MODULARITY_EPSILON]
    for merges, merged in coarsen(
        cluster_edges, lambda graph, level: _merge_for_modularity(graph, level, total)
    ):
        levels.append(merges)
        modularities.append(_modularity(merged, total))
    if not (levels := levels[: modularities.index(max(modularities))]):
        return None
    renamed = members.select(
        F.col("node").alias("member"), "volume", F.col("cluster").alias("node")
    )
    merged = with_cluster_paths(renamed, levels).select(
        "member", "volume", F.col("path")[0]
    )
    return materialise(merged.toDF("node", "volume", "cluster"))


def _compute_best_moves(
    cluster_weights: DataFrame, members: DataFrame, total: float
) -> DataFrame:
    """Compute each node's move state: its intra-cluster weight (`inside`) and best `target`.

    The target is the current cluster unless moving that node alone would increase modularity.
    `lead` is how much the volume difference between two clusters must change before a move is
    beneficial. It is negative if a move is already beneficial, and null if no other cluster is
    adjacent.
    """
    cluster_volumes = members.groupBy(F.col("cluster").alias("target")).agg(
        F.sum("volume").alias("size")
    )
    is_current = F.col("target") == F.col("cluster")
    other_volume = F.col("size") - F.when(is_current, F.col("volume")).otherwise(0)
    gain = F.col("weight") * total - F.col("volume").cast("double") * other_volume
    margin = F.max(F.when(is_current, gain)) - F.max(F.when(~is_current, gain))
    return (
        lookup_join(cluster_weights, cluster_volumes, ["target"], "inner")
        .groupBy("node", "volume", "cluster")
        .agg(
            F.max_by("target", F.struct(gain, is_current, "target")).alias("target"),
            F.max(F.when(is_current, F.col("weight"))).alias("inside"),
            F.try_divide(margin, "volume").alias("lead"),
        )
    )


def _modularity_without_loops(node_states: DataFrame, total: float) -> float:
    """Compute modularity without the self-loop term, which node moves do not affect."""
    term = F.sum("inside") / total - (F.sum("volume") / total) ** 2
    return (
        node_states.groupBy("cluster")
        .agg(term.alias("term"))
        .agg(F.sum("term"))
        .first()[0]
    )


def _max_volume_drift(moves: DataFrame) -> float:
    """Return the largest change `moves` cause in the volume difference between two clusters."""
    volume = F.col("volume").cast("double")
    deltas = F.stack(F.lit(2), "cluster", -volume, "target", volume).alias(
        "cluster", "change"
    )
    changes = (
        moves.select(deltas).groupBy("cluster").agg(F.sum("change").alias("change"))
    )
    return changes.agg(F.max("change") - F.min("change")).first()[0] or 0.0


def _filter_by_nodes(
    df: DataFrame, key: str, nodes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join `df` on `key` with a small set of `nodes`, broadcast to avoid a shuffle."""
    return df.join(F.broadcast(nodes.select(F.col("node").alias(key))), key, how)


@dataclass(frozen=True)
class _Ledger:
    """Move state as a full snapshot (`stored`) plus later updates (`revised`) and volume `drift`."""

    stored: DataFrame
    revised: DataFrame
    drift: float

    @classmethod
    def of(cls, node_states: DataFrame) -> "_Ledger":
        snapshot = materialise(node_states)
        return cls(snapshot, snapshot.limit(0), 0.0)

    def standings(self) -> DataFrame:
        unchanged = _filter_by_nodes(self.stored, "node", self.revised, "left_anti")
        return union_by_name(
            unchanged.withColumn("lead", F.col("lead") - self.drift), self.revised
        )


def _update_move_state(
    edges: DataFrame, state: _Ledger, should_move: Column, total: float
) -> _Ledger:
    """Move the nodes matching `should_move` to their targets and return the updated state.

    Only neighbours of moved nodes and nodes with no remaining `lead` can be affected. If they fit
    within the broadcast limit, only they are recomputed and materialised, so the many late
    iterations shuffle very little data.
    """
    node_states = state.standings()
    margin = F.col("lead")
    moves = node_states.filter(should_move)
    moved = node_states.withColumn(
        "cluster", F.coalesce(F.when(should_move, F.col("target")), "cluster")
    )
    if moves.count() > _FEW_NODES:
        return _Ledger.of(
            _compute_best_moves(_pulls(edges, moved, moved), moved, total)
        )

    drift = _max_volume_drift(moves)
    adjacent = _filter_by_nodes(edges, "dst", moves).select(F.col("src").alias("node"))
    affected = materialise(
        union_by_name(
            adjacent, moved.filter(margin < drift + 1).select("node")
        ).distinct()
    )
    if (n_affected := affected.count()) > _FEW_NODES:
        return _Ledger.of(
            _compute_best_moves(_pulls(edges, moved, moved), moved, total)
        )

    affected_edges = _filter_by_nodes(edges, "src", affected)
    dst_nodes = affected_edges.select(F.col("dst").alias("node"))
    dst_members = (
        moved
        if dst_nodes.count() > _FEW_NODES
        else _filter_by_nodes(moved, "node", dst_nodes)
    )
    recomputed = _compute_best_moves(
        _pulls(affected_edges, dst_members, _filter_by_nodes(moved, "node", affected)),
        moved,
        total,
    )

    def upsert_recomputed(df: DataFrame) -> DataFrame:
        unaffected = _filter_by_nodes(df, "node", affected, "left_anti")
        return union_by_name(unaffected.withColumn("lead", margin - drift), recomputed)

    if state.revised.count() + n_affected > _FEW_NODES:
        return _Ledger.of(upsert_recomputed(node_states))
    updates = materialise(upsert_recomputed(state.revised).hint("rebalance"))
    return _Ledger(state.stored, updates, state.drift + drift)


def _apply_moves(members: DataFrame, moves: DataFrame) -> DataFrame:
    moved = members.join(moves.select("node", "target"), "node", "left")
    return moved.withColumn("cluster", F.coalesce("target", "cluster")).drop("target")


def _move_sampling_filters(n_candidates: int, iteration: int) -> Iterator[Column]:
    """Yield filters that sample decreasing fractions of the candidate moves.

    Even the first filter excludes some moves, so pairs of nodes do not keep swapping clusters.
    """
    fraction = 0.8
    while fraction * n_candidates > 1:
        yield seeded_uniform(iteration, "node") < fraction
        fraction /= 2


def _move_nodes(edges: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """Move nodes until no move improves modularity, retrying with fewer when moves conflict."""
    state = _Ledger.of(
        _compute_best_moves(_pulls(edges, members, members), members, total)
    )
    modularity = _modularity_without_loops(state.standings(), total)
    is_candidate = F.col("target") != F.col("cluster")
    for iteration in count():
        n_candidates, min_node = (
            state.standings()
            .filter(is_candidate)
            .agg(F.count("*"), F.min("node"))
            .first()
        )
        if not n_candidates:
            return materialise(_apply_moves(members, state.standings()))
        # The single-move fallback always improves modularity, which guarantees termination.
        for is_sampled in (
            *_move_sampling_filters(n_candidates, iteration),
            F.col("node") == min_node,
        ):
            new_state = _update_move_state(
                edges, state, is_candidate & is_sampled, total
            )
            if (
                new_modularity := _modularity_without_loops(
                    new_state.standings(), total
                )
            ) > modularity + _MODULARITY_EPSILON:
                break
        state, modularity = new_state, new_modularity


@frees_scratch
def communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `volume` (weighted degree) and `community` (smallest member ID).

    Alternates between merging adjacent clusters and moving individual nodes, which corrects poor
    early merges, until neither step improves modularity.
    """
    edges = cluster_edges = materialise(sum_parallel_edges(edges))
    total = edges.agg(F.sum("weight").cast("double")).first()[0]
    members = materialise(_weighted_degrees(edges).withColumn("cluster", F.col("node")))
    while (
        total and (merged := _merge_clusters(cluster_edges, members, total)) is not None
    ):
        members = _move_nodes(edges, merged, total)
        cluster_edges = materialise(contract_edges(edges, members))
    labels = members.groupBy("cluster").agg(F.min("node").alias("community"))
    return lookup_join(members, labels, ["cluster"]).drop("cluster")


def _path_element(
    node_col: str, bias: Column | float = 0.0, position: Column | int = 0
) -> Column:
    sort_keys = (
        F.lit(bias).alias("lean"),
        F.lit(position).alias("seat"),
        F.col(node_col).alias("node"),
    )
    return F.array(F.struct(*sort_keys))


def _with_path(df: DataFrame, key: str, paths: DataFrame) -> DataFrame:
    """Look up each row's `path` by `key`. Isolated nodes get a new single-element path."""
    joined = lookup_join(df, paths.toDF(key, "path"), [key])
    return joined.withColumn("path", F.coalesce("path", _path_element(key)))


def _extend_paths(paths: DataFrame, merges: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend cluster paths to their members, ordered by edge-weight bias towards later clusters.

    Ties in bias (`lean`) are broken by merge position (`seat`), which keeps each node next to the
    one it joined. A cluster's positions are reversed if they run opposite to its members' bias.
    """
    members = _with_path(merges, "cluster", paths)
    own_path = F.col("path")
    other_path = F.col("other_path")
    weight = F.col("weight")
    direction = (
        F.when(other_path > own_path, 1).when(other_path < own_path, -1).otherwise(0)
    )
    biases = (
        edges.withColumnRenamed("src", "node")
        .join(members.select("node", "path").toDF("dst", "other_path"), "dst")
        .join(members, "node")
        .groupBy(*members.columns)
        .agg((F.sum(direction * weight) / F.sum(weight)).alias("lean"))
    )
    bias = F.col("lean")
    side = F.when(F.col("centre") == F.col("cluster"), -1).otherwise(1)
    position = side * F.when(F.col("node") == F.col("centre"), 1).otherwise(2)
    orientations = biases.groupBy("cluster").agg(
        (F.sum(position * bias) < 0).alias("is_turned")
    )
    element = _path_element(
        "node", bias, F.when(F.col("is_turned"), -position).otherwise(position)
    )
    return lookup_join(biases, orientations, ["cluster"]).select(
        "node", F.concat(own_path, element).alias("path")
    )


def _compute_linear_order(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `path` sort key to each `node`, giving a linear order that keeps neighbours close."""
    levels = list(
        coarsen(
            edges,
            lambda level_edges, level: merge_by_affinity(
                level_edges, F.col("weight"), level
            ),
        )
    )
    graphs = [edges, *(merged for _, merged in levels)]
    paths = nodes.select("node", _path_element("node")).limit(0)
    for (merges, _), graph in reversed(list(zip(levels, graphs))):
        paths = materialise(_extend_paths(paths, merges, graph))
    return _with_path(nodes, "node", paths)


def _cut_weight(edges: DataFrame, members: DataFrame) -> int:
    return (
        drop_self_loops(contract_edges(edges, members)).agg(F.sum("weight")).first()[0]
        or 0
    )


def _refine_boundaries(
    edges: DataFrame,
    members: DataFrame,
    move_up: bool,
    min_load: float,
    max_load: float,
) -> DataFrame:
    """Move the highest-gain nodes to adjacent partitions, within both partitions' load bounds.

    Each pass moves nodes only to higher or only to lower partition IDs, so neighbours cannot swap.
    """
    part, target = F.col("cluster"), F.col("target")
    best = F.max(
        F.when(target > part if move_up else target < part, F.struct("weight", target))
    )
    candidate_moves = (
        _pulls(edges, members, members)
        .groupBy("node", "load", part)
        .agg(
            best.target.alias("target"),
            (best.weight - F.max(F.when(target == part, F.col("weight")))).alias(
                "gain"
            ),
        )
        .filter(F.col("gain") > 0)
    )
    loads = members.groupBy(part).agg(F.sum("load"))

    def cumulative_load(partition_col: Column) -> Column:
        return F.sum("load").over(
            Window.partitionBy(partition_col).orderBy(F.desc("gain"), "node")
        )

    accepted_moves = (
        candidate_moves.join(loads.toDF("target", "target_load"), "target")
        .withColumn("fits", F.col("target_load") + cumulative_load(target) <= max_load)
        .filter("fits")
        .join(loads.toDF("cluster", "own_load"), "cluster")
        .withColumn("spared", F.col("own_load") - cumulative_load(part) >= min_load)
        .filter("spared")
    )
    return _apply_moves(members, accepted_moves)


@frees_scratch
def balanced_parts(
    nodes: DataFrame, edges: DataFrame, nodes_per_part: int, slack: float = 0.1
) -> DataFrame:
    """Assign each `node` to a partition (`part`), balancing `load` and keeping the edge cut small.

    Follows the linear embedding of Aydin, Bateni and Mirrokni (2016). Coarsening along heavy edges
    gives a linear order that keeps neighbours close, which is split into ranges of equal load.
    Boundary nodes are then reassigned as long as loads stay within `slack` of the mean. Coarsening
    runs until each connected component is one cluster, and refinement until neither direction
    reduces the cut weight.
    """
    nodes = materialise(nodes)
    edges = materialise(edges)
    node_count, total = nodes.agg(F.count("*"), F.sum("load")).first()
    if node_count == 0:
        return nodes.withColumn("part", F.lit(0).cast("long"))
    mean_load = total / -(-node_count // nodes_per_part)

    paths = materialise(_compute_linear_order(nodes, edges))
    partitioned = materialise(
        paths.repartitionByRange("path").withColumn("block", F.spark_partition_id())
    )
    cumulative = with_running_aggregates(
        partitioned, [], ["path"], F.col("block"), sums={"so_far": F.col("load")}
    )
    midpoint = F.col("so_far") - F.col("load") / 2
    members = cumulative.select(
        "node", "load", F.floor(midpoint / mean_load).alias("cluster")
    )

    bounds = (1 - slack) * mean_load, (1 + slack) * mean_load
    members = materialise(members)
    move_up = True
    stalled_passes = 0
    cut_weight = _cut_weight(edges, members)
    while stalled_passes < 2:
        refined = materialise(_refine_boundaries(edges, members, move_up, *bounds))
        move_up = not move_up
        stalled_passes = stalled_passes + 1
        if (new_cut_weight := _cut_weight(edges, refined)) < cut_weight:
            members = refined
            cut_weight = new_cut_weight
            stalled_passes = 0
    return members.withColumnRenamed("cluster", "part")
