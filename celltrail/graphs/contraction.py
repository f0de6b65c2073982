"""Multilevel coarsening of an undirected graph by merging adjacent nodes.

Connected components, community detection and balanced partitioning all use this with different
merge strategies. Levels shrink geometrically, so the total cost is a small multiple of the first.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import filter_not_null
from celltrail.scratch import materialise


def _both_directions() -> Column:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return F.array(F.struct("src", "dst"), reversed_edge)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the weights of both directions summed."""
    return sum_parallel_edges(edges.select(F.inline(_both_directions()), "weight"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between two different nodes."""
    return edges.filter(F.col("src") != F.col("dst"))


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that is deterministic across task retries.

    The seed is passed as a string because a numeric literal would be inlined in the generated
    code, forcing recompilation for every seed.
    """
    return F.xxhash64(*columns, F.lit(str(seed)))


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Scale `seeded_hash` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *columns), 11) / float(2**53)


def contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Contract the graph using a `node` to `cluster` mapping. Unmapped nodes are unchanged.

    Intra-cluster edges become a self-loop, which preserves the total weight of the cluster's nodes.
    """
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(
                edges,
                clusters.select(F.col("node").alias(endpoint), "cluster"),
                [endpoint],
            )
            .withColumn(endpoint, F.coalesce("cluster", endpoint))
            .drop("cluster")
        )
    return sum_parallel_edges(edges)


def sum_parallel_edges(edges: DataFrame) -> DataFrame:
    """Merge parallel edges by summing their weights."""
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def coarsen(
    edges: DataFrame, select_merges: Callable[[DataFrame, int], DataFrame]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each level's merges and contracted graph until no more nodes merge.

    `select_merges(edges, level)` assigns a `cluster` to each `node` that can still merge at this
    level or a later one. Each cluster is identified by a node ID.
    """
    for level in count():
        merges = materialise(select_merges(edges, level))
        if merges.filter(F.col("node") != F.col("cluster")).isEmpty():
            return
        edges = materialise(contract_edges(edges, merges))
        yield merges, edges
        if drop_self_loops(edges).isEmpty():
            return


def merge_by_affinity(edges: DataFrame, affinity: Column, level: int) -> DataFrame:
    """Cluster nodes by having each select the neighbour with the highest mutual `affinity`.

    Nodes that select each other merge, and a node that is not selected joins its best neighbour.
    Other merges are deferred to the next level to keep clusters compact. A small symmetric jitter
    breaks ties and long chains of increasing affinity. A node's `centre` is the node it joined, or
    otherwise itself.
    """
    jitter = seeded_uniform(level, F.least("src", "dst"), F.greatest("src", "dst"))
    best_edges = (
        drop_self_loops(edges)
        .withColumn("pull", affinity * (1 + jitter / 10))
        .groupBy("src")
        .agg(F.max_by("dst", "pull").alias("dst"), F.max("pull").alias("pull"))
    )
    # In a mutual match, a node's best outgoing edge is also its best incoming edge.
    node = F.col("src")
    best_outgoing = F.col("favourite")
    best_incoming = F.col("suitor")
    is_outgoing = node == F.col("chooser")
    best_neighbours = (
        filter_not_null(
            best_edges.select(
                F.inline(_both_directions()), node.alias("chooser"), "pull"
            ),
            "src",
        )
        .groupBy(node)
        .agg(
            F.max(F.when(is_outgoing, F.col("dst"))).alias("favourite"),
            F.max_by("dst", F.when(~is_outgoing, F.col("pull"))).alias("suitor"),
        )
    )
    centre = F.when(best_incoming.isNull(), best_outgoing).otherwise(node)
    cluster = F.when(
        best_incoming == best_outgoing, F.least(node, best_outgoing)
    ).otherwise(node)
    centres = best_neighbours.select(node.alias("centre"), cluster.alias("cluster"))
    members = best_neighbours.select(node.alias("node"), centre.alias("centre"))
    return lookup_join(members, centres, ["centre"])


def with_cluster_paths(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add a `path` listing each node's cluster at every level, from the coarsest down to itself.

    Paths are built top-down, starting with the smallest levels, so `nodes` is joined only once.
    """
    top_level, *lower_levels = *reversed(levels), nodes.withColumn(
        "cluster", F.col("node")
    )
    paths = top_level.withColumn("path", F.array("cluster")).drop("cluster")
    for depth, members in enumerate(lower_levels, start=1):
        # A cluster missing from the higher levels is its own ancestor in all of them.
        ancestors = F.coalesce("path", F.array_repeat("cluster", depth))
        paths = (
            lookup_join(members, paths.toDF("cluster", "path"), ["cluster"])
            .withColumn("path", F.concat(ancestors, F.array("cluster")))
            .drop("cluster")
        )
    return paths
