"""Graph traversal: connected components and hop distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.graphs.contraction import (
    with_cluster_paths,
    coarsen,
    seeded_hash,
    to_undirected,
    drop_self_loops,
)
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import union_by_name
from celltrail.scratch import frees_scratch, materialise


def _merge_at_random(edges: DataFrame, level: int) -> DataFrame:
    """Point each node at the node with the lowest hash among itself and its neighbours.

    Following two pointers instead of one merges more nodes per pass over the edges. Each seed is
    reused for three levels, since a star contracts in one step when its centre has the lowest hash.
    """

    def priority(endpoint: str) -> Column:
        return F.struct(
            seeded_hash(level // 3, endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )

    min_priority = F.min(F.least(priority("src"), priority("dst")))
    pointers = materialise(drop_self_loops(edges).groupBy("src").agg(min_priority.node))
    second_hop = pointers.toDF("via", "cluster")
    return lookup_join(pointers.toDF("node", "via"), second_hop, ["via"], "inner").drop(
        "via"
    )


@frees_scratch
def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component` id, treating `links` as undirected edges.

    Randomised contraction (Bögeholz, Brand and Todor, 2020) needs a number of levels that is
    logarithmic in the size of a component, regardless of its diameter.
    """
    edges = materialise(to_undirected(links.withColumn("weight", F.lit(1))))
    levels = [merges for merges, _ in coarsen(edges, _merge_at_random)]
    return (
        with_cluster_paths(nodes, levels)
        .withColumn("component", F.col("path")[0])
        .drop("path")
    )


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Return the nearest `seed` (smallest on ties) and `hops` for each `node` within `max_hops`."""
    edges = materialise(edges.select("src", "dst"))
    visited = seeds.select("node", F.lit(0).alias("hops"), F.col("node").alias("seed"))
    for hops in range(1, max_hops + 1):
        visited = materialise(visited)
        frontier = visited.filter(F.col("hops") == hops - 1)
        candidates = edges.join(frontier, F.col("src") == F.col("node")).select(
            F.col("dst").alias("node"), F.lit(hops).alias("hops"), "seed"
        )
        nearest = F.min(F.struct("hops", "seed")).alias("nearest")
        visited = (
            union_by_name(visited, candidates)
            .groupBy("node")
            .agg(nearest)
            .select("node", "nearest.*")
        )
    return visited
