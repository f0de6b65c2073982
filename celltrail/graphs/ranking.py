"""Weighted PageRank.

Edges are mapped to integer ids, partitioned and sorted once, so each iteration shuffles only
scores. The edges of a high-degree node are sharded, and its score is replicated to each shard.

A score is `base * (1 + bonus)`. The base is the uniform contribution from teleportation and
dangling nodes, so only nodes with incoming contributions need a row.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from celltrail.operators.rows import union_by_name
from celltrail.scratch import checkpoint, materialise
from celltrail.session import get_shuffle_partitions


def _build_nodes(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Return each node's in and out weights, last shard index and integer join key `id`."""
    endpoints = union_by_name(
        edges.select(F.col("src").alias("node"), F.col("weight").alias("weight_out")),
        edges.select(F.col("dst").alias("node"), F.col("weight").alias("weight_in")),
    )
    nodes = endpoints.groupBy("node").agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("weight_in", "weight_out")
        ),
        F.floor(F.count("weight_out") / edges_per_shard)
        .cast("int")
        .alias("last_shard"),
    )
    # Materialise the ids before use so that a task retry cannot change them.
    return materialise(nodes.withColumn("id", F.monotonically_increasing_id()))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the transition probability (`share`) from each `sender` and `shard` to each `id`."""
    senders = nodes.select("node", "id", "last_shard", "weight_out")
    return (
        edges.join(
            senders.toDF("src", "sender", "sender_shards", "sender_weight"), "src"
        )
        .join(nodes, F.col("dst") == F.col("node"))
        .select(
            "sender",
            F.pmod(F.hash("id"), F.col("sender_shards") + 1).alias("shard"),
            "id",
            "last_shard",
            (F.col("weight") / F.col("sender_weight")).alias("share"),
        )
        .repartition(num_partitions, "sender", "shard")
        .sortWithinPartitions("sender", "shard")
    )


def _relative_score() -> Column:
    return 1 + F.coalesce("bonus", F.lit(0.0))


def _propagate_scores(
    transitions: DataFrame, bonuses: DataFrame
) -> tuple[DataFrame, float]:
    """Return each node's incoming relative score (`amount`) for one iteration, and the total."""
    shards = F.explode(F.sequence(F.lit(0), "last_shard")).alias("shard")
    senders = bonuses.select(F.col("id").alias("sender"), shards, "bonus")
    observation = Observation()
    contributions = checkpoint(
        transitions.join(senders.hint("merge"), ["sender", "shard"], "left")
        .groupBy("id", "last_shard")
        .agg(F.sum(F.col("share") * _relative_score()).alias("amount"))
        .observe(observation, F.sum("amount").alias("total"))
    )
    return contributions, observation.get["total"]


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 20_000,
) -> DataFrame:
    """Return `weight_in`, `weight_out` and the PageRank `score` per `node` of a directed graph.

    Dangling nodes (no outgoing edges) distribute their score across all nodes, so scores sum to 1.
    """
    edges = materialise(edges)
    nodes = _build_nodes(edges, edges_per_shard)
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select(
            "node", "weight_in", "weight_out", F.lit(0.0).alias("score")
        )

    # Use at least two partitions, since Spark would reshuffle a single partition for every join.
    num_partitions = min(
        edges.count() // edges_per_shard + 2, get_shuffle_partitions(edges.sparkSession)
    )
    transitions = _build_transitions(edges, nodes, num_partitions).persist()
    base = 1 / node_count
    bonuses = nodes.filter(F.lit(False)).select(
        "id", "last_shard", F.lit(0.0).alias("bonus")
    )
    try:
        for _ in range(iterations):
            contributions, total = _propagate_scores(transitions, bonuses)
            damped_base = damping * base
            base = (1 - damped_base * total) / node_count
            bonuses = contributions.withColumn(
                "bonus", F.col("amount") * (damped_base / base)
            )
    finally:
        transitions.unpersist()
    return nodes.join(bonuses, "id", "left").select(
        "node", "weight_in", "weight_out", (base * _relative_score()).alias("score")
    )
