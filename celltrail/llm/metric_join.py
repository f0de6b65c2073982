"""Distributed metric-space join that partitions regions around pivots until each fits in a task.

The *members* table records each `region` in which a set is a resident or a candidate; see
`voronoi`. It omits the shingles, so a discarded split costs little. Large regions that pivots
cannot split, such as many near-duplicates all about `radius` apart, are partitioned into tiles.
Links (similar pairs) are never output in full: each set gets a link count and one link that keeps
its component connected.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.llm import voronoi
from celltrail.llm.arrays import Ragged
from celltrail.llm.tasks import Batches, iter_groups, map_groups, numbers
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import union_by_name
from celltrail.scratch import materialise

#: Fixed overhead added to each set's shingle count, which also bounds the number of sets per task.
_SET_WEIGHT = 256
_ROLE_COLUMNS = ("is_resident", "is_candidate")
_SET_COLUMNS = ("region", "node", "copies", "weight")
_ASSIGNMENT_SCHEMA = """region long, node long, copies long, weight long,
    is_resident boolean, is_candidate boolean, in_core boolean, pivot long"""


def _shard_index(n_shards: Column | int) -> Column:
    """Hash each set to one of `n_shards` shards within its region."""
    return F.pmod(F.xxhash64("node", "region"), F.lit(n_shards))


def _with_part_counts(members: DataFrame, task_weight: int) -> DataFrame:
    """Add each region's task-sized shard counts: `n_rows` (residents), `n_columns` (candidates)."""
    shard_counts = (
        F.ceil(F.sum(F.when(F.col(role), F.col("weight"))) / task_weight)
        for role in _ROLE_COLUMNS
    )
    regions = (
        members.groupBy("region")
        .agg(*shard_counts)
        .toDF("region", "n_rows", "n_columns")
        .dropna()
    )
    return materialise(members.join(materialise(regions), "region"))


def _assign_to_pivots(similarity: Fraction, shares: pa.RecordBatch) -> Batches:
    for shard in iter_groups(shares, "task"):
        is_pivot = shard["is_pivot"].to_numpy(zero_copy_only=False)
        pivots, members = shard.filter(is_pivot).sort_by("node"), shard.filter(
            ~is_pivot
        )
        if len(members) == 0:
            continue
        sets, pivot_sets = (
            Ragged.of_lists(batch["shingles"]).lists() for batch in (members, pivots)
        )
        is_nearest, in_window, in_core = voronoi.assign_to_pivots(
            sets, pivot_sets, similarity
        )
        is_resident, is_candidate = numbers(members, *_ROLE_COLUMNS)
        resident_mask = is_nearest & is_resident[:, None]
        candidate_mask = in_window & is_candidate[:, None]
        member_indices, pivot_indices = indices = np.nonzero(
            resident_mask | candidate_mask
        )
        yield pa.record_batch(
            {
                **{name: members[name].take(member_indices) for name in _SET_COLUMNS},
                "is_resident": resident_mask[indices],
                "is_candidate": candidate_mask[indices],
                "in_core": in_core[indices],
                "pivot": pivots["node"].take(pivot_indices),
            }
        )


def _split(members: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign members to subregions, each keyed by a `pivot` sampled from the region's residents."""
    members = members.withColumn("n_shares", F.col("n_rows") + F.col("n_columns"))
    pivots = (
        members.filter("is_resident")
        .groupBy("region", "n_shares", _shard_index(voronoi.N_PIVOTS))
        .agg(F.min_by("node", F.xxhash64("region", "node")).alias("node"))
        .select(
            "region", "node", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
        )
        .toDF("region", "node", "share")
    )
    sharded_members = members.select(
        *_SET_COLUMNS, *_ROLE_COLUMNS, _shard_index(F.col("n_shares")).alias("share")
    )
    shards = (
        union_by_name(sharded_members, pivots)
        .withColumns(
            {"task": F.xxhash64("region", "share"), "is_pivot": F.isnull("weight")}
        )
        .join(sets.select("node", "shingles"), "node")
    )
    assign_batch = partial(_assign_to_pivots, similarity)
    return materialise(map_groups(shards, "task", assign_batch, _ASSIGNMENT_SCHEMA))


def _regions_worth_splitting(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the regions where splitting substantially reduces the number of pairs to compare."""

    def count_pairs(condition: Column) -> Column:
        n_residents, n_candidates = (
            F.count_if(F.col(role) & condition) for role in _ROLE_COLUMNS
        )
        return n_residents.cast("double") * n_candidates

    pair_budgets = members.groupBy("region").agg(
        count_pairs(F.lit(True)) * voronoi.MAX_SPLIT_FRACTION
    )
    negated_costs = assignments.groupBy("region", "pivot").agg(
        count_pairs(F.col("in_core")) - count_pairs(F.lit(True))
    )
    gain_terms = pair_budgets.union(negated_costs.drop("pivot")).toDF("region", "pairs")
    gains = gain_terms.groupBy("region").agg(F.sum("pairs").alias("gain"))
    return materialise(gains.filter("gain > 0").select("region"))


def _core_links(assignments: DataFrame) -> DataFrame:
    """Derive the links within each core from its counts, without pairwise comparisons."""
    core = assignments.filter("in_core")
    candidate_copies = F.col("copies") * F.col("is_candidate").cast("long")
    totals = core.groupBy("region", "pivot").agg(F.sum(candidate_copies).alias("total"))
    n_links = F.when(F.col("is_resident"), F.col("total") - candidate_copies).otherwise(
        0
    )
    links = lookup_join(core, totals, ["region", "pivot"]).select(
        "node", "pivot", n_links
    )
    return links.toDF("src", "dst", "n_links")


def _subregions(assignments: DataFrame) -> DataFrame:
    """Build two subregions per pivot.

    One pairs core residents with non-core candidates; the other pairs non-core residents with all
    candidates.
    """
    is_core_subregion = F.col("of_core")
    in_core = F.col("in_core")
    return (
        assignments.withColumn("of_core", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "region": F.xxhash64("region", "pivot", is_core_subregion),
                "is_resident": F.col("is_resident") & (in_core == is_core_subregion),
                "is_candidate": F.col("is_candidate") & ~(in_core & is_core_subregion),
            }
        )
        .filter("is_resident OR is_candidate")
        .select(*_SET_COLUMNS, *_ROLE_COLUMNS)
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate residents to every tile in their row and candidates to every tile in their column."""
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row_start = _shard_index(n_rows) * n_columns
    column = _shard_index(n_columns)
    row_tiles = F.when(
        F.col("is_resident"), F.sequence(row_start, row_start + n_columns - 1)
    )
    column_tiles = F.when(
        F.col("is_candidate"), F.sequence(column, n_rows * n_columns - 1, n_columns)
    )
    tiles = F.array_distinct(
        F.flatten(F.array_compact(F.array(row_tiles, column_tiles)))
    )
    tile = F.col("tile")
    return members.withColumn("tile", F.explode(tiles)).select(
        F.xxhash64("region", "tile").alias("task"),
        "node",
        (F.col("is_resident") & (tile - tile % n_columns == row_start)).alias(
            "is_resident"
        ),
        (F.col("is_candidate") & (tile % n_columns == column)).alias("is_candidate"),
    )


def _join_tiles(similarity: Fraction, tiles: pa.RecordBatch) -> Batches:
    tiles = tiles.sort_by([("task", "ascending"), ("draw", "ascending")])
    root_ids, link_counts = [], []
    for tile in iter_groups(tiles, "task"):
        node_ids, copies, *role_masks = numbers(tile, "node", "copies", *_ROLE_COLUMNS)
        sets = Ragged.of_lists(tile["shingles"]).lists()
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        residents, candidates = map(np.flatnonzero, role_masks)
        for rows, columns, links in voronoi.join_region(
            sets, residents, candidates, similarity
        ):
            links &= rows[:, None] != columns
            n_links[rows] = np.einsum("ij,j->i", links, copies[columns])
            voronoi.merge_components(roots, rows, columns, links)
        root_ids.append(node_ids[roots])
        link_counts.append(n_links)
    columns = [tiles["node"], np.concatenate(root_ids), np.concatenate(link_counts)]
    yield pa.record_batch(columns, ["src", "dst", "n_links"])


def metric_join(sets: DataFrame, similarity: Fraction, task_weight: int) -> DataFrame:
    """Run a similarity self-join within each `region`, given `node`, `n_shingles` and `shingles`.

    The output edges (`src`, `dst`) have the same connected components as the full similarity graph.
    Summing `n_links` for a `src` gives the total `copies` of all other sets similar to it.
    """
    initial_roles = {role: F.lit(True) for role in _ROLE_COLUMNS}
    weighted_sets = sets.withColumns(
        {"weight": F.col("n_shingles") + _SET_WEIGHT, **initial_roles}
    )
    members = weighted_sets.select(*_SET_COLUMNS, *_ROLE_COLUMNS)
    leaf_members = []
    links = []
    fits_in_task = F.col("n_rows") * F.col("n_columns") == 1
    while True:
        members = _with_part_counts(members, task_weight)
        if (oversized := members.filter(~fits_in_task)).isEmpty():
            break
        assignments = _split(oversized, sets, similarity)
        if (
            regions_to_split := _regions_worth_splitting(oversized, assignments)
        ).isEmpty():
            break
        assignments = assignments.join(regions_to_split, "region", "left_semi")
        leaf_members.append(members.join(regions_to_split, "region", "left_anti"))
        links.append(_core_links(assignments))
        members = _subregions(assignments)

    tiled_sets = _tiles(union_by_name(members, *leaf_members)).join(
        sets.select("node", "copies", "shingles"), "node"
    )
    with_sort_key = tiled_sets.withColumn("draw", F.xxhash64("node"))
    join_batch = partial(_join_tiles, similarity)
    links.append(
        map_groups(
            with_sort_key, "task", join_batch, "src long, dst long, n_links long"
        )
    )
    return materialise(union_by_name(*links))
