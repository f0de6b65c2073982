"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

1. Collapse all documents with identical shingle sets into one node.
2. Block the nodes on signatures that similar sets always share, so that no similar pair spans two
   blocks. This is needed because pivots cannot separate unrelated texts, which are all at
   distance 1 from each other.
3. Find the links (similar pairs) with the metric-space join, using the blocks as initial regions.

Shingles are compared by their 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.graphs.contraction import contract_edges, drop_self_loops
from celltrail.graphs.traversal import connected_components
from celltrail.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, nest_with_key
from celltrail.llm.metric_join import metric_join
from celltrail.llm.shingles import compute_bucket_signatures, compute_shingle_sets
from celltrail.llm.tasks import apply_text_udf
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import union_by_name
from celltrail.scratch import frees_scratch, materialise

_PROFILE_SCHEMA = (
    "struct<set_key:binary,n_shingles:long,signatures:array<long>,spare:long>"
)


def _as_longs(hash_arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashes.view(np.int64) for hashes in hash_arrays], pa.list_(pa.int64())
    )


def _compute_profiles(size: int, similarity: Fraction, texts: pa.Array) -> pa.Array:
    sets = compute_shingle_sets(texts, size)
    signatures, spare_counts = zip(
        *(compute_bucket_signatures(shingles, similarity) for shingles in sets)
    )
    fields = {
        "set_key": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "signatures": _as_longs(signatures),
        "spare": pa.array(spare_counts, pa.int64()),
    }
    return pa.record_batch(fields).to_struct_array()


def _document_struct() -> Column:
    return F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")


@frees_scratch
def _rows_and_nodes(texts: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Return each row with its `set_key`, plus one `node` row per distinct non-empty shingle set.

    Only node rows keep their signatures, which account for most of the data size.
    """
    profile = apply_text_udf(
        texts.sparkSession,
        partial(_compute_profiles, size, similarity),
        _PROFILE_SCHEMA,
    )
    rows = materialise(
        texts.withColumn("profile", profile).select(
            "doc_id", *DOCUMENT_KEY_COLUMNS, "profile.*"
        )
    )
    nodes = (
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles", "spare")
        .agg(F.min(_document_struct()), F.count("*"), F.first("signatures"))
        .toDF("set_key", "n_shingles", "spare", "first", "copies", "signatures")
        .withColumn("node", F.monotonically_increasing_id())
    )
    return union_by_name(rows.drop("signatures"), nodes)


def _find_components(links: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` in `src`. Every `dst` must also be a `src`.

    Most components are already stars centred on their minimum node, so only edges between stars
    are traversed.
    """
    stars = materialise(links.groupBy("src").agg(F.min("dst")).toDF("node", "cluster"))
    inter_star_edges = materialise(
        drop_self_loops(contract_edges(links.withColumn("weight", F.lit(1)), stars))
    )
    if not inter_star_edges.isEmpty():
        stars = connected_components(
            stars.toDF("member", "node"), inter_star_edges
        ).drop("node")
    return stars.toDF("node", "component")


@frees_scratch
def _assign_regions(nodes: DataFrame) -> DataFrame:
    """Assign a `region` to each `node` that may have a link, such that no link crosses regions."""
    node_signatures = nodes.select(
        "node", "spare", F.explode("signatures").alias("signature")
    )
    shared_signatures = materialise(
        node_signatures.groupBy("signature").count().filter(F.col("count") > 1)
    )
    # Prefix filtering: similar sets share more than `spare` signatures, so they still share one
    # after the `spare` most frequent are dropped.
    rarest_first = F.sort_array(
        F.collect_list(F.struct("count", "signature"))
    ).signature
    prefix_length = F.greatest(F.count("*") - F.col("spare"), F.lit(0))
    prefix_signatures = materialise(
        node_signatures.join(shared_signatures, "signature")
        .groupBy("node", "spare")
        .agg(F.slice(rarest_first, 1, prefix_length).alias("signatures"))
        .select(F.col("node").alias("src"), F.explode("signatures").alias("signature"))
    )
    buckets = prefix_signatures.groupBy("signature").agg(
        F.min("src").alias("dst"), F.count("*").alias("n_sets")
    )
    links = prefix_signatures.join(
        materialise(buckets.filter("n_sets > 1")), "signature"
    ).select("src", "dst")
    return _find_components(materialise(links.distinct())).toDF("node", "region")


@frees_scratch
def _group_documents(
    documents: DataFrame, size: int, threshold: float, task_weight: int
) -> DataFrame:
    """Return each row's id, shingle and link counts, and the key of its group's `first` document."""
    if size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be in (0, 1]"
        )
    spark = documents.sparkSession
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(F.col("doc_id").cast("long"), *document_key(), "text")
    rows_and_nodes = _rows_and_nodes(texts, size, similarity)
    rows = rows_and_nodes.filter("node IS NULL").select(
        "doc_id", *DOCUMENT_KEY_COLUMNS, "set_key", "n_shingles"
    )
    nodes = rows_and_nodes.filter("node IS NOT NULL")

    shingles = apply_text_udf(
        spark, lambda texts: _as_longs(compute_shingle_sets(texts, size)), "array<long>"
    )
    sets = materialise(
        nodes.join(_assign_regions(nodes), "node")
        .select("region", "node", "copies", "n_shingles", "first.*")
        .join(texts.drop("doc_id"), DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .select("region", "node", "copies", "n_shingles", shingles.alias("shingles"))
    )
    links = metric_join(sets, similarity, task_weight)

    components = _find_components(links).join(nodes.select("node", "first"), "node")
    representatives = components.groupBy("component").agg(
        F.min("first").alias("earliest")
    )
    link_counts = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    results = (
        nodes.join(
            lookup_join(components.drop("first"), representatives, ["component"]),
            "node",
            "left",
        )
        .join(link_counts, "node", "left")
        .select(
            "set_key",
            F.coalesce("earliest", "first").alias("first"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return rows.join(results, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first", _document_struct()).alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_weight: int = 2**19,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    Two rows are linked if the Jaccard similarity of their shingles is at least `threshold`. Text is
    tokenised on ASCII whitespace, with A to Z lowercased. `component_id` is the minimum `doc_id` in
    the row's connected component, including the row itself. Null texts and texts without words have
    no links. Rows with duplicate or null ids are processed normally, and extra columns are ignored.

    `task_weight` is the approximate number of shingles on each side of a task's comparison. It does
    not affect the result.
    """
    groups = _group_documents(documents, shingle_words, threshold, task_weight)
    component_id = F.col("first.doc_id").alias("component_id")
    return groups.select("doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_weight: int = 2**19,
) -> DataFrame:
    """Keep the first row by `document_key`, unchanged, from each of the `near_duplicate_groups`."""
    representatives = _group_documents(
        documents, shingle_words, threshold, task_weight
    ).select("first.*")
    keyed_rows = nest_with_key(documents).join(
        representatives.select(*DOCUMENT_KEY_COLUMNS).distinct(),
        DOCUMENT_KEY_COLUMNS,
        "left_semi",
    )
    return keyed_rows.dropDuplicates(DOCUMENT_KEY_COLUMNS).select("row.*")
