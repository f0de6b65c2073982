"""Test the Jaccard similarity join and its components against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from celltrail.llm import metric_join, voronoi
from celltrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from celltrail.llm.queries import group_near_duplicates
from celltrail.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from celltrail.llm.shingles import compute_bucket_signatures
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_rows,
    collect_sql_rows,
    stored,
    words,
    write_documents,
)
from tests.support import collect_rows


def jaccard(first: set, second: set) -> Fraction:
    return Fraction(len(first & second), len(first | second))


def brute_force_near_duplicates(
    rows, shingle_size: int, threshold: Fraction
) -> Counter:
    shingles = {
        doc_id: set(zip(*(text.split()[i:] for i in range(shingle_size))))
        for doc_id, text in rows
    }
    components, n_links = {doc_id: doc_id for doc_id in shingles}, Counter()
    for pair in combinations(shingles, 2):
        if jaccard(*map(shingles.get, pair)) >= threshold:
            n_links.update(pair)
            min_label, max_label = sorted(map(components.get, pair))
            if min_label != max_label:
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return Counter(
        (doc_id, len(shingles[doc_id]), components[doc_id], n_links[doc_id])
        for doc_id in shingles
    )


def generate_overlapping_texts(rng: random.Random, count: int) -> list[str]:
    """Return overlapping windows of one text, forming a near-duplicate chain with disjoint ends."""
    source = words(rng, 9 * count + 60)
    starts = np.cumsum(rng.choices([0, 1, 2, 3, 9], k=count))
    return [" ".join(source[start : start + 60]) for start in starts]


@pytest.mark.parametrize(
    "similarity", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)]
)
def test_signature_overlap_exceeds_slack_at_similarity_threshold(similarity):
    rng = np.random.default_rng(1)
    for n_shared in [*range(1, 150), 1_000, 5_000] * 3:
        n_unshared = int(n_shared / similarity) - n_shared
        members = rng.integers(0, 2**64, n_shared + n_unshared, np.uint64)
        offset = rng.choice([0, rng.integers(n_unshared + 1)])
        (first, first_slack), (second, second_slack) = (
            compute_bucket_signatures(np.sort(subset), similarity)
            for subset in (members[: n_shared + offset], members[offset:])
        )
        assert n_unshared == 0 or len(np.intersect1d(first, second)) > max(
            first_slack, second_slack
        )


def test_pivot_pruning_finds_all_matches_with_fewer_comparisons():
    rng, similarity = random.Random(1), Fraction(4, 5)
    sets = [
        np.arange(start, start + rng.randint(30, 40))
        for start in rng.sample(range(500), 300)
    ]
    indices = np.arange(len(sets))
    links = Counter()
    n_compared = 0
    for rows, columns, match_mask in voronoi.join_region(
        sets, indices, indices, similarity
    ):
        links.update(
            (rows[row], columns[column]) for row, column in np.argwhere(match_mask)
        )
        n_compared += match_mask.size
    python_sets = [set(members.tolist()) for members in sets]
    pairs = ((a, b) for a in indices for b in indices)
    assert links == Counter(
        (a, b)
        for a, b in pairs
        if jaccard(python_sets[a], python_sets[b]) >= similarity
    )
    assert n_compared < len(sets) ** 2 / 2


def test_oversized_regions_are_split_and_tiled(spark, monkeypatch):
    rng = random.Random(2)
    split_calls = []
    original_split = metric_join._split
    base_words = words(rng, 60)
    cluster = [
        " ".join(word + "s" * (rng.random() < 0.02) for word in base_words)
        for _ in range(120)
    ]
    texts = generate_overlapping_texts(rng, 180) + cluster + [cluster[0]] * 100
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    monkeypatch.setattr(
        metric_join,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), 3, 0.8, task_weight=12_000
    )
    assert collect_rows(groups_df) == brute_force_near_duplicates(
        rows, 3, Fraction(4, 5)
    )
    assert len(split_calls) > 1


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    text = " ".join(words(random.Random(4), 100))
    tile_row_counts = []
    original_tiles = metric_join._tiles

    def tiles_spy(members_df):
        tile_row_counts.append(original_tiles(members_df).count())
        return original_tiles(members_df)

    monkeypatch.setattr(metric_join, "_tiles", tiles_spy)
    cluster_df = make_documents_df(
        spark, [(doc_id, f"{text} {doc_id // 2}") for doc_id in range(4_000)]
    )
    groups_df = near_duplicate_groups(cluster_df, task_weight=12_000)
    assert collect_rows(groups_df, "component_id", "n_links") == {(0, 3_999): 4_000}
    assert tile_row_counts == [0]


def test_sample_and_edge_case_groups_match_reference_sql(
    spark, medium_tables, tmp_path
):
    tokens = [f"w{i}" for i in range(12)]
    short_texts = [
        "One  TWO",
        "one two",
        "two one",
        "ONE",
        "É",
        "é",
        "a a a",
        "a a a a",
        "a a",
    ]
    boundary_texts = [" ".join(tokens[:end]) for end in (12, 11, 10)]
    rows = (
        stored(medium_tables, "documents", "doc_id", "text") + generate_edge_case_rows()
    )
    data_dir = write_documents(
        tmp_path, rows + list(enumerate(short_texts + boundary_texts, 5_000))
    )
    groups = collect_rows(group_near_duplicates(spark, data_dir))
    assert groups == collect_sql_rows(data_dir, NEAR_DUPLICATE_GROUPS)
    assert {(5_010, 9, 5_009, 1), (5_011, 8, 5_011, 0)} < set(groups)


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(words(random.Random(3), 100))
    duplicates = [(7, text + " more"), (None, text), (5, text.upper())]
    corpus_df = make_documents_df(
        spark, [(3, text), (3, text), *duplicates, *generate_edge_case_rows()]
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == Counter(
        {(3, text), *generate_edge_case_rows()}
    )
