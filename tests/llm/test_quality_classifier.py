"""Test classifier components against Python references, and the full model on held-out data."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from celltrail.llm import quality_classifier
from celltrail.llm.network import fit_network, fit_temperature, sigmoid
from celltrail.llm.queries import score_quality
from celltrail.llm.words import tokenize_with_punctuation
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    stored,
    write_documents,
    write_table,
)
from tests.support import collect_rows, make_df


def lookup_embeddings(embeddings: np.ndarray, text: str) -> np.ndarray:
    return embeddings[
        tokenize_with_punctuation(pa.array([text])).values % len(embeddings)
    ]


def test_words_with_same_context_have_similar_embeddings(spark):
    texts = [
        "red cat runs",
        "red dog runs",
        "seven cups broke",
        generate_text(random.Random(1), 500),
    ]
    embeddings = quality_classifier.train_word_vectors(
        make_documents_df(spark, list(enumerate(texts)))
    )
    cat, dog, cups = lookup_embeddings(embeddings, "cat dog cups")
    assert cat @ dog == pytest.approx(1) and cat @ cups < 0.5
    single_partition_embeddings = quality_classifier.train_word_vectors(
        make_documents_df(spark, list(enumerate(texts)), 1)
    )
    assert np.array_equal(embeddings, single_partition_embeddings)


def test_larger_embedding_table_resolves_hash_collision(spark):
    vocabulary = np.array([f"word{n}" for n in range(2**18)])
    hashes = tokenize_with_punctuation(pa.array(vocabulary.tolist())).values
    is_resolved_collision = (hashes % 2**15 == hashes[0] % 2**15) & (
        hashes % 50_000 != hashes[0] % 50_000
    )
    common = vocabulary[0]
    rare = vocabulary[is_resolved_collision][0]
    texts = [f"seven {common} broke"] * 50 + [f"red {rare} runs", "red dog runs"]
    corpus_df = make_documents_df(
        spark, list(enumerate([*texts, generate_text(random.Random(1), 5_000)]))
    )
    colliding_vectors = lookup_embeddings(
        quality_classifier.train_word_vectors(corpus_df), f"{common} {rare}"
    )
    assert np.array_equal(*colliding_vectors)

    labels_df = make_df(spark, "doc_id long, quality int", [(0, 0), (51, 1)])
    model = quality_classifier.train_quality_model(
        corpus_df, labels_df, table_rows=50_000
    )
    common_vector, rare_vector, dog_vector = lookup_embeddings(
        model.vectors, f"{common} {rare} dog"
    )
    assert (
        rare_vector @ dog_vector == pytest.approx(1)
        and rare_vector @ common_vector < 0.5
    )
    features = quality_classifier.extract_features(model.vectors, pa.array([rare]))
    assert features[0, :64] == pytest.approx(rare_vector / 21)


def test_pooling_does_not_truncate_long_text():
    embeddings = np.random.default_rng(1).normal(size=(2**15, 64)).astype(np.float32)
    text = generate_text(random.Random(1), 40_000)
    vectors = lookup_embeddings(embeddings, text).astype(float)
    sums = [
        *vectors.sum(axis=0),
        sum(first @ second for first, second in pairwise(vectors)),
    ]
    features = quality_classifier.extract_features(embeddings, pa.array(["", text]))
    assert features[1, :65] == pytest.approx(
        np.array(sums) / (len(vectors) + 20), abs=1e-4
    )
    assert np.isfinite(features).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3_000, 2))
    targets = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2_000], targets[:2_000])
    assert (
        np.mean((network.probabilities(points[2_000:]) > 0.5) == targets[2_000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_tables, tmp_path
):
    predictions = {
        row.doc_id: row for row in score_quality(spark, medium_tables).collect()
    }
    labels = stored(medium_tables, "labels", "doc_id", "quality")
    for quality in (0, 1):
        held_out_rows = [
            predictions[doc_id]
            for doc_id, label in labels
            if label == quality and predictions[doc_id].held_out
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) >= 0.9

    flipped_labels = [
        (doc_id, label ^ predictions[doc_id].held_out) for doc_id, label in labels
    ]
    write_table(
        tmp_path, "labels", {"doc_id": "int64", "quality": "int32"}, flipped_labels
    )
    data_dir = write_documents(
        tmp_path, stored(medium_tables, "documents", "doc_id", "text")
    )
    assert {
        row.doc_id: row for row in score_quality(spark, data_dir).collect()
    } == predictions


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(9008, 1)],
        [(9008, 1), (9008, 0), (9001, 0), (9004, None), (None, 1), (5, 0)],
    ],
    ids=["no labels", "one label", "odd labels"],
)
def test_edge_case_rows_get_valid_probabilities(spark, labels):
    corpus_df = make_documents_df(spark, generate_edge_case_rows())
    model = quality_classifier.train_quality_model(
        corpus_df, make_df(spark, "doc_id long, quality int", labels), max_examples=2
    )
    scores = collect_rows(
        quality_classifier.with_quality_score(corpus_df, model), "text", "score"
    )
    assert scores.total() == len(generate_edge_case_rows())
    assert all(0 <= score <= 1 and (labels or score == 0.5) for _, score in scores)
    assert len({round(score, 9) for text, score in scores if not text}) == 1
    assert (
        quality_classifier.filter_by_quality_score(corpus_df, model).columns
        == corpus_df.columns
    )
