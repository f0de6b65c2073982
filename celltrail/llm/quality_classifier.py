"""Score document quality with a small neural network over pooled random-indexing word vectors.

Each word has a fixed sparse index vector derived from its hash. Its embedding is the sum of its
neighbours' index vectors across the corpus (Kanerva et al., 2000), which takes one pass and no
labels. Words are hashed into an embedding table of `table_rows` rows, which bounds the model size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.llm.arrays import Ragged
from celltrail.llm.network import Network, fit_network
from celltrail.llm.tasks import apply_text_udf, sum_over_texts
from celltrail.llm.words import tokenize_with_punctuation

_NUM_HASH_BUCKETS = 2**15
_EMBEDDING_DIM = 64
#: The non-zero entries of an index vector.
_RANDOM_INDEX_SIGNS = (1, -1, 1, -1)
_LAGS = (1, 2)
_N_FEATURES = _EMBEDDING_DIM + len(_LAGS) + 2
#: Downweight the mean embedding so that its many dimensions do not dominate the other features.
_FEATURE_SCALES = np.where(np.arange(_N_FEATURES) < _EMBEDDING_DIM, 0.25, 1.0)
#: Pseudo-count added to the word count when averaging, to stabilise features of very short texts.
_SMOOTHING_WORDS = 20
_WORD_BATCH_SIZE = 2**14


def _hash_to_rows(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (hashes % len(table)).view(np.int64)


def _accumulate_context_vectors(table: np.ndarray, texts: pa.Array) -> None:
    hashes, offsets = tokenize_with_punctuation(texts)
    has_previous = np.ones(len(hashes) + 1, bool)
    has_previous[offsets] = False
    right_idx = np.flatnonzero(has_previous)
    left = hashes[right_idx - 1]
    right = hashes[right_idx]
    for words, neighbours in ((left, right), (right, left)):
        row_starts = _hash_to_rows(table, words) * _EMBEDDING_DIM
        hash_bytes = neighbours.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        for byte_idx, sign in enumerate(_RANDOM_INDEX_SIGNS, start=4):
            np.add.at(
                table.reshape(-1),
                row_starts + hash_bytes[:, byte_idx] % _EMBEDDING_DIM,
                sign,
            )


def train_word_vectors(
    documents: DataFrame, table_rows: int = _NUM_HASH_BUCKETS
) -> np.ndarray:
    """Train a table of unit word vectors on all documents, with their common component removed.

    Words that hash to the same row share a vector, dominated by the most frequent of them. Of n
    distinct words, a fraction of about exp(-n / `table_rows`) are collision-free. Each row takes
    512 bytes per task during aggregation, and 256 bytes in the result.
    """
    if table_rows < 1:
        raise ValueError(f"table_rows must be at least 1, not {table_rows}")

    def l2_normalise(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
        )

    context_sums = sum_over_texts(
        documents, _accumulate_context_vectors, (table_rows, _EMBEDDING_DIM), np.int64
    )
    vectors = context_sums.astype(np.float32)
    mean_direction = l2_normalise(vectors.sum(axis=0, keepdims=True))
    return l2_normalise(vectors - vectors @ mean_direction.T * mean_direction)


def extract_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's mean embedding, nearby-word similarities, embedding norm and log length."""
    hashes, offsets = tokenize_with_punctuation(texts)
    features = np.zeros((len(texts), _N_FEATURES))
    for sums, row_indices in zip(
        features, Ragged(_hash_to_rows(vectors, hashes), offsets).lists()
    ):
        for start in range(0, len(row_indices), _WORD_BATCH_SIZE):
            embeddings = vectors.take(
                row_indices[start : start + _WORD_BATCH_SIZE + max(_LAGS)], axis=0
            )
            sums[:_EMBEDDING_DIM] += np.einsum("ij->j", embeddings[:_WORD_BATCH_SIZE])
            for feature_idx, lag in enumerate(_LAGS, start=_EMBEDDING_DIM):
                shifted = embeddings[lag : lag + _WORD_BATCH_SIZE]
                sums[feature_idx] += np.vdot(embeddings[: len(shifted)], shifted)
    n_words = np.diff(offsets) + _SMOOTHING_WORDS
    features /= n_words[:, None]
    features[:, -2] = np.linalg.norm(features[:, :_EMBEDDING_DIM], axis=1)
    features[:, -1] = np.log(n_words)
    return features


def _extract_feature_lists(vectors: np.ndarray, texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * _N_FEATURES
    return Ragged(extract_features(vectors, texts).reshape(-1), offsets).to_list_array()


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and scoring network. Takes 256 bytes per `vectors` row, about 8 MB by default."""

    vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.network.probabilities(extract_features(self.vectors, texts))
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    table_rows: int = _NUM_HASH_BUCKETS,
) -> QualityModel:
    """Train word vectors on all documents, then fit `labels.quality` on up to `max_examples`.

    Examples are sampled by a hash of `doc_id`, and features come from their text only. Null labels
    and labels with no matching document are ignored; multiple labels for a document are averaged.
    With no examples, every score is 0.5. Increasing `table_rows` reduces hash collisions: see
    `train_word_vectors`.
    """
    vectors = train_word_vectors(documents, table_rows)
    doc_id_hash = F.xxhash64("doc_id")
    sampled_labels_df = (
        labels.filter(F.col("quality").isNotNull())
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .orderBy(doc_id_hash)
        .limit(max_examples)
    )
    features_col = apply_text_udf(
        documents.sparkSession,
        partial(_extract_feature_lists, vectors),
        "array<double>",
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "target", features_col.alias("features"))
        .groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return QualityModel(
        vectors, fit_network(features, examples["target"].to_numpy(), _FEATURE_SCALES)
    )


def with_quality_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the predicted probability that the full `text` has label 1.

    Null text is treated as empty. Each row is scored independently, using only its text.
    """
    return documents.withColumn(
        "score", apply_text_udf(documents.sparkSession, model.scores, "double")
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return documents.filter(
        apply_text_udf(documents.sparkSession, model.scores, "double") >= min_score
    )
