"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomised SVD."""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltrail.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from celltrail.llm.tasks import sum_over_texts
from celltrail.llm.words import tokenize_normalised

#: Words per block. Passages are sliding windows of two blocks with a stride of one block.
BLOCK_WORDS = 16
#: Number of hash buckets (terms) for words. Term 0 is reserved for padding.
N_TERMS = 2**20

_OVERSAMPLING = 16
_BLOCKS_PER_BATCH = 96


def _to_padded_blocks(lists: Ragged, spacing: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as zero-padded rows of width `BLOCK_WORDS`, and each list's row offset."""
    row_offsets = lengths_to_offsets(-(-lists.lengths // BLOCK_WORDS) + spacing)
    blocks = np.zeros((row_offsets[-1], BLOCK_WORDS), np.int32)
    blocks.reshape(-1)[
        concat_ranges(row_offsets[:-1] * BLOCK_WORDS, lists.lengths)
    ] = lists.values
    return blocks, row_offsets


def _sum_rows_by_block(matrix: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` indexed by each block. Row 0 must be all zeros."""
    # Batch blocks with similar amounts of padding so that the padding can be skipped.
    blocks = np.sort(blocks, axis=1)
    n_zeros = np.count_nonzero(blocks == 0, axis=1).astype(np.uint8)
    order = n_zeros.argsort(kind="stable")
    sums = np.empty((len(blocks), matrix.shape[1]), np.float32)
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        batch = order[start : start + _BLOCKS_PER_BATCH]
        sums[batch] = matrix.take(blocks[batch, n_zeros[batch[0]] :].T, axis=0).sum(
            axis=0
        )
    return sums


class Passages:
    """A sparse passage-term matrix for texts split into passages with 50% overlap.

    A term counts at most once in each of a passage's two blocks, which caps term frequency.
    """

    def __init__(self, texts: pa.Array):
        self.words = tokenize_normalised(texts)
        terms = np.maximum(self.words.values % N_TERMS, 1)
        # Append an empty block to each text so that a single-block text still forms a passage.
        self.blocks, block_offsets = _to_padded_blocks(
            Ragged(terms, self.words.bounds), spacing=1
        )
        self.blocks.sort(axis=1)
        self.blocks[:, 1:] *= self.blocks[:, 1:] != self.blocks[:, :-1]

        n_passages = np.maximum(np.diff(block_offsets) - 2, self.words.lengths > 0)
        self.text = parent_indices(n_passages)
        self.first_word = concat_ranges(0, n_passages) * BLOCK_WORDS
        self._first_block = concat_ranges(block_offsets[:-1], n_passages)

    def terms(self, passage_indices: np.ndarray) -> np.ndarray:
        first_block = self._first_block[passage_indices]
        return np.hstack([self.blocks[first_block], self.blocks[first_block + 1]])

    def times(self, matrix: np.ndarray, term_rows: np.ndarray) -> np.ndarray:
        """Multiply the passage-term matrix by `matrix`; `term_rows` maps terms to its rows."""
        block_sums = _sum_rows_by_block(matrix, term_rows[self.blocks])
        return block_sums[self._first_block] + block_sums[self._first_block + 1]

    def add_transposed_times(
        self, total: np.ndarray, matrix: np.ndarray, term_rows: np.ndarray
    ):
        """Add the transposed passage-term matrix times `matrix` to `total` in place."""
        block_sums = np.zeros((1 + len(self.blocks), matrix.shape[1]), np.float32)
        block_sums[1 + self._first_block] = matrix
        block_sums[2 + self._first_block] += matrix
        rows = term_rows[self.blocks].reshape(-1)
        nonzero_indices = np.flatnonzero(rows)
        entries = np.sort(
            rows[nonzero_indices].astype(np.int64) << 32
            | 1 + nonzero_indices // BLOCK_WORDS
        )
        counts = np.bincount(rows[nonzero_indices])
        active_rows = np.flatnonzero(counts)
        postings, row_offsets = _to_padded_blocks(
            Ragged(entries & 0xFFFFFFFF, lengths_to_offsets(counts[active_rows])), 0
        )
        total[active_rows] += np.add.reduceat(
            _sum_rows_by_block(block_sums, postings), row_offsets[:-1]
        )


def _add_block_counts(counts: np.ndarray, texts: pa.Array) -> None:
    blocks = Passages(texts).blocks
    np.add.at(counts, blocks[blocks > 0], 1)
    counts[0] += len(blocks) - len(texts)


def compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF from the fraction of corpus blocks that contain it."""
    counts = sum_over_texts(documents, _add_block_counts, (N_TERMS,), np.int64)
    idf = 1 + np.log((1 + counts[0]) / (1 + counts))
    idf[0] = 0
    return idf.astype(np.float32)


@dataclass(frozen=True)
class LatentSpace:
    """A linear projection from a passage's terms to a low-dimensional embedding."""

    #: The sorted vocabulary, starting with term 0.
    terms: np.ndarray
    #: Projection matrix with one row per vocabulary term, already scaled by its IDF.
    matrix: np.ndarray

    @cached_property
    def term_rows(self) -> np.ndarray:
        rows = np.zeros(N_TERMS, np.int32)
        rows[self.terms] = np.arange(len(self.terms))
        return rows

    def embed(self, passages: Passages) -> np.ndarray:
        return passages.times(self.matrix, self.term_rows)


def _add_sketch(probe: LatentSpace, sketch: np.ndarray, texts: pa.Array) -> None:
    passages = Passages(texts)
    passages.add_transposed_times(sketch, probe.embed(passages), probe.term_rows)
    # The row for term 0 is otherwise unused, so it stores the passage count.
    sketch[0] += len(passages.text)


def fit_latent_space(
    documents: DataFrame, queries: pa.Array, idf: np.ndarray, rank: int, seed: int = 0
) -> LatentSpace:
    """Fit the top right singular vectors of the TF-IDF matrix A of document and query passages.

    A only has columns for terms in `queries`, since no other term affects a dot product with a
    query. Query and document passages get equal total weight; otherwise the space would capture
    only the most frequent words. One distributed pass computes AᵀAΩ for a random Ω, and the
    Nyström step (Tropp et al., 2017) recovers the singular vectors from that small sketch.
    """
    terms = np.union1d(Passages(queries).blocks, [0])
    term_idf = idf[terms, None]
    shape = (len(terms), rank + _OVERSAMPLING)
    omega = np.random.default_rng(seed).standard_normal(shape, np.float32)
    update_sketch = partial(_add_sketch, LatentSpace(terms, term_idf * omega))

    document_sketch = sum_over_texts(documents, update_sketch, shape, np.float64)
    query_sketch = np.zeros(shape)
    update_sketch(query_sketch, queries)
    sketch = term_idf * sum(
        part / max(part[0, 0], 1) for part in (document_sketch, query_sketch)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(omega.T @ sketch)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-5
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors = np.linalg.svd(factor, full_matrices=False).U[:, :rank]
    return LatentSpace(terms, (term_idf * singular_vectors).astype(np.float32))
