"""Detect verbatim or paraphrased benchmark items in documents.

Every document passage is compared with the item passages by cosine similarity in a latent space.
Short quotes carry too little weight to be found that way, so every word n-gram is also looked up in
an exact-match index. Each candidate is then verified by aligning the item with the nearby document
words using their longest common subsequence (LCS). A fuzzy match must also leak the item's answer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.llm.arrays import Ragged
from celltrail.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    nest_with_key,
    sanitise_text,
)
from celltrail.llm.latent_space import (
    BLOCK_WORDS,
    N_TERMS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
)
from celltrail.llm.tasks import Batches, map_batches, split_by_size, slice_texts
from celltrail.llm.word_runs import NgramIndex
from celltrail.llm.words import tokenize_normalised
from celltrail.operators.rows import union_by_name
from celltrail.scratch import materialise

_LEAKS_SCHEMA = "position long, variant long, item_id long, first_word long, overlap double, kind string"
_SCORE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for detecting a leaked item. Word matching ignores case and punctuation."""

    #: A candidate's minimum cosine similarity to an item passage, and the minimum fraction of that
    #: passage's TF-IDF weight it must contain.
    min_cosine: float = 0.3
    #: Minimum fraction of an item's words matched in order for a `copy`. For an `excerpt`, the same
    #: threshold applies to a passage starting at any word of the item.
    copy_overlap: float = 0.8
    #: Minimum fraction for a `paraphrase`, which also needs `answer_share` of the answer's weight
    #: nearby. Without an answer the item text is used instead, so its rare words must be present.
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.5
    #: Minimum number of matching words, since fewer can match by chance. Shorter items never match.
    #: Question and answer words are counted together.
    min_words: int = 6
    #: This many consecutive item words, or all of a shorter item, count as at least an `excerpt`
    #: regardless of cosine similarity and weight.
    quote_words: int = 13


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm, one table row per step (Hyyro, 2004)."""
    position_masks = defaultdict(int)
    for pos, word in enumerate(first):
        position_masks[word] |= 1 << pos
    row = all_bits = (1 << len(first)) - 1
    for word in second:
        if matches := row & position_masks.get(word, 0):
            row = (row + matches | row - matches) & all_bits
    return len(first) - row.bit_count()


def _best_alignment(query: list[int], words: np.ndarray, start: int) -> tuple[int, int]:
    """Return the LCS length and offset of the best window (1.5x the query length) near `start`."""
    width = len(query) * 3 // 2
    step = max(1, len(query) // 4)
    search_radius = 2 * BLOCK_WORDS + step
    starts = range(max(0, start - search_radius), max(0, start) + search_radius, step)
    return max(
        (lcs_length(query, words[pos : pos + width].tolist()), pos) for pos in starts
    )


def _find_excerpt_start(
    item_words: list[int],
    offset: int,
    words: np.ndarray,
    start: int,
    min_overlap: float,
) -> int | None:
    """Locate a match near `start` for an item passage that begins within a block of `offset`."""
    size = 2 * BLOCK_WORDS
    min_offset = max(0, offset - BLOCK_WORDS)
    max_offset = max(offset, min(offset + BLOCK_WORDS, len(item_words) - size))
    # The LCS of the whole range with the context is an upper bound for any single passage.
    context = words[max(0, start - 2 * size) : start + 4 * size].tolist()
    upper_bound = lcs_length(item_words[min_offset : max_offset + size], context)
    for shift in sorted(range(min_offset - offset, max_offset - offset + 1), key=abs):
        passage = item_words[offset + shift : offset + shift + size]
        if upper_bound >= min_overlap * len(passage):
            n_matched, match_start = _best_alignment(passage, words, start + shift)
            if n_matched >= min_overlap * len(passage):
                return match_start
    return None


def _get_list_at(lists: Ragged, index: int) -> np.ndarray:
    return lists.values[lists.bounds[index] : lists.bounds[index + 1]]


def _build_item_variants(items: pa.Table) -> pa.Table:
    """Return each question alone and with its answer appended, if any, under the same `number`."""
    items = items.append_column("number", pa.array(np.arange(len(items))))
    with_answers = items.filter(
        tokenize_normalised(items["answer"].combine_chunks()).lengths > 0
    )
    separator = pa.scalar(" ", items["text"].type)
    joined = pc.binary_join_element_wise(
        with_answers["text"], with_answers["answer"], separator
    )
    with_answers = with_answers.set_column(
        items.column_names.index("text"), items.field("text"), joined
    )
    return pa.concat_tables([items, with_answers])


class _LeakSearcher:
    """Searches texts for one block of benchmark items, as expanded by `_build_item_variants`."""

    def __init__(
        self,
        items: pa.Table,
        space: LatentSpace,
        weights: np.ndarray,
        criteria: LeakCriteria,
    ):
        self._item_ids = items["item_id"].to_pylist()
        self._numbers = items["number"].to_pylist()
        self._items = Passages(items["text"].combine_chunks())
        self._answers = tokenize_normalised(items["answer"].combine_chunks())
        self._space = space
        self._weights = weights
        self._rule = criteria
        vectors = space.embed(self._items)
        self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self._directions = (vectors / self._lengths[:, None]).T
        ngram_sizes = np.minimum(self._items.words.lengths, criteria.quote_words)
        ngram_sizes[self._items.words.lengths < criteria.min_words] = 0
        self._quotes = [
            NgramIndex(self._items.words, np.flatnonzero(ngram_sizes == size), size)
            for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist()
        ]

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the best match per text and item: text index, item id, first word, overlap, kind."""
        passages, best_matches = Passages(texts), {}
        for text_idx, start, item_idx, offset, is_quote in self._places(passages):
            pair = text_idx, self._numbers[item_idx]
            overlap, *_ = best_matches.get(pair, [0])
            if overlap < 1:
                match = self._verify(
                    _get_list_at(passages.words, text_idx),
                    start,
                    item_idx,
                    offset,
                    is_quote,
                )
                if match and match[0] > overlap:
                    best_matches[pair] = match
        for (text_idx, item_idx), (overlap, first_word, kind) in best_matches.items():
            yield text_idx, self._item_ids[item_idx], first_word, overlap, kind

    def _places(self, passages: Passages) -> Iterator[tuple[int, int, int, int, bool]]:
        """Yield candidates: text index and word offset, item index and word offset, quote flag."""
        for doc_idx, query_idx in self._candidates(passages):
            text_location = int(passages.text[doc_idx]), int(
                passages.first_word[doc_idx]
            )
            item_location = int(self._items.text[query_idx]), int(
                self._items.first_word[query_idx]
            )
            yield *text_location, *item_location, False
        for ngram_index in self._quotes:
            for location in ngram_index.shared_with(passages.words):
                yield *location, True

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        vectors = self._space.embed(passages)
        threshold = self._rule.min_cosine
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for chunk in split_by_size(
            np.arange(len(vectors)) * (64 + len(self._lengths)), _SCORE_BATCH_SIZE
        ):
            # A passage with a smaller norm than the item's is normalised by the item's norm instead.
            dot_products = vectors[chunk] @ self._directions
            hits = np.flatnonzero(dot_products >= threshold * self._lengths)
            doc_idx, query_idx = np.divmod(hits, len(self._lengths))
            is_similar = (
                dot_products[doc_idx, query_idx] >= threshold * norms[chunk][doc_idx]
            )
            doc_idx = doc_idx[is_similar] + chunk.start
            query_idx = query_idx[is_similar]
            # Different items can have similar embeddings, so disambiguate by weighted term overlap.
            doc_terms = passages.terms(doc_idx)
            query_terms = self._items.terms(query_idx)
            weight = self._weights[query_terms] ** 2
            is_shared = (query_terms[:, :, None] == doc_terms[:, None, :]).any(axis=2)
            is_candidate = (weight * is_shared).sum(axis=1) >= threshold * weight.sum(
                axis=1
            )
            yield from zip(
                doc_idx[is_candidate].tolist(), query_idx[is_candidate].tolist()
            )

    def _verify(
        self, words: np.ndarray, start: int, item_idx: int, offset: int, is_quote: bool
    ) -> tuple[float, int, str] | None:
        criteria = self._rule
        question = _get_list_at(self._items.words, item_idx)
        n_matched, match_start = _best_alignment(
            question.tolist(), words, start - offset
        )
        overlap = n_matched / len(question)
        if n_matched < criteria.min_words:
            return None
        if overlap >= criteria.copy_overlap:
            return overlap, match_start, "copy"
        if overlap >= criteria.paraphrase_overlap:
            answer = _get_list_at(self._answers, item_idx)
            context = words[
                max(0, match_start - BLOCK_WORDS) : match_start
                + 2 * (len(question) + len(answer) + 8)
            ]
            answer = np.unique(answer if len(answer) else question)
            weight = self._weights[np.maximum(answer % N_TERMS, 1)] ** 2
            if (
                weight[np.isin(answer, context)].sum()
                >= criteria.answer_share * weight.sum()
            ):
                return overlap, match_start, "paraphrase"
        if is_quote:
            return overlap, start, "excerpt"
        match_start = _find_excerpt_start(
            question.tolist(), offset, words, start, criteria.copy_overlap
        )
        return None if match_start is None else (overlap, match_start, "excerpt")


def _search_batches(searcher: _LeakSearcher, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            if leaks := list(searcher.leaks(batch["text"][chunk])):
                row_indices, item_ids, *details = zip(*leaks)
                keys = (
                    batch[chunk]
                    .select(DOCUMENT_KEY_COLUMNS)
                    .take(list(row_indices))
                    .columns
                )
                names = [
                    *DOCUMENT_KEY_COLUMNS,
                    "item_id",
                    "first_word",
                    "overlap",
                    "kind",
                ]
                yield pa.record_batch(
                    [*keys, pa.array(item_ids, pa.int64()), *details], names
                )


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items, hash-partitioned into blocks of about `block_chars`."""
    answer = sanitise_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitise_text().alias("text"),
        answer.alias("answer"),
    ).distinct()
    n_chars = items.agg(F.sum(F.length(F.concat("text", "answer")) + 1)).first()[0] or 1
    n_blocks = math.ceil(n_chars / block_chars)
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        yield block_items.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    block_chars: int = 100_000,
) -> DataFrame:
    """Return one row per `document_key` and `item_id` for each benchmark item a document leaks.

    Each row has the match's `kind`, its approximate word offset in the document (`first_word`) and
    the fraction of the item's words matched in order (`overlap`). Items have a `text` column and an
    optional `answer` column. Each question is searched for with and without its answer, and the
    better match is kept. Nulls are treated as empty; documents and items without words never match.

    Tasks hold `block_chars` of the benchmark at a time. Each block has its own latent space of
    `rank` dimensions and takes two passes over all documents, which are never shuffled.
    """
    weights = compute_idf(documents)
    texts = documents.select(*document_key(), sanitise_text().alias("text"))
    leak_dfs = [documents.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for items in map(_build_item_variants, _item_blocks(benchmark, block_chars)):
        item_texts = items["text"].combine_chunks()
        if len(tokenize_normalised(item_texts).values):
            space = fit_latent_space(documents, item_texts, weights, rank)
            search = partial(
                _search_batches, _LeakSearcher(items, space, weights, criteria)
            )
            leak_dfs.append(
                materialise(map_batches(texts, search, _LEAKS_SCHEMA).distinct())
            )
    return union_by_name(*leak_dfs)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leaked item count `n_items` and best match.

    Every input row has an output row, even if its id is null or duplicated. See `find_leaks`.
    """
    match = F.struct("overlap", "item_id", "first_word", "kind")
    leaks = find_leaks(documents, benchmark, **options).groupBy(*DOCUMENT_KEY_COLUMNS)
    leaks = materialise(
        leaks.agg(F.count("*").alias("n_items"), F.max(match).alias("closest"))
    )
    return (
        documents.select("doc_id", *document_key())
        .join(leaks, DOCUMENT_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.*",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows matched by `find_leaks` and return the rest unchanged."""
    leaks = find_leaks(documents, benchmark, **options).select(*DOCUMENT_KEY_COLUMNS)
    return (
        nest_with_key(documents)
        .join(leaks, DOCUMENT_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
