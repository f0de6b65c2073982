"""Find word n-grams shared between texts and indexed sources, at any offset in either."""

from collections.abc import Iterator

import numpy as np

from celltrail.llm.arrays import GOLDEN_RATIO_64, Ragged, is_run_start, concat_ranges
from celltrail.llm.tasks import split_by_size

#: Number of leading hash bits in the prefilter, which lets most n-grams skip the index search.
_FILTER_BITS = 20


def _hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete window of `length` consecutive tokens."""
    hashes = np.zeros(max(0, len(tokens) - length + 1), np.uint64)
    for offset in range(length):
        hashes += tokens[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _first_unique_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the first row index of each distinct combination of values, sorted by those values."""
    order = np.lexsort(columns[::-1])
    return order[is_run_start(*(column[order] for column in columns))]


class NgramIndex:
    """Index of all n-grams in the selected sources, which must have at least `length` tokens."""

    def __init__(self, sources: Ragged, source_ids: np.ndarray, length: int):
        counts = sources.lengths[source_ids] - length + 1
        source = np.repeat(source_ids, counts)
        offset = concat_ranges(0, counts)
        hashes = _hash_ngrams(sources.values, length)[sources.bounds[source] + offset]
        unique = _first_unique_indices(hashes, source)
        self._hashes = hashes[unique]
        self._source = source[unique]
        self._offset = offset[unique]
        self._length = length
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[_leading_bits(hashes)] = True

    def shared_with(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield the start of each match as (text, token offset, source, token offset).

        A match longer than one n-gram is reported once. An n-gram repeated within a text or source
        is reported only at its first occurrence.
        """
        hashes = _hash_ngrams(texts.values, self._length)
        positions = np.flatnonzero(self._may_hold[_leading_bits(hashes)])
        hashes = hashes[positions]
        text = texts.bounds.searchsorted(positions, "right") - 1
        first = self._hashes.searchsorted(hashes)
        counts = self._hashes.searchsorted(hashes, "right") - first
        hits = np.flatnonzero(
            (counts > 0) & (positions + self._length <= texts.bounds[text + 1])
        )
        hits = np.sort(hits[_first_unique_indices(text[hits], hashes[hits])])
        # A single text matches each index entry at most once, however many sources share an n-gram.
        for batch in split_by_size(text[hits], 1):
            ngrams = hits[batch]
            text_id = int(text[ngrams[0]])
            entries = concat_ranges(first[ngrams], counts[ngrams])
            start = np.repeat(positions[ngrams] - texts.bounds[text_id], counts[ngrams])
            source = self._source[entries]
            offset = self._offset[entries]
            for row in _first_unique_indices(source, start - offset):
                yield text_id, int(start[row]), int(source[row]), int(offset[row])
