"""SA-IS suffix arrays (Nong, Zhang and Chan, 2009) and longest common prefix (LCP) arrays."""

import numpy as np

from celltrail.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    sliding_uint64,
    concat_ranges,
)

_EMPTY_SLOT = -1
#: Shorter runs of suffixes are induced in a scalar loop, where vectorising would cost more.
_SHORT_RUN = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `data`, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=symbols[:-1], dtype=np.int32)
    return _sort_suffixes(symbols)[1:] if len(data) else symbols[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols that end in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & is_run_start(is_s_type)
    is_lms[0] = False
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions])]
    )
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    ranks = _rank_lms_substrings(text, lms_positions, substring_order)
    suffix_order = (
        substring_order if ranks.max() + 1 == len(ranks) else _sort_suffixes(ranks)
    )
    return _induced_sort(text, is_s_type, lms_positions[suffix_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than the next suffix.

    The type is constant within a run of equal symbols and is determined at the end of the run.
    """
    run_starts = np.flatnonzero(is_run_start(text))
    is_ascending = text[run_starts[:-1]] < text[run_starts[1:]]
    return np.append(np.repeat(is_ascending, np.diff(run_starts)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring from one LMS position to the next."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new_rank = is_run_start(lengths, text[starts])
    tie_candidates = np.flatnonzero(~is_new_rank)
    current, previous = (
        text[concat_ranges(starts[idx], lengths[tie_candidates])]
        for idx in (tie_candidates, tie_candidates - 1)
    )
    is_new_rank[tie_candidates] = np.logical_or.reduceat(
        current != previous, lengths_to_offsets(lengths[tie_candidates])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from `sorted_lms`, then the S-type suffixes from the L-type ones."""
    n_symbols = int(text.max()) + 1
    bucket_sizes, l_type_counts, lms_counts = (
        np.bincount(symbols, minlength=n_symbols)
        for symbols in (text, text[~is_s_type], text[sorted_lms])
    )
    # Left-to-right pass, over buckets sized for only the L-type and LMS suffixes.
    heads = lengths_to_offsets(l_type_counts + lms_counts)
    slots = np.full(heads[-1], _EMPTY_SLOT, np.int32)
    slots[concat_ranges(heads[:-1] + l_type_counts, lms_counts)] = sorted_lms
    _induce_pass(slots, heads, np.roll(np.where(is_s_type, _EMPTY_SLOT, text), 1))
    l_type_suffixes = slots[~is_s_type[slots]]

    # The right-to-left pass is the same scan over the reversed array.
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    reversed_order = np.full(len(text), _EMPTY_SLOT, np.int32)
    order = reversed_order[::-1]
    order[0] = len(text) - 1
    order[concat_ranges(bucket_offsets[:-1], l_type_counts)] = l_type_suffixes
    predecessor_buckets = np.roll(np.where(is_s_type, text, _EMPTY_SLOT), 1)
    predecessor_buckets[0] = _EMPTY_SLOT
    _induce_pass(reversed_order, len(text) - bucket_offsets[1:], predecessor_buckets)
    return order


def _induce_pass(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan `slots` and, for each suffix i, insert suffix i - 1 at the head of its bucket.

    `predecessor_buckets[i]` is that bucket, or `_EMPTY_SLOT` if this pass skips the suffix. Slots
    before the first empty one are independent, so they are processed as one vectorised batch.
    """
    slot_view, head_view, bucket_view = map(
        memoryview, (slots, heads, predecessor_buckets)
    )
    cursor = batch_size = 0
    while cursor < len(slots):
        lookahead = slots[cursor : cursor + 4 * (batch_size + _SHORT_RUN)]
        min_idx = int(lookahead.argmin())
        batch_size = min_idx if lookahead[min_idx] == _EMPTY_SLOT else len(lookahead)
        if batch_size < _SHORT_RUN:
            batch_size = _SHORT_RUN
            for suffix in slot_view[cursor : cursor + batch_size]:
                if (bucket := bucket_view[suffix]) != _EMPTY_SLOT:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
        else:
            buckets = predecessor_buckets[lookahead[:batch_size]]
            inducing_idx = np.flatnonzero(buckets != _EMPTY_SLOT)
            sort_keys = buckets[inducing_idx].astype(np.int64) << 32 | inducing_idx
            sort_keys.sort()
            buckets = sort_keys >> 32
            rank_in_bucket = np.arange(len(sort_keys))
            rank_in_bucket -= np.maximum.accumulate(
                rank_in_bucket * is_run_start(buckets)
            )
            slots[heads[buckets] + rank_in_bucket] = (
                lookahead[sort_keys & 0xFFFFFFFF] - 1
            )
            np.add.at(heads, buckets, 1)
        cursor += batch_size


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, in text order.

    When the same byte precedes both suffixes, the LCP is one less than at the previous position.
    Only the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009),
    eight bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array[:-1])
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessor) == 1) & (
        data[:-1] == np.append(data, 0)[predecessor[:-1]]
    )

    match_ends = np.zeros(size, np.int64)
    active, offset = np.flatnonzero(~is_reducible), 0
    while len(active):
        n_remaining = size - offset - np.maximum(active, predecessor[active])
        diff_bits = words[active + offset] ^ words[predecessor[active] + offset]
        n_matched = np.minimum(
            np.bitwise_count(~diff_bits & diff_bits - 1) >> 3, n_remaining
        )
        match_ends[active] = active + offset + n_matched
        active = active[n_matched == 8]
        offset = offset + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)
