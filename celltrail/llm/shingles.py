"""Word shingle sets, and bucket signatures for finding candidate pairs in a set-similarity join."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from celltrail.llm.arrays import GOLDEN_RATIO_64, is_run_start, mix64
from celltrail.llm.words import tokenize_on_whitespace

_MAX_UINT64 = 2**64 - 1


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_size` words.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    words = tokenize_on_whitespace(texts)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], shingle_size - 1), 0)
    hashes = padded[: len(padded) - shingle_size + 1]
    for offset in range(1, shingle_size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (shingle_size - 1)
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + n])
        for start, n in zip(starts.tolist(), counts.tolist())
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def _size_classes(min_size: int, max_size: int) -> Iterator[int]:
    """Yield the upper bound of each set-size class that overlaps [`min_size`, `max_size`]."""
    upper_bound = 0
    while upper_bound < max_size:
        upper_bound += max(1, upper_bound // 2)
        if upper_bound >= min_size:
            yield upper_bound


def compute_bucket_signatures(
    shingles: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, int]:
    """Return `(signatures, slack)` for a shingle set.

    Any different set whose similarity meets `threshold` shares more than `slack` of the signatures.

    Shingles are bucketed by hash, and a signature identifies one bucket's exact contents. Sets that
    differ in d shingles differ in at most d buckets (Arasu, Ganti and Kaushik, 2006), so their
    d + 1 + `slack` largest buckets are enough. The bucket count depends on the size class of a
    pair's smaller set, so signatures are generated for every class that the smaller set can be in.
    """
    numerator, denominator = threshold.as_integer_ratio()
    signatures, slacks = [np.empty(0, np.uint64)], []
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    for upper_bound in _size_classes(
        math.ceil(len(shingles) * threshold), len(shingles)
    ):
        class_max_diff, set_max_diff = (
            n * (denominator - numerator) // numerator
            for n in (upper_bound, min(upper_bound, len(shingles)))
        )
        if set_max_diff == 0:
            continue
        slack = 1 + class_max_diff // 5
        buckets = np.arange(
            class_max_diff + class_max_diff // 8 + 2 + slack, dtype=np.uint64
        )
        offsets = np.append(
            shingles.searchsorted(buckets * (_MAX_UINT64 // len(buckets))),
            len(shingles),
        )
        largest_buckets = (offsets[:-1] - offsets[1:]).argsort(kind="stable")[
            : set_max_diff + 1 + slack
        ]
        bucket_sums = (
            prefix_sums[offsets[largest_buckets + 1]]
            - prefix_sums[offsets[largest_buckets]]
        )
        signatures.append(
            bucket_sums
            + (buckets[largest_buckets] + (upper_bound << 32)) * GOLDEN_RATIO_64
        )
        slacks.append(slack)
    return np.concatenate(signatures), min(slacks, default=0)
