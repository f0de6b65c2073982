"""Task-local metric-space similarity join using set distances and pivot-based partitioning.

Jaccard distance obeys the triangle inequality. If a set's nearest pivot is p, any set within
`radius` of it is at most 2 * `radius` further from p than from its own nearest pivot (Jacox and
Samet, 2008). So a region's *members*, the sets nearest to its pivot, only need to be compared with
its *candidates*: the members plus the sets in that window beyond the region's boundary. Sets within
half the `radius` of the pivot form its *core* and all match each other without being compared.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from celltrail.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
)
from celltrail.llm.tasks import split_by_size

N_PIVOTS = 16
#: Accept a split only if it leaves less than this fraction of the original candidate pairs.
MAX_SPLIT_FRACTION = 0.6

_SMALL_REGION_SIZE = 8
_EPSILON = 1e-9
_CELLS_PER_BATCH = 2**20
#: Approximate cost of counting one pair by index, measured in cells of a matrix product.
_CELLS_PER_PAIR = 256

Sets = Sequence[np.ndarray]


def compute_intersection_sizes(rows: Sets, columns: Sets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Common elements are counted with a dense matrix product, and rare ones pair by pair.
    """
    elements = np.concatenate([*rows, *columns])
    order = elements.argsort(kind="stable")
    set_ids = parent_indices(_set_sizes([*rows, *columns]))[order]
    first = np.flatnonzero(is_run_start(elements[order]))
    n_sets = np.diff(first, append=len(set_ids))
    n_rows = np.add.reduceat(set_ids < len(rows), first, dtype=np.int64)
    n_pairs = n_rows * (n_sets - n_rows)

    counts = np.zeros((len(rows), len(columns)), np.int32)
    is_common = n_pairs * _CELLS_PER_PAIR > counts.size
    common = np.flatnonzero(is_common)
    width = len(rows) + len(columns)
    for batch in split_by_size(np.arange(len(common)) * width, _CELLS_PER_BATCH):
        starts = first[common[batch]]
        lengths = n_sets[common[batch]]
        incidence = np.zeros((len(starts), width), np.float32)
        incidence[parent_indices(lengths), set_ids[concat_ranges(starts, lengths)]] = 1
        counts += (incidence[:, : len(rows)].T @ incidence[:, len(rows) :]).astype(
            np.int32
        )
    rare = np.flatnonzero((n_pairs > 0) & ~is_common)
    for batch in split_by_size(
        lengths_to_offsets(n_pairs[rare])[:-1], _CELLS_PER_BATCH
    ):
        starts = first[rare[batch]]
        row_counts = n_rows[rare[batch]]
        n_cols = np.repeat(n_sets[rare[batch]] - row_counts, row_counts)
        row = np.repeat(set_ids[concat_ranges(starts, row_counts)], n_cols)
        col = set_ids[
            concat_ranges(np.repeat(starts + row_counts, row_counts), n_cols)
        ] - len(rows)
        np.add.at(counts.reshape(-1), row * len(columns) + col, np.int32(1))
    return counts


def _set_sizes(sets: Sets) -> np.ndarray:
    return np.array([len(elements) for elements in sets])


def are_similar(rows: Sets, columns: Sets, threshold: Fraction) -> np.ndarray:
    """Test whether each pair's Jaccard similarity is at least `threshold`, in exact arithmetic."""
    numer, denom = threshold.as_integer_ratio()
    min_overlap = np.add.outer(
        _set_sizes(rows) * numer, _set_sizes(columns) * numer + numer + denom - 1
    )
    min_overlap //= numer + denom
    return compute_intersection_sizes(rows, columns) >= min_overlap


def assign_to_pivots(
    sets: Sets, pivots: Sets, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return three set-by-pivot masks: nearest pivot, in the pivot's window, and in its core."""
    overlap = compute_intersection_sizes(sets, pivots)
    distances = 1 - overlap / (
        np.add.outer(_set_sizes(sets), _set_sizes(pivots)) - overlap
    )
    is_nearest = distances.argmin(axis=1)[:, None] == np.arange(len(pivots))
    radius = float(1 - threshold)
    window_limit = distances.min(axis=1, keepdims=True) + 2 * radius
    return (
        is_nearest,
        distances <= window_limit + _EPSILON,
        distances <= radius / 2 - _EPSILON,
    )


def join_region(
    sets: Sets, members: np.ndarray, candidates: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (members, candidates, match matrix) per subregion. Each member appears exactly once.

    `members` and `candidates` are indices into `sets`, which should be in no particular order.
    """

    def take_sets(indices: np.ndarray) -> Sets:
        return [sets[index] for index in indices.tolist()]

    if len(members) > _SMALL_REGION_SIZE:
        all_ids = np.union1d(members, candidates)
        pivots = take_sets(members[: min(N_PIVOTS, len(members) // 4)])
        is_nearest, in_window, _ = assign_to_pivots(
            take_sets(all_ids), pivots, threshold
        )
        is_member = is_nearest[all_ids.searchsorted(members)].T
        is_candidate = in_window[all_ids.searchsorted(candidates)].T
        n_pairs = is_member.sum(axis=1) @ is_candidate.sum(axis=1)
        if n_pairs < MAX_SPLIT_FRACTION * len(members) * len(candidates):
            for pivot in np.flatnonzero(is_member.any(axis=1)):
                subregion = members[is_member[pivot]], candidates[is_candidate[pivot]]
                yield from join_region(sets, *subregion, threshold)
            return
    yield members, candidates, are_similar(
        take_sets(members), take_sets(candidates), threshold
    )


def merge_components(
    labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, edges: np.ndarray
):
    """Update `labels` in place to the smallest set index in each connected component."""
    for row in np.flatnonzero(edges.any(axis=1)):
        connected = np.append(labels[columns[edges[row]]], labels[rows[row]])
        if connected.min() != connected.max():
            label_map = np.arange(len(labels))
            label_map[connected] = connected.min()
            labels[:] = label_map[labels]
