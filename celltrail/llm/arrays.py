"""NumPy helpers for vectorised processing of text batches."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: 2 ** 64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_SPAN = 48


class Ragged(NamedTuple):
    """Variable-length lists in one flat array: list i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes in an Arrow string or binary array."""
        _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from an Arrow array of numeric lists."""
        bounds = lists.offsets.to_numpy()
        return cls(lists.flatten().to_numpy(), bounds - bounds[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lists(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each list as one value."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_list_array(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> 32
    values *= GOLDEN_RATIO_64
    values ^= values >> 29
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are vectorised in eight-byte blocks."""
    blocks = sliding_uint64(data)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + GOLDEN_RATIO_64
    )
    hashes += lengths.astype(np.uint64)
    active_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[active_spans] - offset
        next_blocks = (
            blocks[starts[active_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active_spans] = mix64(
            hashes[active_spans] * GOLDEN_RATIO_64 ^ next_blocks
        )
        active_spans = active_spans[remaining > 8]
    hashes[active_spans] = digest_spans(
        data, starts[active_spans], lengths[active_spans]
    )
    return hashes


def digest_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the XXH3 hash of each byte span."""
    view = memoryview(data)
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    digests = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans)
    return np.fromiter(digests, np.uint64, len(starts))
