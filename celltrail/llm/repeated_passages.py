"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is the substring of `window` bytes at some position of a text. Its *anchor* (minimizer)
is the minimum hash of its k-grams, so equal windows have equal anchors at any position. A *segment*
is a run of consecutive windows with the same anchor. Sharding by anchor thus misses no duplicates.

1. Shuffle only the segment hashes. A segment with a unique anchor contains no duplicates, and
   identical segments are represented by their first occurrence.
2. Fetch and shard the bytes of the remaining segments. Each shard's suffix array and longest common
   prefix (LCP) array identify equal windows, and all but the first occurrence are removed.
3. Handle skew: an anchor with too many segments for one shard, such as a common line, is split by
   repeating these steps on its segments with longer anchors.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    is_run_start,
    digest_spans,
    sliding_uint64,
    parent_indices,
    concat_ranges,
)
from celltrail.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key
from celltrail.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from celltrail.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    numbers,
    split_by_size,
    slice_texts,
)
from celltrail.operators.rows import union_by_name
from celltrail.scratch import frees_scratch, materialise

_ALONE, _CONTESTED, _COPY = range(3)
#: Each text to segment is a document's bytes from offset `origin`; initially the whole document.
_TEXT_KEYS = [*DOCUMENT_KEY_COLUMNS, "origin"]
_SEGMENT_KEYS = [*DOCUMENT_KEY_COLUMNS, "start"]
_SPAN_SCHEMA = "position long, variant long, start int, length int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, origin int, anchor long, state byte"
_MIN_ANCHOR_BYTES = 8
#: Hashing makes about a dozen passes over a batch, so keep it small enough for the CPU cache.
_HASH_BATCH_SIZE = 2**16


def _sliding_reduce(
    combine: Callable, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Widen sliding-window aggregates from `width` to `target_width` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = first * GOLDEN_RATIO_64
    combined ^= combined >> 29
    combined += second
    return combined


def _cut(window: int, anchor_bytes: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Split texts into segments.

    A segment that contains its anchor twice may have internal duplicates, so it is `_CONTESTED`.
    """
    data, offsets = Ragged.of_bytes(texts["bytes"])
    kgram_hashes = _sliding_reduce(
        _combine_hashes, sliding_uint64(data).copy(), _MIN_ANCHOR_BYTES, anchor_bytes
    )
    anchors = _sliding_reduce(np.minimum, kgram_hashes, 1, window - anchor_bytes + 1)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(anchors)] = is_run_start(anchors)
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    max_windows = 4 * window
    for run in np.flatnonzero(np.diff(boundaries) > max_windows):
        is_boundary[boundaries[run] : boundaries[run + 1] : max_windows] = True
    boundaries = np.flatnonzero(is_boundary)
    state = np.full(len(boundaries), _ALONE, np.int8)
    is_repeated_anchor = (
        kgram_hashes[window - anchor_bytes :] == anchors
    ) & ~is_boundary[: len(anchors)]
    state[np.searchsorted(boundaries, np.flatnonzero(is_repeated_anchor)) - 1] = (
        _CONTESTED
    )

    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_idx = np.flatnonzero(boundaries[:-1] < window_ends[text_idx])
    text_idx, starts, lengths = (
        text_idx[valid_idx],
        boundaries[valid_idx],
        np.diff(boundaries)[valid_idx] + window - 1,
    )
    position, variant, origin = (
        column[text_idx] for column in numbers(texts, *_TEXT_KEYS)
    )
    return pa.record_batch(
        {
            "position": position,
            "variant": variant,
            "start": (origin + starts - offsets[text_idx]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "origin": origin,
            "anchor": anchors[starts].view(np.int64),
            "state": state[valid_idx],
            "digest": digest_spans(data, starts, lengths).view(np.int64),
            "route": anchors[starts].view(np.int64),
        }
    )


def _sort_and_deduplicate(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    """Sort and deduplicate by `columns`. Duplicates come from repeated document rows."""
    batch = batch.sort_by([(name, "ascending") for name in columns])
    return batch.filter(is_run_start(*numbers(batch, *columns)))


def _replace_column(
    batch: pa.RecordBatch, name: str, values: np.ndarray
) -> pa.RecordBatch:
    return batch.set_column(
        batch.schema.names.index(name), name, pa.array(values, batch[name].type)
    )


def _mark_duplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Within each `route`, mark duplicates as `_COPY` and the rest as `_CONTESTED` if they differ."""
    segments = _sort_and_deduplicate(segments, "route", "digest", *_SEGMENT_KEYS)
    route, digest, state = numbers(segments, "route", "digest", "state")
    is_group_start = is_run_start(route)
    is_original = is_run_start(route, digest)
    group_ids = np.cumsum(is_group_start)
    is_contested = (
        np.bincount(group_ids, (is_original & ~is_group_start) | (state == _CONTESTED))[
            group_ids
        ]
        > 0
    )
    conditions = [~is_original | (state == _COPY), is_contested]
    return _replace_column(
        segments, "state", np.select(conditions, [_COPY, _CONTESTED], _ALONE)
    )


def _extract_segments(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    """Segment each batch and assign the shuffle key, `route`.

    To avoid hot keys, each batch routes only one segment per anchor by that anchor and salts the rest.
    """
    for batch in batches:
        chunks = slice_texts(batch["bytes"], _HASH_BATCH_SIZE)
        segment_batches = [_cut(window, anchor_bytes, batch[chunk]) for chunk in chunks]
        segments = _mark_duplicate_segments(pa.concat_batches(segment_batches))
        anchor, digest, state = numbers(segments, "anchor", "digest", "state")
        salted_key = (anchor ^ digest) + np.arange(len(anchor)) * (state == _COPY)
        yield _replace_column(
            segments, "route", np.where(is_run_start(anchor), anchor, salted_key)
        )


def _drop_unique_segments(segments: pa.RecordBatch) -> Batches:
    segments = _mark_duplicate_segments(segments)
    yield segments.filter(segments["state"].to_numpy() != _ALONE).drop_columns(
        ["digest", "route"]
    )


def find_duplicate_windows(segments: Ragged, window: int) -> np.ndarray:
    """Return the sorted offsets, in the concatenated segments, of windows equal to an earlier one."""
    data, offsets = segments
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < window
    )
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], segments.lengths - window + 1)] = True
    starts = suffix_array[is_window_start[suffix_array]]
    group_ids = group_ids[is_window_start[suffix_array]]
    is_group_start = is_run_start(group_ids)
    first_starts = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return np.sort(starts[starts != first_starts])


def _search_shards(window: int, shard_bytes: int, segments: pa.RecordBatch) -> Batches:
    anchor, length = numbers(segments, "anchor", "length")
    anchor_starts = np.maximum.accumulate(
        lengths_to_offsets(length)[:-1] * is_run_start(anchor)
    )
    for chunk in split_by_size(anchor_starts, shard_bytes):
        shard = _sort_and_deduplicate(segments[chunk], *_SEGMENT_KEYS)
        content = Ragged.of_bytes(shard["bytes"])
        duplicate_starts = find_duplicate_windows(content, window)
        run_starts = np.flatnonzero(
            is_run_start(duplicate_starts - np.arange(len(duplicate_starts)))
        )
        segment_idx = (
            np.searchsorted(content.bounds, duplicate_starts[run_starts], "right") - 1
        )
        spans = shard.select([*_SEGMENT_KEYS, "length"]).take(segment_idx)
        start = (
            spans["start"].to_numpy()
            + duplicate_starts[run_starts]
            - content.bounds[segment_idx]
        )
        spans = _replace_column(
            spans,
            "length",
            np.diff(run_starts, append=len(duplicate_starts)) + window - 1,
        )
        yield _replace_column(spans, "start", start)


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segment_list = F.collect_list(F.struct("start", "length", "anchor")).alias("wanted")
    content = F.substring(
        "bytes", F.col("start") - F.col("origin") + 1, F.col("length")
    )
    return (
        texts.join(segments.groupBy(*_TEXT_KEYS).agg(segment_list), _TEXT_KEYS)
        .select(*_TEXT_KEYS, "bytes", F.inline("wanted"))
        .select(*_SEGMENT_KEYS, "length", "anchor", content.alias("bytes"))
    )


def _iter_spans_by_level(
    texts: DataFrame, window: int, shard_bytes: int
) -> Iterator[DataFrame]:
    anchor_bytes = max(_MIN_ANCHOR_BYTES, (window - 4) // 3)
    while True:
        routed_schema = f"{_SEGMENT_SCHEMA}, digest long, route long"
        segments = map_batches(
            texts, partial(_extract_segments, window, anchor_bytes), routed_schema
        )
        segments = materialise(
            map_groups(segments, "route", _drop_unique_segments, _SEGMENT_SCHEMA)
        )
        yield segments.filter(F.col("state") == _COPY).select(*_SEGMENT_KEYS, "length")

        candidates = materialise(
            _with_segment_bytes(segments.filter(F.col("state") == _CONTESTED), texts)
        )
        # A window-length anchor needs no splitting: it has only the few segments that repeat one byte.
        is_skewed = (F.sum("length") > shard_bytes) & F.lit(anchor_bytes < window)
        anchor_skew = candidates.groupBy("anchor").agg(is_skewed.alias("is_crowded"))
        skewed_anchors = materialise(anchor_skew.filter("is_crowded").select("anchor"))
        search = partial(_search_shards, window, shard_bytes)
        yield map_groups(
            candidates.join(skewed_anchors, "anchor", "left_anti"),
            "anchor",
            search,
            _SPAN_SCHEMA,
        )
        if skewed_anchors.isEmpty():
            return
        texts = (
            candidates.join(skewed_anchors, "anchor")
            .select(*_SEGMENT_KEYS, "bytes")
            .toDF(*_TEXT_KEYS, "bytes")
        )
        anchor_bytes = window - (window - anchor_bytes) // 4


@frees_scratch
def _find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")
    return (
        union_by_name(*_iter_spans_by_level(texts, window, shard_bytes))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(spans)
    )


def _remove_spans(texts: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = Ragged.of_bytes(texts["bytes"])
    spans = texts["spans"].flatten()
    text_idx = parent_indices(np.diff(texts["spans"].offsets.to_numpy()))
    starts = offsets[text_idx] + spans.field("start").to_numpy()
    ends = np.maximum.accumulate(starts + spans.field("length").to_numpy())
    is_new_span = is_run_start(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets))).astype(np.int32)
    output_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    merged_spans = pa.record_batch(
        {"start": starts - offsets[text_idx], "end": ends - offsets[text_idx]}
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets, merged_spans.to_struct_array()
            ),
            "kept": Ragged(
                np.delete(data, concat_ranges(starts, ends - starts)), output_offsets
            ).to_binary(),
        }
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 100, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence of each.

    Returns `doc_id`, `n_bytes`, the `removed` byte ranges and the `kept` bytes for each input row.

    A byte is removed if it lies in a substring of `window` bytes that also starts earlier in the
    input: in a smaller `doc_id`, or earlier in the same text. Removal may split a multi-byte
    character. Null texts are treated as empty, and `corpus.document_key` orders null and duplicate
    ids; duplicate rows of a document get the same result. Other columns are ignored.

    Each suffix array covers at most about twice `shard_bytes`, which does not affect the result.
    """
    if window < _MIN_ANCHOR_BYTES:
        raise ValueError(
            f"window must be at least {_MIN_ANCHOR_BYTES} bytes, got {window}"
        )

    def remove_batch_spans(batches: Batches) -> Batches:
        return (
            _remove_spans(batch[chunk])
            for batch in batches
            for chunk in slice_texts(batch["bytes"])
        )

    content = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes")
    texts = documents.select(F.col("doc_id").cast("long"), *document_key(), content)
    full_texts = texts.select(*DOCUMENT_KEY_COLUMNS, F.lit(0).alias("origin"), "bytes")
    spans = _find_repeated_spans(full_texts, window, shard_bytes)
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return map_batches(
        texts.join(spans, DOCUMENT_KEY_COLUMNS, "left").drop(*DOCUMENT_KEY_COLUMNS),
        remove_batch_spans,
        schema,
    )
