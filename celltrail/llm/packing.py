"""Pack tokenised documents into training sequences using multiway Karmarkar-Karp partitioning.

    sequences = assemble_sequences(pack_pieces(split_into_pieces(documents)))

A document is split only if it exceeds the sequence length. Its tail then yields a few short filler
pieces, without which sequences could only be balanced to within the length of a short document.
"""

import heapq
import math
from collections.abc import Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.llm.arrays import Ragged, lengths_to_offsets, parent_indices
from celltrail.llm.byte_pairs import SLICE_BYTES, encoder_for, read_tokenizer_definition
from celltrail.llm.corpus import sanitise_text
from celltrail.llm.tasks import Batches, map_batches, slice_texts

CAPACITY = 2048
FILLER_LENGTHS = (128, 64, 32, 16)

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4
#: Number of pieces packed together. A larger pool would barely reduce padding.
_POOL_PIECES = 4096

#: A window's total token count and the indices of its pieces.
Window = tuple[int, list[int]]


def _piece_lengths(n_tokens: int, capacity: int, fillers: Sequence[int]) -> list[int]:
    if n_tokens <= capacity:
        return [n_tokens]
    n_full, remainder = divmod(n_tokens - sum(fillers) - 1, capacity)
    return [*[capacity] * n_full, remainder + 1, *fillers]


def split_into_pieces(
    documents: DataFrame,
    capacity: int = CAPACITY,
    fillers: Sequence[int] = FILLER_LENGTHS,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise each document, append `end_id` and split it into pieces of up to `capacity` tokens.

    A document that fits stays whole; a longer one yields full pieces, a remainder and `fillers`.
    Each piece has a `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    and its `ids` as little-endian uint32 values. Null or empty text yields only `end_id`. Each input
    row is treated as a document, even if its id is null or duplicated; other columns are ignored.
    """
    if sum(fillers) > capacity:
        raise ValueError(f"the fillers must add up to at most {capacity} tokens")
    definition = read_tokenizer_definition(tokenizer_file)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], SLICE_BYTES):
                tokens = encoder_for(definition).ids(batch["text"][row_slice])
                ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
                lengths_by_doc = [
                    _piece_lengths(n + 1, capacity, fillers)
                    for n in tokens.lengths.tolist()
                ]
                doc_idx = parent_indices(list(map(len, lengths_by_doc)))
                lengths = np.concatenate(lengths_by_doc)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "start": lengths_to_offsets(lengths)[:-1]
                        - lengths_to_offsets(tokens.lengths + 1)[doc_idx],
                        "length": lengths,
                        "doc_tokens": tokens.lengths[doc_idx] + 1,
                        "ids": Ragged(ids, lengths_to_offsets(lengths)).to_binary(),
                    }
                )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    return map_batches(texts_df, tokenize_and_split, _PIECES_SCHEMA)


def balance_windows(lengths: dict[int, int], n_windows: int) -> list[Window]:
    """Partition pieces into near-equal windows, smallest first (Karmarkar and Karp, 1982).

    Each piece starts as its own partial solution, with all other windows empty. The two most
    imbalanced solutions are merged, pairing the smallest windows of one with the largest of the
    other, until one remains. A solution stores only its non-empty windows.
    """
    heap = [
        (-length, piece_idx, [(length, [piece_idx])])
        for piece_idx, length in lengths.items()
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # The largest windows pair with empty ones, so only the smallest on each side are combined.
        n_pairs = max(0, len(first) + len(second) - n_windows)
        pairs = zip(first[:n_pairs], reversed(second[:n_pairs]))
        combined = [
            (size_a + size_b, pieces_a + pieces_b)
            for (size_a, pieces_a), (size_b, pieces_b) in pairs
        ]
        merged = sorted(
            first[n_pairs:] + second[n_pairs:] + combined, key=itemgetter(0)
        )
        min_size = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_size - merged[-1][0], tiebreaker, merged))
    return heap[0][2]


def fill_windows(lengths: list[int], capacity: int) -> list[Window]:
    """Pack pieces into windows, raising the window count from a lower bound until none overflows."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"a piece must hold from 1 to {capacity} tokens")
    full_windows = [
        (length, [piece_idx])
        for piece_idx, length in enumerate(lengths)
        if length == capacity
    ]
    short_lengths = {
        piece_idx: length
        for piece_idx, length in enumerate(lengths)
        if length < capacity
    }
    if not short_lengths:
        return full_windows
    n_over_half = sum(2 * length > capacity for length in short_lengths.values())
    n_windows = max(math.ceil(sum(short_lengths.values()) / capacity), n_over_half)
    while (windows := balance_windows(short_lengths, n_windows))[-1][0] > capacity:
        # Add half the windows that would be needed if every window overflowed as much as the largest.
        n_windows += math.ceil(n_windows * (windows[-1][0] / capacity - 1) / 2)
    return full_windows + windows


def _rebatch_into_pools(batches: Batches) -> Batches:
    """Rebatch rows into pools of `_POOL_PIECES`, merging any remainder into the last pool."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * _POOL_PIECES:
            yield buffer[:_POOL_PIECES]
            buffer = buffer[_POOL_PIECES:]
    if buffer is not None:
        yield buffer


def _pack_partition(capacity: int, batches: Batches) -> Batches:
    n_sequences = 0
    for pool in _rebatch_into_pools(batches):
        windows = fill_windows(pool["length"].to_pylist(), capacity)
        packed = pool.take([piece_idx for _, pieces in windows for piece_idx in pieces])
        window_idx = parent_indices([len(pieces) for _, pieces in windows])
        window_starts = lengths_to_offsets([size for size, _ in windows])
        offset = (
            lengths_to_offsets(packed["length"].to_numpy())[:-1]
            - window_starts[window_idx]
        )
        sequence_id = packed["sequence_id"].to_numpy() + n_sequences + window_idx
        n_sequences += len(windows)
        yield (
            packed.drop_columns("sequence_id")
            .append_column("sequence_id", pa.array(sequence_id))
            .append_column("offset", pa.array(offset))
        )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack pieces by `length`, adding or replacing the `sequence_id` and `offset` columns.

    Offsets within a sequence are contiguous from 0 and never exceed `capacity`. Pieces are
    repartitioned and sorted by a content hash, which mixes sources and lengths and keeps task
    retries deterministic. Sequence ids are unique but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = F.xxhash64(*(f"`{name}`" for name in pieces.columns))
    shuffled_df = (
        pieces.repartition(row_hash)
        .sortWithinPartitions(row_hash)
        .withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 32))
    )
    schema = shuffled_df.withColumn("offset", F.col("sequence_id")).schema
    return map_batches(shuffled_df, partial(_pack_partition, capacity), schema)


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, `ids` padded to `capacity`, and `pieces`.

    `pieces` records the document boundaries needed to build an attention mask.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(concatenated_ids, capacity * _ID_BYTES, padding).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
