"""Test that sequence packing preserves all tokens, respects capacity and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from celltrail.llm import packing
from celltrail.llm.byte_pairs import read_tokenizer_definition
from celltrail.llm.queries import pack_documents
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    stored,
)
from tests.support import collect_rows


def tokenize_to_bytes(rows):
    """Yield each document's ID and its token IDs plus EOS, serialized as in packed pieces."""
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, np.array(token_ids, "<u4").tobytes()


def test_karmarkar_karp_matches_published_partitions():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [load for load, _ in packing.balance_windows(lengths, 2)] == [14, 16]
    assert [load for load, _ in packing.balance_windows(lengths, 3)] == [8, 11, 11]


@pytest.mark.parametrize(
    ("lengths", "n_windows"),
    [
        ([], 0),
        ([10, 10], 2),
        ([6, 6, 6], 3),
        ([4] * 10, 5),
        ([8, 7, 6, 5, 4], 4),
        ([1] * 95, 10),
    ],
)
def test_window_count_increases_until_all_pieces_fit(lengths, n_windows):
    windows = packing.fill_windows(lengths, 10)
    assert len(windows) == n_windows
    assert sorted(piece for _, pieces in windows for piece in pieces) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[piece] for piece in pieces) <= 10
        for load, pieces in windows
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.fill_windows([11], 10)


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = random.Random(1), 64
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(200)
    ] + generate_edge_case_rows()
    pieces_df = packing.split_into_pieces(
        make_documents_df(spark, rows), capacity, fillers=()
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, capacity), capacity, 7
    )

    actual = Counter()
    for sequence in sequences_df.collect():
        assert len(sequence.ids) == 4 * capacity
        assert set(np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]) <= {7}
        for offset, length, doc_id, start in sequence.pieces:
            actual[
                doc_id, start, bytes(sequence.ids[4 * offset : 4 * (offset + length)])
            ] += 1
    assert actual == Counter(
        (
            doc_id,
            byte_offset // 4,
            token_bytes[byte_offset : byte_offset + 4 * capacity],
        )
        for doc_id, token_bytes in tokenize_to_bytes(rows)
        for byte_offset in range(0, len(token_bytes), 4 * capacity)
    )


def test_sample_layout_is_contiguous_with_high_utilization(spark, medium_tables):
    layout = collect_rows(pack_documents(spark, medium_tables))
    bytes_by_doc = dict(
        tokenize_to_bytes(stored(medium_tables, "documents", "doc_id", "text"))
    )
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(layout.elements()):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(bytes_by_doc[doc_id]) // 4,
        )
        assert checksum == zlib.crc32(
            bytes_by_doc[doc_id][4 * start : 4 * (start + length)]
        )
        assert length == doc_tokens or doc_tokens > 2048
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in bytes_by_doc.items()
    }

    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        layout, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) >= 0.98 * 2048 * len(sequence_lengths)
