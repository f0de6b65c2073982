"""Test suffix arrays against naive sorting, and passage deduplication against brute force."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from celltrail.llm.queries import strip_repeated_passages
from celltrail.llm.repeated_passages import remove_repeated_passages
from celltrail.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from celltrail.session import session_options
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    stored,
)
from tests.support import collect_rows


def brute_force_deduplicate_passages(rows, window: int):
    """Return a Counter of (doc ID, byte size, removed spans, retained bytes), one per input row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        removed_spans = tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        )
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = doc_id, len(data), removed_spans, retained
    return Counter(results[row] for row in rows)


def collect_results(df) -> Counter:
    rows = df.collect()
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


@pytest.mark.parametrize(
    "pieces", [[b"a"], [b"a", b"b"], [b"\0", b"\xff"], [b"abc", b"ab", b" "]]
)
@pytest.mark.parametrize("count", [0, 1, 2, 7, 60, 1_500])
def test_suffix_and_lcp_arrays_match_brute_force(pieces, count):
    text = b"".join(random.Random(count).choices(pieces, k=count))
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == expected
    pairs = zip([len(text), *expected], expected)
    expected_lcp = [
        len(os.path.commonprefix([text[first:], text[second:]]))
        for first, second in pairs
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_batched_induced_sorting_on_long_text():
    text = generate_text(random.Random(1), 30_000).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda i: text[i : i + 99]
    )


def test_passage_deduplication_boundary_cases(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 99)[:300]
    other = generate_text(rng, 99)[:100]
    rows = [
        (5, f"[{passage}]"),
        (1, f"<{passage[:100]}>"),
        (6, f"({passage[100:199]})"),
        (7, other[:50]),
        (8, other[50:]),
        (9, other),
        (10, "é" * 51),
        (11, f"{passage[:100]}{passage[200:]}"),
        (None, f"{{{passage}}}"),
        *generate_edge_case_rows(),
    ]
    actual = collect_results(remove_repeated_passages(make_documents_df(spark, rows)))
    assert actual == brute_force_deduplicate_passages(rows, 100)
    spans_by_doc = {doc_id: removed_spans for doc_id, _, removed_spans, _ in actual}
    expected_spans = [(), ((1, 101),), (), (), ((2, 102),), ((0, 200),)]
    assert [spans_by_doc[doc_id] for doc_id in (1, 5, 6, 9, 10, 11)] == expected_spans


def test_deduplicates_skewed_passage_across_shards(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "ab" * 9,
        "the same line again",
        *(generate_text(rng, 4) for _ in range(8)),
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(600)
    ]
    rows += [(doc_id, rows[7][1] * 3) for doc_id in range(600, 900)] + rows[:50]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result_df = remove_repeated_passages(
            make_documents_df(spark, rows), window=24, shard_bytes=400
        )
        assert collect_results(result_df) == brute_force_deduplicate_passages(rows, 24)


def test_sample_deduplication_matches_brute_force(spark, small_tables):
    expected = brute_force_deduplicate_passages(
        stored(small_tables, "documents", "doc_id", "text"), 100
    )
    assert collect_rows(strip_repeated_passages(spark, small_tables)) == Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(removed_spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, removed_spans, retained in expected
    )
