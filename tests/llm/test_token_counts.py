"""Validate prefix token counts and token IDs against the `tokenizers` library."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from celltrail.llm import token_counts
from celltrail.llm.byte_pairs import encoder_for, read_tokenizer_definition
from celltrail.llm.queries import count_tokens
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_rows,
    stored,
    write_documents,
)
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *"are1!=é漢😀\0'\n\t\u00a0\u2028\x85\x1c",
    " ",
    "  ",
    "the",
    "'s",
    "'re",
    "'ll",
    "aaaa",
]
EDGE_CASE_FRAGMENTS += ["<|", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def encode_texts(texts: list[str]) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in encoder_for(read_tokenizer_definition()).ids(pa.array(texts)).lists()
    ]


@pytest.mark.parametrize(
    "n_texts", [1, 800], ids=["word by word", "all words together"]
)
def test_prefix_counts_match_encoding_each_prefix(encode, n_texts):
    rng = random.Random(n_texts)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(3, 14)))
        for _ in range(n_texts)
    ]
    texts += ["", "a" * 200, " " * 99 + "x"]
    prefix_counts = (
        encoder_for(read_tokenizer_definition()).prefix_counts(pa.array(texts)).lists()
    )
    for text, counts in zip(texts, prefix_counts, strict=True):
        prefixes = [text[: end + 1] for end in range(len(text))]
        assert counts.tolist() == [len(ids) for ids in encode(prefixes)]
    assert encode_texts(texts) == encode(texts)


def test_token_ids_match_reference_across_vocabulary_and_unicode(encode):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    token_ids = rng.sample(
        range(tokenizer.get_vocab_size()), tokenizer.get_vocab_size()
    )
    texts = tokenizer.decode_batch(
        [token_ids[i : i + 4] for i in range(0, len(token_ids), 4)]
    )
    characters = [
        chr(code) for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts += ["".join(rng.choices(characters, k=9)) for _ in range(3_000)]
    assert encode_texts(texts) == encode(texts)


def test_truncates_to_token_budget_using_stored_prefix_counts(spark, encode):
    rows = [(1, "It's  the\n\n theatre 😀"), (2, ""), (3, None)]
    counts_df = token_counts.with_prefix_tokens(make_documents_df(spark, rows))
    budgets = range(10)
    result_df = counts_df.select(
        "doc_id",
        token_counts.count_prefix_tokens(4),
        *map(token_counts.truncated, budgets),
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        prefixes = [text[:end] for end in range(len(text) + 1)]
        counts = dict(zip(prefixes, map(len, encode(prefixes))))
        longest_prefixes = (
            max(prefix for prefix in prefixes if counts[prefix] <= budget)
            for budget in budgets
        )
        return doc_id, counts[text[:4]], *longest_prefixes

    assert collect_rows(result_df) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_counts_tokens_in_sample_and_edge_case_documents(
    spark, encode, small_tables, tmp_path
):
    rows = (
        stored(small_tables, "documents", "doc_id", "text") + generate_edge_case_rows()
    )
    result_df = count_tokens(spark, write_documents(tmp_path, rows))
    assert collect_rows(result_df.drop("chars_within_limit")) == Counter(
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(rows, encode([text or "" for _, text in rows]))
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer_definition(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
