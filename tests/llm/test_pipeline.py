"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from celltrail.llm import queries
from celltrail.llm.byte_pairs import read_tokenizer_definition
from celltrail.llm.chat_format import conversation_digests, format_conversations
from celltrail.llm.corpus import read_table
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    write_documents,
    write_table,
)
from tests.support import collect_rows, make_df

LABELS_SCHEMA = {"doc_id": "int64", "quality": "int32"}
BENCHMARK_SCHEMA = {"item_id": "int64", "text": "string"}


@pytest.fixture
def planted_corpus(tmp_path) -> tuple[str, dict[int, str]]:
    """Write the input tables and return their directory and the expected output texts."""
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, rng.randint(150, 300)) for doc_id in range(150)}
    low_quality_texts = {
        doc_id: generate_text(rng, 150).replace(" ", "$$$ ")
        for doc_id in range(200, 240)
    }
    item = generate_text(rng, 30)
    pii_template = generate_text(rng, 200) + " to {} and"
    injected_texts = {
        300: texts[1],
        301: texts[2] + " and more",
        302: f"{generate_text(rng, 100)} {item} {generate_text(rng, 100)}",
        303: pii_template.format("someone@example.com"),
    }
    labels = [
        (doc_id, int(doc_id in texts))
        for doc_id in texts | low_quality_texts
        if doc_id % 4
    ]
    write_table(tmp_path, "labels", LABELS_SCHEMA, labels)
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, [(1, item)])
    data_dir = write_documents(
        tmp_path, (texts | low_quality_texts | injected_texts).items()
    )
    return data_dir, texts | {303: pii_template.format("[EMAIL]")}


def tokenize_texts(texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return {doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in texts.items()}


def test_pipeline_applies_every_stage(spark, planted_corpus):
    data_dir, expected_texts = planted_corpus
    expected = {
        (doc_id, zlib.crc32(np.array(token_ids, "<u4").tobytes())): 1
        for doc_id, token_ids in tokenize_texts(expected_texts).items()
    }
    assert (
        collect_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids_crc32")
        == expected
    )


def test_written_sequences_match_cleaned_documents(spark, planted_corpus, tmp_path):
    (data_dir, expected_texts), output_dir = planted_corpus, str(tmp_path / "output")
    corpus_pipeline.write_training_data(spark, data_dir, output_dir)
    cleaned_df = read_table(spark, output_dir, "documents")
    assert collect_rows(cleaned_df, "doc_id", "text") == dict.fromkeys(
        expected_texts.items(), 1
    )

    actual = []
    for sequence in read_table(spark, output_dir, "sequences").collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == 2048 and not any(token_ids[sequence.n_tokens :])
        actual += (
            (piece.doc_id, token_ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        )
    assert sorted(actual) == sorted(tokenize_texts(expected_texts).items())


def test_pii_masking_updates_lengths_and_preserves_other_data(spark, tmp_path):
    data_dir = write_documents(
        tmp_path, [(1, "to someone@example.com"), *generate_edge_case_rows()]
    )
    docs_df = read_table(spark, data_dir, "documents")
    masked_rows = collect_rows(
        corpus_pipeline.mask_personal_data(spark, docs_df, data_dir)
    )
    assert masked_rows - collect_rows(docs_df) == {(1, "to [EMAIL]", None, 10): 1}
    assert masked_rows.total() == docs_df.count()
    conflicting_df = make_documents_df(spark, generate_edge_case_rows())
    assert collect_rows(
        corpus_pipeline.mask_personal_data(spark, conflicting_df, data_dir)
    ) == collect_rows(conflicting_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.count_tokens,
        queries.score_quality,
        queries.apply_quality_rules,
        queries.find_personal_data,
        queries.strip_repeated_passages,
        queries.extract_main_text,
        queries.find_benchmark_leaks,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    write_table(
        tmp_path,
        "benchmark",
        BENCHMARK_SCHEMA,
        [(1, generate_text(random.Random(1), 20))],
    )
    write_table(
        tmp_path, "pages", {"page_id": "int64", "url": "string", "html": "string"}, []
    )
    assert query(spark, write_documents(tmp_path, [])).collect() == []


def test_empty_turns_table_produces_no_conversations(spark):
    turns_df = make_df(spark, "conv_id long, turn long, role string, text string", [])
    assert conversation_digests(format_conversations(turns_df)).collect() == []
