"""Test leak detection on synthetic benchmark items, and the SVD against a dense reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from celltrail.llm import decontamination, latent_space
from celltrail.llm.queries import find_benchmark_leaks
from tests.llm.support import (
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    stored,
    words,
)
from tests.support import collect_rows, make_df

ITEMS_SCHEMA = "item_id long, text string"
NO_MATCH = (0, None, None)


def embed_in_random_text(rng: random.Random, passage: list[str]) -> str:
    return f"{generate_text(rng, rng.randrange(200))} {' '.join(passage)} {generate_text(rng, rng.randrange(200))}"


def perturb_words(item: list[str]) -> list[str]:
    return ["otherwise" if i % 4 == 1 else word for i, word in enumerate(item)]


def find_closest_matches(
    spark, texts: list[str], items: list[tuple], schema: str = ITEMS_SCHEMA
) -> list[tuple]:
    corpus_df = make_documents_df(spark, list(enumerate(texts)))
    flags_df = decontamination.flag_contaminated(
        corpus_df, make_df(spark, schema, items)
    )
    return [(row.n_items, row.item_id, row.kind) for row in sorted(flags_df.collect())]


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(200):
        first, second = (rng.choices(range(4), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(first) + 1)
        for word in second:
            prev_row, row = row, [0]
            for i, other in enumerate(first):
                row.append(
                    prev_row[i] + 1 if word == other else max(row[i], prev_row[i + 1])
                )
        assert decontamination.lcs_length(first, second) == row[-1]


def test_sketched_singular_vectors_match_dense_svd(spark):
    rng = random.Random(2)
    texts = pa.array([generate_text(rng, rng.randrange(90)) for _ in range(80)])
    queries = pa.array([generate_text(rng, 9), generate_text(rng, 9)])
    corpus_df = make_documents_df(spark, list(enumerate(texts.to_pylist())))
    idf = latent_space.compute_idf(corpus_df)
    space = latent_space.fit_latent_space(corpus_df, queries, idf, rank=4)

    def build_dense_matrix(input_texts: pa.Array) -> np.ndarray:
        passages = latent_space.Passages(input_texts)
        terms = passages.terms(np.arange(len(passages.text)))
        return (terms[:, :, None] == space.terms[1:]).sum(axis=1) / np.sqrt(len(terms))

    term_idf = idf[space.terms[1:]]
    expected = np.linalg.svd(
        np.vstack([build_dense_matrix(texts), build_dense_matrix(queries)]) * term_idf
    ).Vh[:4]
    assert abs(expected @ (space.matrix[1:] / term_idf[:, None])) == pytest.approx(
        np.eye(4), abs=1e-3
    )


@pytest.mark.parametrize(
    "block_chars", [500_000, 6_000], ids=["one block", "two blocks"]
)
def test_flags_only_copies_paraphrases_and_excerpts(spark, block_chars):
    rng = random.Random(3)
    items = [words(rng, rng.randint(16, 60)) for _ in range(30)] + [words(rng, 400)]
    cases = [
        (embed_in_random_text(rng, item), item_id, "copy")
        for item_id, item in enumerate(items)
    ]
    cases += [
        (embed_in_random_text(rng, perturb_words(item)), item_id, "paraphrase")
        for item_id, item in enumerate(items)
    ]
    cases += [(embed_in_random_text(rng, items[0]), 0, "copy") for _ in range(150)]
    cases += [
        (" ".join(items[1]), 1, "copy"),
        (f"{generate_text(rng, 30_000)} “{' — '.join(items[2]).upper()}”", 2, "copy"),
        (embed_in_random_text(rng, items[-1][101:151]), 30, "excerpt"),
        (embed_in_random_text(rng, items[3][::-1]), None, None),
        (embed_in_random_text(rng, items[3][:5]), None, None),
        *((generate_text(rng, 300), None, None) for _ in range(250)),
    ]
    corpus_df = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    flags_df = decontamination.flag_contaminated(
        corpus_df, benchmark_df, block_chars=block_chars
    )
    actual = [(row.item_id, row.kind) for row in sorted(flags_df.collect())]
    assert actual == [case[1:] for case in cases]


def test_flags_quotes_of_at_least_13_words_at_every_offset(spark):
    rng = random.Random(6)
    item = words(rng, 100)
    quotes = [
        item[offset : offset + length]
        for length in range(12, 35)
        for offset in range(16)
    ]
    texts = [
        embed_in_random_text(rng, ["quote", *quote, "unquote"]) for quote in quotes
    ]
    expected = [(1, 7, "excerpt") if len(quote) >= 13 else NO_MATCH for quote in quotes]
    actual = find_closest_matches(
        spark,
        texts + [generate_text(rng, 300) for _ in range(200)],
        [(7, " ".join(item))],
    )
    assert Counter(actual) == Counter(expected + [NO_MATCH] * 200)
    assert actual[: len(expected)] == expected


def test_flags_quote_containing_only_stop_words(spark):
    rng = random.Random(7)
    stop_words = "it is that it was in the and of to a that is".split()
    item = [*(f"rarity{n}" for n in range(35)), *stop_words]
    texts = [
        embed_in_random_text(rng, stop_words),
        " ".join(stop_words),
        *(generate_text(rng, 300) for _ in range(50)),
    ]
    assert (
        find_closest_matches(spark, texts, [(7, " ".join(item))])
        == [(1, 7, "excerpt")] * 2 + [NO_MATCH] * 50
    )


def test_flags_lightly_edited_excerpts_at_every_offset(spark):
    rng = random.Random(8)
    item = words(rng, 100)
    # The synthetic edits leave at most seven consecutive words unchanged.
    edited = ["otherwise" if i % 8 == 4 else word for i, word in enumerate(item)]
    texts = [
        embed_in_random_text(rng, edited[offset : offset + 32]) for offset in range(69)
    ]
    assert Counter(find_closest_matches(spark, texts, [(7, " ".join(item))])) == {
        (1, 7, "excerpt"): 69
    }


def test_drops_paraphrased_question_only_when_answer_is_present(spark):
    rng = random.Random(4)
    question = words(rng, 24)
    benchmark_df = make_df(
        spark, f"{ITEMS_SCHEMA}, answer string", [(1, " ".join(question), "Blue Whale")]
    )
    passages = [
        question,
        perturb_words(question),
        [*perturb_words(question), "the", "blue", "whale."],
    ]
    corpus_df = make_documents_df(
        spark,
        [
            (doc_id, embed_in_random_text(rng, passage))
            for doc_id, passage in enumerate(passages)
        ],
    )
    assert collect_rows(
        decontamination.drop_contaminated(corpus_df, benchmark_df), "doc_id"
    ) == {(1,): 1}


def test_matches_on_combined_question_and_answer(spark):
    rng = random.Random(9)
    # These questions and answers are synthetic.
    items = [
        (0, "Who founded Kalomi?", generate_text(rng, 40)),
        (1, "Where is Renvu?", "Beside Lake Stodil"),
        (2, "Who sang?", "Quifen did"),
        (3, None, generate_text(rng, 20)),
        (4, generate_text(rng, 8), generate_text(rng, 90)),
    ]
    qa_words = [f"{question or ''} {answer}".split() for _, question, answer in items]
    cases = [(qa_words[item_id], (1, item_id, "copy")) for item_id in (0, 1, 3, 4)] + [
        (perturb_words(qa_words[0]), (1, 0, "paraphrase")),
        (qa_words[0][:13], (1, 0, "excerpt")),
        (qa_words[4][:8], (1, 4, "copy")),
        (qa_words[0][:3], NO_MATCH),
        (qa_words[1][3:], NO_MATCH),
        (qa_words[2], NO_MATCH),
        *((words(rng, 100), NO_MATCH) for _ in range(50)),
    ]
    texts = [embed_in_random_text(rng, passage) for passage, _ in cases]
    assert find_closest_matches(
        spark, texts, items, f"{ITEMS_SCHEMA}, answer string"
    ) == [case[1] for case in cases]


@pytest.mark.parametrize("has_item", [True, False])
def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, has_item):
    item = generate_text(random.Random(5), 30)
    contaminated_rows = [(9008, item), (None, item), (None, item)]
    corpus_df = make_documents_df(spark, generate_edge_case_rows() + contaminated_rows)
    benchmark_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, None), (2, ""), *[(None, item), (3, "one")] * has_item],
    )
    clean_df = decontamination.drop_contaminated(
        corpus_df, benchmark_df.union(benchmark_df)
    )
    assert clean_df.dtypes == corpus_df.dtypes
    assert collect_rows(clean_df, "doc_id", "text") == Counter(
        generate_edge_case_rows() + contaminated_rows * (not has_item)
    )


def test_sample_leak_counts_match_substring_search(spark, medium_tables):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(text) for (text,) in stored(medium_tables, "benchmark", "text")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in stored(medium_tables, "documents", "doc_id", "text")
    }
    expected = Counter(
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_rows(find_benchmark_leaks(spark, medium_tables), "doc_id", "n_items")
        == expected
    )
    assert any(n_items for _, n_items in expected)
