"""Validate the n-gram index against plain Python, using synthetic texts with a tiny vocabulary."""

import random

import numpy as np
import pyarrow as pa

from celltrail.llm.word_runs import NgramIndex
from celltrail.llm.words import tokenize_normalised


def test_index_finds_exactly_the_pairs_sharing_an_ngram():
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def tokenize(word_lists: list[list[str]]):
        return tokenize_normalised(pa.array([" ".join(words) for words in word_lists]))

    rng = random.Random(1)
    sources = [rng.choices("abc", k=rng.randrange(5, 30)) for _ in range(30)] + [
        ["a"] * 40
    ]
    texts = [rng.choices("abc", k=rng.randrange(20)) for _ in range(200)] + [
        ["a"] * 5_000
    ]
    index = NgramIndex(tokenize(sources), np.arange(len(sources)), 5)
    matches = list(index.shared_with(tokenize(texts)))
    assert all(
        get_ngrams(texts[t])[start] == get_ngrams(sources[s])[offset]
        for t, start, s, offset in matches
    )
    assert {(t, s) for t, _, s, _ in matches} == {
        (t, s)
        for t, text in enumerate(texts)
        for s, source in enumerate(sources)
        if set(get_ngrams(text)) & set(get_ngrams(source))
    }
    assert not list(index.shared_with(tokenize([[], ["a"] * 3])))
