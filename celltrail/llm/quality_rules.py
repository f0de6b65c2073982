"""Heuristic quality rules, defined as a table of thresholds and compiled into a single projection.

The rules use only built-in expressions and need no shuffle, so they run in a single scan.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.llm.corpus import sanitise_text

_WHITESPACE = " \t\n\x0b\x0c\r"
_WORD_PATTERN = f"[^{_WHITESPACE}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"

#: The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it was for on are as with be by this from have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par pas sur avec au".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)


class Rule(NamedTuple):
    """A document passes if `measure`, divided by `per` if given, lies within the bounds.

    A ratio with a zero denominator always passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = 0.0
    at_most: float = float("inf")


#: Minimum requirements for any usable document, regardless of language or genre.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
#: Rules for prose, based on Rae et al. (2021).
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("unfinished_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must order them by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, idx + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), filter_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_trigram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        # The first start has no predecessor; `least` ignores the resulting null.
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # Sorting integers is cheap, so only trigrams with matching hashes are compared as strings.
    encoded_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), encode_trigram
    )
    candidates = _find_duplicates(
        encoded_trigrams, lambda encoded: F.shiftright(encoded, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_trigram), lambda trigram: trigram.phrase
    )
    return F.when(
        F.size(words) > 3, _let(F.sort_array(duplicates.at), count_covered_words)
    ).otherwise(0)


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern + "+", ""))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars(_SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_stop_words": _count_matching(words, lambda word: word.isin(*stop_words)),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_bullet_lines": _count_matching(
            lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•")
        ),
        "n_ellipsis_lines": _count_matching(
            lines, lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _evaluate_rules(metrics: Column, rules: Sequence[Rule]) -> Column:
    def get_name_if_failed(rule: Rule) -> Column:
        value = F.try_divide(
            metrics[rule.measure], metrics[rule.per] if rule.per else F.lit(1)
        )
        return F.when(~value.between(rule.at_least, rule.at_most), rule.name)

    failed_rules = F.array_compact(
        F.array(*map(get_name_if_failed, rules)).cast("array<string>")
    )
    return metrics.withField("failed_rules", failed_rules).withField(
        "kept", F.size(failed_rules) == 0
    )


def with_rule_verdict(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace `verdict`, a struct of metrics for the full `text`, `failed_rules` and `kept`.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Null text is treated as
    empty, so all its metrics are 0. Each row is evaluated independently, using only its text.
    """
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def compute_text_metrics(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
        lines = F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE)) != ""
        )
        return _let(
            F.array(words, lines),
            lambda splits: _compute_metrics(
                text, splits[0], splits[1], stop_word_variants
            ),
        )

    verdict = _let(
        _let(sanitise_text(), compute_text_metrics),
        lambda metrics: _evaluate_rules(metrics, rules),
    )
    # Emit the verdict through a generator so that a filter on `kept` does not recompute it.
    return documents.withColumn("verdict", F.explode(F.array(verdict)))
