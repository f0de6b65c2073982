"""Test quality metrics against reference SQL, and rule verdicts on synthetic low-quality text."""

import random
import re

from celltrail.llm.quality_rules import Rule, with_rule_verdict
from celltrail.llm.queries import apply_quality_rules
from celltrail.llm.queries_sql import BASE_QUALITY_MEASURES
from tests.llm.support import (
    VOCABULARY,
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    collect_sql_rows,
    stored,
    write_documents,
)
from tests.support import get_physical_plan, collect_rows


def test_base_metrics_match_reference_sql(spark, small_tables, tmp_path):
    rng, alphabet = random.Random(1), [*"ab#|é", " ", " ", "\n", "\r", "\u00a0", "\x1f"]
    rows = (
        stored(small_tables, "documents", "doc_id", "text") + generate_edge_case_rows()
    )
    rows += [(-n, "".join(rng.choices(alphabet, k=n))) for n in range(300)]
    data_dir = write_documents(tmp_path, rows)
    result_df = apply_quality_rules(spark, data_dir)
    assert collect_rows(result_df.drop("kept", "failed_rules")) == collect_sql_rows(
        data_dir, BASE_QUALITY_MEASURES
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_metrics_match_hand_computed_values(spark):
    result_df = with_rule_verdict(
        make_documents_df(spark, [(1, "a b c #d\n \na b c #d\n \nx a b")])
    )
    metric_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert collect_rows(result_df.select("verdict.*"), *metric_columns) == {
        (11, 13, 2, 1, 8): 1
    }


def test_each_low_quality_text_fails_only_its_expected_rule(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, 12).replace("\n", " ") for _ in range(10)]
    valid_text = "\n".join(lines)
    invalid_text_by_rule = {
        "too_short": lines[0] + " of the",
        "repeated_phrases": f"{valid_text} {valid_text}",
        "word_length": " of ".join(word * 6 for word in VOCABULARY[20:80]),
        "symbols": valid_text.replace(" ", " # ", 20),
        "stop_words": " ".join(VOCABULARY[20:120]),
        "capitals": valid_text.upper() + " of the and",
        "repeated_lines": valid_text.replace("\n", " ") + "\nmore" * 4,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "unfinished_lines": "\n".join(f"{line}..." for line in lines),
    }
    result_df = with_rule_verdict(
        make_documents_df(
            spark, list(enumerate([valid_text, *invalid_text_by_rule.values()]))
        )
    )
    verdicts = [
        (row.verdict.kept, row.verdict.failed_rules)
        for row in sorted(result_df.collect())
    ]
    assert verdicts == [
        (True, []),
        *((False, [rule_name]) for rule_name in invalid_text_by_rule),
    ]


def test_custom_rules_run_in_single_pass_without_udfs_or_shuffles(spark, tmp_path):
    data_dir = write_documents(tmp_path, [(1, "a b"), (2, "a b c"), (3, None)])
    rules = [
        Rule("long", "n_words", at_most=2),
        Rule("wordy", "n_words", "n_lines", at_least=1),
    ]
    result_df = with_rule_verdict(
        spark.read.parquet(f"{data_dir}/documents.parquet"), rules
    )
    valid_df = result_df.filter("verdict.kept")
    assert collect_rows(valid_df, "doc_id") == {(1,): 1, (3,): 1}
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(valid_df))
    assert get_physical_plan(valid_df).count("regexp_extract_all") == 1
