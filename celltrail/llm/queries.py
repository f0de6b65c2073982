"""Queries that run each operator over its full input table in a folder, with one row per item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.llm import (
    identifiers,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    token_counts,
)
from celltrail.llm.corpus import read_table, sanitise_text
from celltrail.llm.decontamination import flag_contaminated
from celltrail.llm.main_text import with_main_text
from celltrail.llm.near_duplicates import near_duplicate_groups
from celltrail.llm.repeated_passages import remove_repeated_passages

TOKEN_LIMIT = 1024


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes, its tokens and the characters that fit within `TOKEN_LIMIT`."""
    return token_counts.with_prefix_tokens(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        F.octet_length(sanitise_text()).cast("long").alias("n_bytes"),
        token_counts.count_total_tokens().alias("n_tokens"),
        (token_counts.count_total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_chars_within_budget(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    documents = read_table(spark, folder, "documents")
    model = quality_classifier.train_quality_model(
        documents, load_training_labels(spark, folder)
    )
    return quality_classifier.with_quality_score(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule and whether it passes all rules."""
    evaluated_df = quality_rules.with_rule_verdict(
        read_table(spark, folder, "documents")
    )
    base_rule_names = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return evaluated_df.select("doc_id", "verdict.*").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a hash of each document's formatted identifier spans, and all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    documents = read_table(spark, folder, "documents")
    classifier = personal_data.train_span_classifier(documents)
    return personal_data.with_pii_spans(documents, classifier).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        F.sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def strip_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes; return per-document removal counts and a hash of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document for benchmark contamination and identify the leaked item."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with word-trigram Jaccard similarity >= 0.9."""
    documents = read_table(spark, folder, "documents")
    return near_duplicate_groups(documents, shingle_words=3, threshold=0.9)


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = packing.split_into_pieces(documents).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(pieces)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the layout."""
    return build_packing_layout(read_table(spark, folder, "documents"))
