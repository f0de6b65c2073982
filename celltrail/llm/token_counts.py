"""Exact token counts for every prefix of a text, with helpers for token budgets and truncation.

`with_prefix_tokens` reads each text once. Its column can be persisted, and the other functions are
native Spark expressions over it, so applying a budget or truncating never reruns the tokenizer.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.llm.byte_pairs import SLICE_BYTES, encoder_for, read_tokenizer_definition
from celltrail.llm.corpus import sanitise_text
from celltrail.llm.tasks import apply_text_udf

_PREFIX_TOKENS_COL = "prefix_tokens"


def with_prefix_tokens(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add or replace `prefix_tokens`, whose k-th entry is the token count of the first k code points.

    Each count matches the `tokenizers` library for that prefix of `text`, without added special
    tokens. Counts can decrease, as when "th" becomes "the". A null or empty text has no entries.
    Rows are processed independently, regardless of their other columns.
    """
    definition = read_tokenizer_definition(tokenizer_file)

    def compute_prefix_counts(texts: pa.Array) -> pa.Array:
        return encoder_for(definition).prefix_counts(texts).to_list_array()

    prefix_counts = apply_text_udf(
        documents.sparkSession,
        compute_prefix_counts,
        "array<int>",
        slice_bytes=SLICE_BYTES,
    )
    return documents.withColumn(_PREFIX_TOKENS_COL, prefix_counts)


def count_prefix_tokens(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` code points, or of the whole text if shorter."""
    index = F.least(F.lit(n_chars), F.size(_PREFIX_TOKENS_COL)).cast("int") - 1
    return F.coalesce(F.get(_PREFIX_TOKENS_COL, index), F.lit(0)).cast("long")


def count_total_tokens() -> Column:
    """Return the token count of the whole text."""
    return count_prefix_tokens(F.size(_PREFIX_TOKENS_COL))


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens."""
    valid_lengths = F.transform(
        _PREFIX_TOKENS_COL, lambda n_tokens, i: F.when(n_tokens <= budget, i + 1)
    )
    max_length = F.when(
        count_total_tokens() <= budget, F.size(_PREFIX_TOKENS_COL)
    ).otherwise(F.array_max(valid_lengths))
    return F.coalesce(max_length, F.lit(0)).cast("long")


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of `text` with at most `budget` tokens."""
    return F.left(sanitise_text(), max_chars_within_budget(budget).cast("int"))
