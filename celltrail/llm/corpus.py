"""Corpus table reader, plus the document key and text sanitisation shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The columns that identify a document; see `document_key`.
DOCUMENT_KEY_COLUMNS = ["position", "variant"]

_LAST_POSITION = 2**63 - 1


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `base_path`."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> list[Column]:
    """Build a composite key that identifies and orders documents despite null or duplicate ids.

    Null ids sort last. Rows with the same `doc_id` are the same document if their texts are equal,
    and are otherwise ordered by a hash of the text.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_LAST_POSITION)).alias("position"),
        F.xxhash64("text", doc_id.isNull()).alias("variant"),
    ]


def nest_with_key(documents: DataFrame) -> DataFrame:
    """Add the document key and nest all input columns in a `row` struct to avoid name collisions."""
    return documents.select(*document_key(), F.struct("*").alias("row"))
