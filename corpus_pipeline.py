"""From raw documents to packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.llm.corpus import read_table
from celltrail.llm.decontamination import drop_contaminated
from celltrail.llm.near_duplicates import drop_near_duplicates
from celltrail.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from celltrail.llm.personal_data import mask_pii, train_span_classifier
from celltrail.llm.quality_classifier import (
    filter_by_quality_score,
    train_quality_model,
)
from celltrail.llm.queries import build_packing_layout, load_training_labels
from celltrail.scratch import frees_scratch, materialise
from celltrail.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text counts as empty; without labels, keep all."""
    return filter_by_quality_score(
        docs, train_quality_model(docs, load_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the smallest id) per near-duplicate cluster, plus all texts without words."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update `n_chars` where the text changes. No rows are dropped."""
    masked_text = mask_pii(spark, train_span_classifier(docs))
    updates = {"text": masked_text, "n_chars": F.length(masked_text)}
    return docs.withColumns(
        {
            name: F.coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, one row per piece. Null text yields only the end token."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


@frees_scratch
def _apply_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    for _, stage in stages:
        docs = materialise(stage(docs.sparkSession, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materialising each stage's output as Parquet."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the cleaned `documents` and their padded `sequences` of token ids to `output_dir`.

    `run` returns the same pieces with checksums instead of token ids. Nothing is overwritten.
    """
    cleaned_docs = _apply_stages(
        read_table(spark, sf_dir, "documents"), STAGES[:-1], sf_dir
    )
    cleaned_docs.write.parquet(f"{output_dir}/documents.parquet")
    pieces = pack_pieces(split_into_pieces(read_table(spark, output_dir, "documents")))
    assemble_sequences(pieces).write.parquet(f"{output_dir}/sequences.parquet")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the cleaned documents and the sequences"
    )
    args = parser.parse_args()
    write_training_data(build_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
