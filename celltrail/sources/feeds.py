"""Read feeds from any source and enforce their declared schemas."""

from collections.abc import Mapping, Sequence
from datetime import date
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession

from celltrail.schemas import CALLS, EVENTS, FEEDS, Feed, SchemaError, conform_to_schema
from celltrail.scratch import checkpoint
from celltrail.sources.readers import Bounds, DateRangeSource, ParquetSource, Source

#: A directory containing each feed as `<feed name>.parquet`, or a mapping of feed name to source.
Inputs = str | PathLike | Mapping[str, Source]


def resolve_source(inputs: Inputs, feed: Feed) -> Source:
    """Return the source configured for `feed` in `inputs`."""
    if not isinstance(inputs, Mapping):
        return ParquetSource(f"{str(inputs).rstrip('/')}/{feed.name}.parquet")
    if feed.name not in inputs:
        raise ValueError(f"no source is configured for {feed.name}")
    return inputs[feed.name]


def filter_inputs_by_date(
    inputs: Inputs, first_day: str | None, last_day: str | None
) -> Inputs:
    """Restrict feeds with a date column (call legs and events) to an inclusive date range."""
    if first_day is None and last_day is None:
        return inputs
    date_range = [
        None if day is None else date.fromisoformat(day)
        for day in (first_day, last_day)
    ]
    sources = {}
    for feed in FEEDS:
        if not isinstance(inputs, Mapping) or feed.name in inputs:
            source = resolve_source(inputs, feed)
            sources[feed.name] = (
                DateRangeSource(source, *date_range) if feed.date_column else source
            )
    return sources


def read_feed(
    spark: SparkSession,
    inputs: Inputs,
    feed: Feed,
    where: Column | None = None,
    columns: Sequence[str] | None = None,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Read a feed, validate its schema and apply the optional filter and projection.

    Remote sources are fetched once and checkpointed to shared storage, so repeated scans and task
    retries see the same rows without querying the database again.
    """
    source = resolve_source(inputs, feed)
    df = conform_to_schema(source.load(spark, feed, bounds), feed.schema, feed.name)
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return checkpoint(df) if source.remote else df


def read_calls(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read all call legs."""
    return read_feed(spark, inputs, CALLS)


def read_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read all bearer events."""
    return read_feed(spark, inputs, EVENTS)


def stream_feed(
    spark: SparkSession, inputs: Inputs, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed with its declared schema, at most `files_per_batch` files per micro-batch."""
    options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return conform_to_schema(
        resolve_source(inputs, feed).stream(spark, feed, options),
        feed.schema,
        feed.name,
    )


def count_rows_by_batch(df: DataFrame) -> dict[int, int]:
    """Return the row count per `batch_no`, in the order the batches should be applied."""
    row_counts = dict(df.groupBy("batch_no").count().collect())
    if None in row_counts:
        raise SchemaError("batch_no must be filled in every delivered row")
    return dict(sorted(row_counts.items()))
