"""Configurable source types for reading feeds."""

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.folders import Folder
from celltrail.schemas import Feed, conform_to_schema, build_schema
from celltrail.scratch import materialise
from celltrail.stand_ins import restore_original_values

Bounds = tuple[int, int]


class Source:
    """Base class for feed sources."""

    #: Whether every scan issues a new request to an external system.
    remote = False

    def load(
        self, spark: SparkSession, feed: Feed, bounds: Bounds | None = None
    ) -> DataFrame:
        """Load all rows lazily. `bounds` hints at the relevant range of the split column."""
        raise NotImplementedError

    def stream(
        self, spark: SparkSession, feed: Feed, options: Mapping[str, str]
    ) -> DataFrame:
        """Return the feed as a streaming DataFrame."""
        raise ValueError(f"{feed.name} cannot be streamed from a {type(self).__name__}")


@dataclass(frozen=True)
class ParquetSource(Source):
    """A Parquet file or directory, optionally with Hive-style partitions."""

    path: str

    def load(
        self, spark: SparkSession, feed: Feed, bounds: Bounds | None = None
    ) -> DataFrame:
        df = spark.read.parquet(self.path)
        dtypes = {column.name: column.dataType for column in df.schema}
        mismatched = [
            column
            for column in feed.schema
            if dtypes.get(column.name) != column.dataType
        ]
        sample = df.select("_metadata.file_path").first() if mismatched else None
        if sample is None:
            return df
        # Partition directory names are untyped, so override inferred types with the declared ones.
        for column in mismatched:
            if f"/{column.name}=" in sample.file_path:
                dtypes[column.name] = column.dataType
        schema = build_schema(**{name: dtypes[name] for name in df.columns})
        return spark.read.schema(schema).parquet(self.path)

    def stream(
        self, spark: SparkSession, feed: Feed, options: Mapping[str, str]
    ) -> DataFrame:
        self._check_present_files(spark, feed)
        path = self.path
        if Folder(spark, path).is_file():
            # A file stream rejects the path of a single file but accepts a glob that matches it.
            parent, slash, name = path.rpartition("/")
            escaped_name = re.sub(r"([,{}])", r"\\\1", name)
            path = f"{parent}{slash}{{{escaped_name}}}"
        return spark.readStream.options(**options).schema(feed.schema).parquet(path)

    def _check_present_files(self, spark: SparkSession, feed: Feed) -> None:
        """Validate the schema of existing files, since a stream reads missing columns as null.

        An empty directory is allowed because the stream may start before the first file arrives.
        """
        try:
            conform_to_schema(self.load(spark, feed), feed.schema, feed.name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise


@dataclass(frozen=True)
class TableSource(Source):
    """A table registered in the session's catalog."""

    name: str

    def load(
        self, spark: SparkSession, feed: Feed, bounds: Bounds | None = None
    ) -> DataFrame:
        return restore_original_values(spark.table(self.name))

    def stream(
        self, spark: SparkSession, feed: Feed, options: Mapping[str, str]
    ) -> DataFrame:
        return restore_original_values(
            spark.readStream.options(**options).table(self.name)
        )


@dataclass(frozen=True)
class JdbcSource(Source):
    """A remote database table, read over JDBC with `connections` parallel queries.

    Spark pushes filters and column pruning down to the database. Credentials are read from the
    environment variables named by `user_env` and `password_env`.
    """

    url: str
    table: str
    user_env: str | None = None
    password_env: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    remote = True

    def load(
        self, spark: SparkSession, feed: Feed, bounds: Bounds | None = None
    ) -> DataFrame:
        # Bounds only set the stride: nulls and out-of-range values go to the outer partitions.
        lower, upper = bounds or self._value_range(spark, feed.split_column)
        return self._reader(spark).load(
            dbtable=self.table,
            partitionColumn=feed.split_column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self.connections,
        )

    def _value_range(self, spark: SparkSession, column: str) -> Bounds:
        query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest "
            f"FROM {self.table} WHERE {column} > 0"
        )
        lower, upper = self._reader(spark).load(query=query).first()
        return lower or 0, upper or 0

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", **self.options}
        for option, env_var in (
            ("user", self.user_env),
            ("password", self.password_env),
        ):
            if env_var is None:
                continue
            if env_var not in os.environ:
                raise ValueError(
                    f"environment variable {env_var} must hold the database {option}"
                )
            options[option] = os.environ[env_var]
        return spark.read.format("jdbc").options(**options)


@dataclass(frozen=True)
class TextSource(Source):
    """Text files, read as one row per line with the file path and 1-based line number."""

    path: str

    def load(
        self, spark: SparkSession, feed: Feed, bounds: Bounds | None = None
    ) -> DataFrame:
        # Large files are read in multiple splits. IDs are consecutive within a split, and each
        # split's offset comes from a running total of line counts. Split boundaries can change
        # between scans, so materialise the lines with their IDs first.
        split_keys = ["file_name", "split_start"]
        raw_df = spark.read.text(self.path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        )
        lines_df = materialise(raw_df)
        cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
        lines_before = F.sum("lines").over(cumulative_window) - F.col("lines")
        offsets_df = materialise(
            lines_df.groupBy(*split_keys)
            .agg(F.count("*").alias("lines"), F.min("id").alias("first_id"))
            .select(*split_keys, (lines_before + 1 - F.col("first_id")).alias("shift"))
        )
        offset = F.coalesce(
            "shift", F.raise_error(F.lit(f"a line of {feed.name} has no number"))
        )
        line_no = (F.col("id") + offset).alias("line_no")
        return lines_df.join(offsets_df, split_keys, "left").select(
            "file_name", line_no, "line"
        )


@dataclass(frozen=True)
class DateRangeSource(Source):
    """A source filtered on the feed's date column, from `first_day` to `last_day` inclusive."""

    source: Source
    first_day: date | None
    last_day: date | None

    @property
    def remote(self) -> bool:
        return self.source.remote

    def load(
        self, spark: SparkSession, feed: Feed, bounds: Bounds | None = None
    ) -> DataFrame:
        # Compare dates as strings, without parsing, so the filter can be pushed down to any source.
        df = self.source.load(spark, feed, bounds)
        date_col = F.col(feed.date_column)
        if self.first_day:
            df = df.filter(date_col >= str(self.first_day))
        if self.last_day:
            df = df.filter(date_col < str(self.last_day + timedelta(days=1)))
        return df
