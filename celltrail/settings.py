"""Job configuration: input sources, target warehouse and parameters."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path

from pyspark.sql import SparkSession

from celltrail.folders import generate_unique_name
from celltrail.plans.detection import TOLERANCE, Variant
from celltrail.schemas import FEEDS
from celltrail.scratch import get_checkpoint_dir
from celltrail.sinks.warehouse import Warehouse
from celltrail.sources.feeds import Inputs
from celltrail.sources.readers import (
    JdbcSource,
    ParquetSource,
    Source,
    TableSource,
    TextSource,
)

_SOURCE_TYPES = {
    "parquet": ParquetSource,
    "table": TableSource,
    "jdbc": JdbcSource,
    "text": TextSource,
}


@dataclass(frozen=True)
class Settings:
    """Job settings. Credentials are not stored here; see `JdbcSource`."""

    #: Source of each feed.
    inputs: Inputs
    #: Warehouse root directory, with one subdirectory per table.
    warehouse: str
    #: Database in which tables are registered.
    database: str = "default"
    #: Output tables for the two detection variants.
    tightest_table: str = "cell_detect_01"
    pairs_table: str = "cell_detect_02"
    #: UTC date and hour processed by the hourly jobs.
    date: str | None = None
    hour: int | None = None
    #: Maximum seconds between a bearer boundary event and the start or end of its call.
    tolerance: int = TOLERANCE
    #: Maximum files per streaming micro-batch; None reads all available files.
    files_per_batch: int | None = None
    #: Trigger interval in seconds; None processes the available data and stops.
    trigger_seconds: int | None = None

    def __post_init__(self):
        if self.tolerance < 0:
            raise ValueError(f"tolerance must not be negative, got {self.tolerance}")
        if self.tightest_table.lower() == self.pairs_table.lower():
            raise ValueError(
                "the two variants need a table each, or one would replace the other"
            )

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file whose keys match this class's fields."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = config.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        missing_keys = {"inputs", "warehouse"} - config.keys()
        if missing_keys:
            raise ValueError(
                f"missing settings in {path}: {', '.join(sorted(missing_keys))}"
            )
        if isinstance(config["inputs"], Mapping):
            config["inputs"] = {
                feed_name: _source(feed_name, **options)
                for feed_name, options in config["inputs"].items()
            }
        if "date" in config:
            config["date"] = str(config["date"])
        return cls(**config)

    @classmethod
    def trial(cls, spark: SparkSession, inputs: Inputs, **overrides) -> "Settings":
        """Create trial-run settings: a new database and a warehouse in the checkpoint directory."""
        name = generate_unique_name()
        return cls(inputs, f"{get_checkpoint_dir(spark)}/{name}", name, **overrides)

    def result_table(self, variant: Variant) -> str:
        """Return the output table name for a detection variant."""
        return (
            self.pairs_table
            if Variant(variant) == Variant.PAIRS
            else self.tightest_table
        )

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the configured warehouse, creating its database if it does not exist."""
        return Warehouse(spark, self.warehouse, self.database)


def _source(feed_name: str, kind: str = "parquet", **options) -> Source:
    if feed_name not in {feed.name for feed in FEEDS}:
        raise ValueError(f"unknown feed {feed_name}")
    if kind not in _SOURCE_TYPES:
        raise ValueError(
            f"the kind of {feed_name} must be one of {', '.join(_SOURCE_TYPES)}"
        )
    try:
        return _SOURCE_TYPES[kind](**options)
    except TypeError as error:
        raise ValueError(f"bad options for {feed_name}: {error}") from None
