"""Load Parquet deliveries that may not conform to the declared schema."""

import logging
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltrail.folders import Folder
from celltrail.schemas import (
    EVENTS,
    FEEDS,
    LONG,
    TEXT,
    SchemaError,
    conform_to_schema,
    extend,
)
from celltrail.settings import Settings
from celltrail.sinks.tables import PartitionedTable
from celltrail.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _load_delivery(table: PartitionedTable, folder: Folder, schema: StructType) -> None:
    source_df = table.spark.read.parquet(folder.path)
    try:
        conformed_df = conform_to_schema(source_df, schema, f"delivery {folder.name}")
    except SchemaError as error:
        logger.warning("%s: %s", table.sql_name, error)
        outcome, widened, error_message = "refused", [], str(error)
    else:
        table.replace(
            conformed_df.withColumn("delivery", F.lit(folder.name)), [(folder.name,)]
        )
        source_dtypes = source_df.select(*schema.names).dtypes
        widened = [
            name
            for (name, dtype), (_, source_dtype) in zip(
                conformed_df.dtypes, source_dtypes
            )
            if dtype != source_dtype
        ]
        outcome, error_message = "accepted", None
    audit_df = table.spark.range(1).select(
        F.lit(source_df.count()).cast(LONG).alias("delivered_rows"),
        F.lit(outcome).alias("outcome"),
        F.lit(widened).cast("array<string>").alias("widened_columns"),
        F.lit(error_message).cast(TEXT).alias("problem"),
    )
    table.log("deliveries", folder.name, audit_df)


def load_delivery_folders(
    warehouse: Warehouse, table_name: str, schema: StructType, folders: Iterable[Folder]
) -> PartitionedTable:
    """Load each folder into a `delivery` partition of the same name, or reject the whole folder.

    Columns are matched by name and narrow integers are widened; any other mismatch is rejected.
    Each outcome is logged to `<table>_deliveries`. Source files are never modified.
    """
    table = PartitionedTable(
        warehouse, table_name, extend(schema, delivery=TEXT), ["delivery"]
    )
    for folder in folders:
        _load_delivery(table, folder, schema)
    return table


def load_deliveries(
    spark: SparkSession, settings: Settings, folder: str, feed: str = EVENTS.name
) -> PartitionedTable:
    """Load each subfolder of `folder`, rejecting those that do not conform to the feed's schema."""
    schemas = {feed_spec.name: feed_spec.schema for feed_spec in FEEDS}
    parent = Folder(spark, folder)
    if feed not in schemas:
        raise ValueError(f"unknown feed {feed}")
    folders = [parent / name for name in sorted(parent.names_in(""))]
    warehouse = settings.open_warehouse(spark)
    return load_delivery_folders(warehouse, f"{feed}_delivered", schemas[feed], folders)
