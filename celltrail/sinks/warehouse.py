"""The root output directory for jobs and the database where they register their tables."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from celltrail.folders import Folder
from celltrail.schemas import conform_to_schema


def validate_identifier(name: str) -> str:
    """Check that `name` is a valid unquoted SQL identifier and directory name, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return name


def format_column_list(names: Sequence[str]) -> str:
    """Format column names as a quoted, comma-separated list for a SQL clause."""
    return ", ".join(f"`{validate_identifier(name)}`" for name in names)


class Warehouse:
    """A set of external tables, one per subdirectory. Dropping a table does not delete its files."""

    def __init__(self, spark: SparkSession, folder: str, database: str = "default"):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.database = validate_identifier(database)
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?",
                [self.folder.uri],
            )

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{validate_identifier(table)}"

    def location(self, table: str) -> str | None:
        """Return the table's location from the catalog, or None if it is not registered."""
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            return None
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[
            0
        ]
        return json.loads(description).get("location", "")

    def register(
        self, table: str, schema: StructType, folder: Folder, extra_ddl: str = ""
    ) -> None:
        """Idempotently register an external table over the Parquet files in `folder`.

        `extra_ddl` holds additional DDL clauses. An existing table with the same name but a
        different location or incompatible schema raises an error rather than being replaced, as it
        belongs to another owner.
        """
        name = self.qualified(table)
        location = self.location(table)
        if location is None:
            columns = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet {extra_ddl} LOCATION ?",
                [folder.uri],
            )
        elif location != folder.uri:
            raise ValueError(
                f"{name} is already registered at {location}, not at {folder.uri}"
            )
        else:
            self.spark.catalog.refreshTable(name)
            conform_to_schema(self.spark.table(name), schema.toNullable(), name)
