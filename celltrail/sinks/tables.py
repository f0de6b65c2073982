"""Parquet tables with idempotent writes that can be retried after a failure.

Every exactly-once write has a commit ID, such as `batch-3`, and records a commit marker on
completion. Each table supports a single writer at a time.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltrail.folders import Folder, generate_unique_name
from celltrail.operators.rows import frequent_items
from celltrail.schemas import TEXT, extend
from celltrail.sinks.warehouse import Warehouse, format_column_list
from celltrail.stand_ins import (
    original_column_name,
    is_stand_in,
    encode_partition_column,
    encode_partition_value,
    restore_original_values,
)

logger = logging.getLogger(__name__)

#: The values of a table's partition columns.
Partition = tuple[str | int, ...]

# Marker indicating that all files of a write are complete.
_READY = "ready"
_METADATA_DIR = "_tables"

# Minimum fraction of rows for a key to count as skewed. Bounds the number of skewed keys.
_MIN_SKEW_FRACTION = 0.001


class Table:
    """A catalog table that tracks its completed commits."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.sql_name = warehouse.qualified(name)
        self.schema = schema
        self.folder = warehouse.folder / name
        self._commits = warehouse.folder / f"_commits/{name}"
        self._side_tables: dict[str, PartitionedTable] = {}

    def _describe(self, **table_args) -> None:
        """Persist the metadata that `open_table` needs to re-register the table."""
        metadata_dir = self.warehouse.folder / f"{_METADATA_DIR}/{self.name}"
        if metadata_dir.read_note(_READY) is None:
            kind = next(
                kind
                for kind, table_cls in _TABLE_TYPES.items()
                if table_cls is type(self)
            )
            metadata_dir.add_note(
                _READY, {"kind": kind, "schema": self.schema.jsonValue(), **table_args}
            )

    def read(self) -> DataFrame:
        """Read the table through the catalog, with columns in schema order."""
        return self.spark.table(self.sql_name).select(*self.schema.fieldNames())

    def has(self, commit_id: str) -> bool:
        """Return whether a commit has completed."""
        return self._commits.read_note(commit_id) is not None

    def mark_done(self, commit_id: str) -> None:
        """Record that all writes of a commit have completed."""
        if not self.has(commit_id):
            self._commits.add_note(commit_id, {"commit": commit_id})
            logger.info("%s: commit %s is stored", self.sql_name, commit_id)

    def log(self, kind: str, commit_id: str, df: DataFrame) -> None:
        """Write `df` to the side table `<name>_<kind>`, overwriting the commit's partition."""
        log_df = df.withColumn("commit_id", F.lit(commit_id))
        self.side_table(kind, df.schema).replace(log_df, [(commit_id,)])

    def side_table(self, kind: str, schema: StructType) -> "PartitionedTable":
        """Get or create the side table that `log` writes to, with `schema` plus `commit_id`."""
        if kind not in self._side_tables:
            self._side_tables[kind] = _SideTable(
                self.warehouse,
                f"{self.name}_{kind}",
                extend(schema, commit_id=TEXT),
                ["commit_id"],
            )
        return self._side_tables[kind]


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, which stays shallow for years of dates."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def _build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a predicate for `partitions` that the catalog can use for partition pruning."""
    *outer_columns, inner_column = columns
    inner_values = defaultdict(list)
    for *outer, inner in partitions:
        inner_values[tuple(outer)].append(inner)
    predicates = []
    for outer, values in inner_values.items():
        matches = (
            F.col(name) == value
            for name, value in zip(outer_columns, outer, strict=True)
        )
        predicates.append(reduce(and_, matches, F.col(inner_column).isin(values)))
    return _any_of(predicates)


def _encode_partitions(partitions: Collection[Partition]) -> set[Partition]:
    return {
        tuple(
            encode_partition_value(value) if isinstance(value, str) else value
            for value in partition
        )
        for partition in partitions
    }


def _has_surrogate(partition: Partition) -> bool:
    return any(map(is_stand_in, partition))


class PartitionedTable(Table):
    """A Hive-style partitioned table. Partition values are non-null integers or arbitrary strings.

    Strings that are not path-safe are stored as surrogates (see `stand_ins`). Public methods
    accept and return the original values.

    `audit`, if given, transforms the rows passed to `rewrite` into rows for the side table
    `<name>_audit`, which are written as part of the same commit.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        audit: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(warehouse, name, schema)
        self.partition_by = list(partition_by)
        self._audit = audit
        self._staging = warehouse.folder / f"_staging/{name}"
        self._text_keys = [key for key in partition_by if schema[key].dataType == TEXT]
        storage_schema = self._stored_schema()
        self._data_columns = [
            column for column in storage_schema.names if column not in partition_by
        ]
        folder_existed = self.folder.exists()
        warehouse.register(
            name,
            storage_schema,
            self.folder,
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({format_column_list(partition_by)})",
        )
        self._describe(partition_by=self.partition_by)
        if folder_existed:
            self.spark.sql(f"REPAIR TABLE {self.sql_name} SYNC PARTITIONS")
        self._publish_staged()

    def partitions(self) -> list[Partition]:
        """List the table's current partitions."""
        return self._true_values(list(self._subfolders()))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default), pruning the rest."""
        return self._read_stored(
            None if partitions is None else _encode_partitions(partitions)
        )

    def files(self) -> DataFrame:
        """Return the partition values, `path`, `bytes` and `rows` of each data file."""
        metadata_exprs = "_metadata.file_path AS path", "_metadata.file_size AS bytes"
        df = restore_original_values(
            self.spark.table(self.sql_name).selectExpr("*", *metadata_exprs)
        )
        return df.groupBy(*self.partition_by, "path", "bytes").agg(
            F.count("*").alias("rows")
        )

    def replace(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Overwrite the partitions present in `df` and drop the rest of `partitions`.

        `partitions` defaults to the whole table. Old files are retained until all new ones are
        written. `df` must not be derived from this table.
        """
        partition_dirs = self._subfolders(
            None if partitions is None else _encode_partitions(partitions)
        )
        # File names are unique per write, so a partition that still has an old file got no rows.
        old_files = {
            part: next(self.folder.names_in(partition_dirs[part]), None)
            for part in partition_dirs
        }
        self._spread(df).write.insertInto(self.sql_name, overwrite=True)
        for partition, name in old_files.items():
            if name and self.folder.exists(f"{partition_dirs[partition]}/{name}"):
                self._empty(partition)
        # A streaming query writes through its own session, leaving this session's cache stale.
        self.spark.catalog.refreshTable(self.sql_name)

    def replace_and_record(
        self,
        df: DataFrame,
        commit_id: str,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Run `replace` as a commit and log per-partition row counts to `<name>_writes`."""
        self.replace(df, partitions)
        counts_df = self.read(partitions).groupBy(*self.partition_by).count()
        self.log(
            "writes", commit_id, counts_df.withColumnRenamed("count", "rows_written")
        )
        self.mark_done(commit_id)

    def append(self, df: DataFrame, commit_id: str) -> list[Partition]:
        """Append `df` exactly once per commit, leaving existing files unchanged.

        Returns the partitions that the commit appended to, even if it had already completed.
        """
        return self._write_once(df, commit_id, replaces=None)

    def rewrite(
        self, df: DataFrame, partitions: Collection[Partition], commit_id: str
    ) -> list[Partition]:
        """Overwrite like `replace`, exactly once per commit. `df` may be derived from this table.

        Returns the `partitions` passed when the commit was originally written.
        """
        return self._write_once(df, commit_id, replaces=list(partitions))

    def _write_once(
        self, df: DataFrame, commit_id: str, replaces: list[Partition] | None
    ) -> list[Partition]:
        """Write to a staging directory and publish only once the staged write is complete.

        A failure before that point leaves the table unchanged. After that point, reopening the
        table completes the commit from the staged data.
        """
        self._publish_staged()
        if not self.has(commit_id):
            with self._staging.temporary() as staging_dir:
                manifest = {
                    "commit": commit_id,
                    "folder": staging_dir.name,
                    "appends": replaces is None,
                }
                if replaces is None:
                    self._spread(df).write.partitionBy(*self.partition_by).parquet(
                        staging_dir.path
                    )
                    partition_dirs = staging_dir.subfolders(len(self.partition_by))
                    manifest["partitions"] = [
                        self._partition_in(path) for path in partition_dirs
                    ]
                else:
                    df.write.parquet(staging_dir.path)
                    manifest |= {
                        "partitions": replaces,
                        "schema": df.schema.jsonValue(),
                    }
                self._staging.add_note(_READY, manifest)
                self._publish_staged()
        manifest = self._commits.read_note(commit_id)
        partitions = [tuple(values) for values in manifest.get("partitions", [])]
        return self._true_values(partitions) if manifest.get("appends") else partitions

    def _publish_staged(self) -> None:
        manifest = self._staging.read_note(_READY)
        if manifest is None:
            return
        commit_id = manifest["commit"]
        staging_dir = self._staging / manifest["folder"]
        partitions = [tuple(values) for values in manifest["partitions"]]
        if manifest["appends"]:
            self._add_files(staging_dir, partitions)
        else:
            df = self.spark.read.schema(
                StructType.fromJson(manifest["schema"])
            ).parquet(staging_dir.path)
            self.replace(df, partitions)
            if self._audit:
                self.log("audit", commit_id, self._audit(df))
        self._staging.move_note(_READY, self._commits, commit_id)
        logger.info("%s: commit %s is stored", self.sql_name, commit_id)

    def _add_files(self, staging_dir: Folder, partitions: Sequence[Partition]) -> None:
        for partition_dir in staging_dir.subfolders(len(self.partition_by)):
            staging_dir.move_data_files(partition_dir, self.folder)
        if partitions:
            clauses, params = self._partition_clauses(partitions)
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {clauses}", params
            )

    def _empty(self, partition: Partition) -> None:
        null_columns = ", ".join(["NULL"] * len(self._data_columns))
        clause, params = self._partition_clauses([partition])
        self.spark.sql(
            f"INSERT OVERWRITE {self.sql_name} {clause} SELECT {null_columns} WHERE false",
            params,
        )
        self.spark.sql(f"ALTER TABLE {self.sql_name} DROP IF EXISTS {clause}", params)

    def _partition_clauses(self, partitions: Sequence[Partition]) -> tuple[str, dict]:
        """Build PARTITION clauses and their bind parameters. Values are never interpolated."""
        clauses, params = [], {}
        for index, partition in enumerate(partitions):
            param_names = {name: f"{name}_{index}" for name in self.partition_by}
            spec = ", ".join(
                f"{name} = :{param_name}" for name, param_name in param_names.items()
            )
            clauses.append(f"PARTITION ({spec})")
            params.update(zip(param_names.values(), partition, strict=True))
        return " ".join(clauses), params

    def _spread(self, df: DataFrame) -> DataFrame:
        """Encode partition values, select columns in storage order and rebalance for writing.

        Small partitions get a single file, and large ones are split across tasks.
        """
        for key in self._text_keys:
            df = df.withColumns(encode_partition_column(key))
        output_df = df.select(*self._data_columns, *self.partition_by)
        return output_df.hint("rebalance", *self.partition_by)

    def _stored_schema(self) -> StructType:
        return extend(
            self.schema, **{original_column_name(key): TEXT for key in self._text_keys}
        )

    def _read_stored(self, partitions: Collection[Partition] | None) -> DataFrame:
        df = self.spark.table(self.sql_name)
        if partitions is not None:
            df = df.filter(_build_partition_filter(self.partition_by, partitions))
        if partitions is None or any(map(_has_surrogate, partitions)):
            df = restore_original_values(df)
        return df.select(*self.schema.fieldNames())

    def _true_values(self, encoded_partitions: list[Partition]) -> list[Partition]:
        hashed = list(filter(_has_surrogate, encoded_partitions))
        unhashed = [
            partition
            for partition in encoded_partitions
            if not _has_surrogate(partition)
        ]
        return unhashed + (
            self.partitions_of(self._read_stored(hashed)) if hashed else []
        )

    def _subfolders(self, subset: set[Partition] | None = None) -> dict[Partition, str]:
        clause, params = self._partition_clauses(
            list(subset) if subset and len(subset) == 1 else []
        )
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name} {clause}", params
        ).collect()
        paths = {
            self._partition_in(partition_dir): partition_dir
            for (partition_dir,) in rows
        }
        return (
            paths
            if subset is None
            else {part: paths[part] for part in subset & paths.keys()}
        )

    def _partition_in(self, partition_dir: str) -> Partition:
        raw_values = [
            unquote(segment.partition("=")[2]) for segment in partition_dir.split("/")
        ]
        return tuple(
            value if self.schema[name].dataType == TEXT else int(value)
            for name, value in zip(self.partition_by, raw_values, strict=True)
        )


class _SideTable(PartitionedTable):
    """A table partitioned by commit ID.

    A surrogate is enough to identify a commit, so the original value is not stored.
    """

    def _stored_schema(self) -> StructType:
        return self.schema


class PlainTable(Table):
    """A table stored as a single Parquet directory that any reader can load by path."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        super().__init__(warehouse, name, schema)
        warehouse.register(name, schema, self.folder)
        self._describe()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. An interrupted write leaves it empty until retried."""
        df.select(*self.schema.fieldNames()).write.insertInto(
            self.sql_name, overwrite=True
        )


def overwrite_plain_table(warehouse: Warehouse, name: str, df: DataFrame) -> PlainTable:
    """Create or overwrite a plain table with `df`."""
    table = PlainTable(warehouse, name, df.schema)
    table.replace(df)
    return table


class SnapshotTable(Table):
    """An unpartitioned table that is fully rewritten by each commit.

    Commits alternate between two directories. The catalog location switches only once the new
    snapshot is complete, so readers and restarted jobs always see the last complete commit.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        super().__init__(warehouse, name, schema)
        self._sides = [self.folder / "even", self.folder / "odd"]
        if self._latest() is None:
            self._sides[0].add_note(_READY, {"commit": "create", "number": 0})
        location = warehouse.location(name)
        active_dirs = [
            snapshot_dir for snapshot_dir in self._sides if snapshot_dir.uri == location
        ]
        warehouse.register(name, schema, (active_dirs or self._sides)[0])
        self._describe()
        self._publish_latest()

    def rewrite(self, df: DataFrame, commit_id: str) -> None:
        """Overwrite the table exactly once per commit. `df` may be derived from this table."""
        latest = self._publish_latest()
        if not self.has(commit_id):
            self._write_side(df, commit_id, latest["number"] + 1)
            self._publish_latest()

    def _write_side(self, df: DataFrame, commit_id: str, version: int) -> None:
        snapshot_dir = self._sides[version % 2]
        df.select(*self.schema.fieldNames()).write.parquet(
            snapshot_dir.path, "overwrite"
        )
        snapshot_dir.add_note(_READY, {"commit": commit_id, "number": version})

    def _latest(self) -> dict | None:
        markers = [
            marker
            for snapshot_dir in self._sides
            if (marker := snapshot_dir.read_note(_READY))
        ]
        return max(markers, key=lambda marker: marker["number"], default=None)

    def _publish_latest(self) -> dict:
        latest = self._latest()
        snapshot_dir = self._sides[latest["number"] % 2]
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} SET LOCATION ?", [snapshot_dir.uri]
        )
        self.mark_done(latest["commit"])
        return latest


def overwrite_snapshot_table(
    warehouse: Warehouse, name: str, df: DataFrame
) -> SnapshotTable:
    """Create or overwrite a snapshot table with `df`."""
    table = SnapshotTable(warehouse, name, df.schema)
    table.rewrite(df, generate_unique_name())
    return table


class ExternalTable(Table):
    """A table over externally written Parquet files."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType, path: str):
        super().__init__(warehouse, name, schema)
        self.folder = Folder(self.spark, path)
        warehouse.register(name, schema, self.folder)
        self._describe(path=self.folder.uri)


class BucketedTable(Table):
    """A table bucketed by one column and sorted by it within each file.

    Two such tables with the same bucket count (`groups`) join on that column without a shuffle.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, key: str, groups: int
    ):
        super().__init__(warehouse, name, schema)
        self.key = key
        self.groups = int(groups)
        column = format_column_list([key])
        bucket_spec = (
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {self.groups} BUCKETS"
        )
        warehouse.register(name, schema, self.folder, bucket_spec)
        self._describe(key=key, groups=self.groups)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`.

        Large buckets are split across tasks. A frequent-items sketch computed during the write
        detects the skewed keys returned by `heavy_keys`.
        """
        skew_observation = Observation()
        min_fraction = max(0.5 / self.groups, _MIN_SKEW_FRACTION)
        rebalanced_df = (
            df.withColumn("_group", F.pmod(F.hash(self.key), F.lit(self.groups)))
            .hint("rebalance", "_group")
            .observe(
                skew_observation,
                frequent_items(self.key, min_fraction).item.alias("heavy"),
            )
        )
        rebalanced_df.select(*self.schema.fieldNames()).write.insertInto(
            self.sql_name, overwrite=True
        )
        self.folder.add_note(_READY, {"groups": self.groups, **skew_observation.get})

    def heavy_keys(self) -> set[str]:
        """Return the skewed keys, each of which would fill over half of an average bucket."""
        return set(self.folder.read_note(_READY).get("heavy") or ())

    def is_whole(self) -> bool:
        """Return whether the table has been written and its last `replace` completed."""
        return self.folder.read_note(_READY) is not None

    def read_files(self) -> DataFrame:
        """Read the files in evenly sized splits; `read` may assign a whole bucket to one task."""
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def count_keys(self) -> DataFrame:
        """Count rows per key and file, with the bucket ID from the file name as `group_no`."""
        counts_df = self.read_files().groupBy(self.key, "_metadata.file_name").count()
        bucket_id = F.regexp_extract("file_name", r"_([0-9]+)\.", 1).cast("int")
        return counts_df.select(self.key, bucket_id.alias("group_no"), "count")


_TABLE_TYPES = {
    "partitioned": PartitionedTable,
    "side": _SideTable,
    "plain": PlainTable,
    "snapshot": SnapshotTable,
    "external": ExternalTable,
    "bucketed": BucketedTable,
}


def list_tables(warehouse: Warehouse) -> list[str]:
    """List the names of the tables created in a warehouse by any session."""
    metadata_dir = warehouse.folder / _METADATA_DIR
    return sorted(
        name
        for name in metadata_dir.names_in("")
        if (metadata_dir / name).read_note(_READY)
    )


def open_table(warehouse: Warehouse, name: str) -> Table:
    """Open a table returned by `list_tables`, registering it in the catalog if needed."""
    metadata = (warehouse.folder / f"{_METADATA_DIR}/{name}").read_note(_READY)
    table_cls = _TABLE_TYPES[metadata.pop("kind")]
    schema = StructType.fromJson(metadata.pop("schema"))
    return table_cls(warehouse, name, schema, **metadata)
