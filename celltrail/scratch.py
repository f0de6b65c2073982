"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from celltrail.folders import Folder, generate_unique_name
from celltrail.session import session_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"

#: Shuffle files are no longer needed once the result is written to shared storage.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_workspace: ContextVar[Folder | None] = ContextVar("workspace", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if unset.

    Falls back to a temporary directory in local mode only, because on a cluster that directory
    would not be shared between executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="celltrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder under the checkpoint directory that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).until_exit()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet so that downstream plans have accurate size statistics.

    Spark then broadcasts the result if it is under the session's threshold and shuffles it if not.
    """
    spark = rows.sparkSession
    folder = _workspace.get()
    path = ((folder or create_scratch_folder(spark)) / generate_unique_name()).path
    with session_options(spark, _SHUFFLE_CLEANUP_OPTIONS if folder else {}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _use_workspace(folder: Folder | None) -> Iterator[None]:
    token = _workspace.set(folder)
    try:
        yield
    finally:
        _workspace.reset(token)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialised inside the `with` block when it exits successfully.

    Shuffle files are cleaned up after each step, so they only need the disk space of the largest.
    """
    with (
        _workspace.get() or create_scratch_folder(spark)
    ).temporary() as folder, _use_workspace(folder):
        yield


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run in its own `workspace` and materialise its result outside it."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        parent_workspace = _workspace.get()
        with workspace(rows.sparkSession):
            result = operator(rows, *args, **kwargs)
            with _use_workspace(parent_workspace):
                return materialise(result)

    return wrapper
