"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.folders import generate_unique_name
from celltrail.llm.arrays import Ragged, is_run_start
from celltrail.llm.corpus import sanitise_text
from celltrail.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2**20
_GROUP_BYTES = 2**21
_CHUNK_VALUES = 2**11
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    context.addPyFile(
        create_scratch_folder(spark).add_file(
            f"{generate_unique_name()}.zip", buffer.getvalue()
        )
    )
    _contexts_with_package.add(context)


def split_by_size(offsets: np.ndarray, size: int) -> list[slice]:
    """Split consecutive items, given their start offsets, into slices of at most `size` plus one item."""
    boundaries = [*np.flatnonzero(is_run_start(offsets // size)).tolist(), len(offsets)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def slice_texts(texts: pa.Array, size: int = _SLICE_BYTES) -> list[slice]:
    """Return slices of about `size` bytes each, without splitting any text."""
    return split_by_size(Ragged.of_bytes(texts).bounds[:-1], size)


def numbers(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Return the given columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in columns]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF. It takes slices of whole texts and returns one value per text."""
    ship_package(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts, slice_bytes):
                yield func(texts[chunk])

    return F.arrow_udf(apply_to_slices, return_type)(sanitise_text(column))


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Call `mapInArrow` after making this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Batches], schema
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the non-null integer column `key`.

    Small groups are batched into one call to avoid per-group overhead. The caller must ensure
    that no single group is too large.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        buffer, buffered_bytes, last_key = [], 0, None
        for batch in batches:
            keys = batch[key].to_numpy()
            if buffered_bytes >= _GROUP_BYTES and keys[-1] != last_key:
                group_end = int(np.searchsorted(keys, last_key, "right"))
                yield from func(pa.concat_batches([*buffer, batch[:group_end]]))
                buffer = []
                buffered_bytes = 0
                batch = batch[group_end:]
            buffer.append(batch)
            buffered_bytes = buffered_bytes + batch.nbytes
            last_key = keys[-1]
        if buffer:
            yield from func(pa.concat_batches(buffer))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_groups, schema
    )


def iter_groups(batch: pa.RecordBatch, key: str) -> Batches:
    """Iterate over the groups in a batch from `map_groups`."""
    return (batch[group] for group in split_by_size(batch[key].to_numpy(), 1))


def sum_over_texts(
    documents: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple,
    dtype,
) -> np.ndarray:
    """Aggregate all texts into an array of fixed `shape`; `accumulate(array, texts)` adds in place.

    Each task computes a partial sum for its partition. These are split into chunks and merged
    across the cluster, so the driver collects one array regardless of the number of tasks.
    """
    chunked_shape = (math.ceil(math.prod(shape) / _CHUNK_VALUES), _CHUNK_VALUES)

    def reshape_chunks(chunks: np.ndarray) -> np.ndarray:
        return chunks.reshape(-1)[: math.prod(shape)].reshape(shape)

    def serialise_chunks(chunks: np.ndarray) -> Batches:
        for chunk_idx in np.flatnonzero(chunks.any(axis=1)).tolist():
            values = pa.compress(chunks[chunk_idx].tobytes(), "zstd", asbytes=True)
            yield pa.record_batch({"slab": [chunk_idx], "values": [values]})

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        chunks = np.zeros(chunked_shape, dtype)
        for batch in batches:
            for row in batch.to_pylist():
                values = pa.decompress(row["values"], chunks[0].nbytes, "zstd")
                chunks[row["slab"]] += np.frombuffer(values, dtype)
        return chunks

    def sum_partition(batches: Batches) -> Batches:
        chunks = np.zeros(chunked_shape, dtype)
        for batch in batches:
            for text_slice in slice_texts(batch["text"]):
                accumulate(reshape_chunks(chunks), batch["text"][text_slice])
        return serialise_chunks(chunks)

    def merge_partial_sums(batches: Batches) -> Batches:
        return serialise_chunks(sum_chunks(batches))

    schema = "slab long, values binary"
    partial_sums = map_batches(
        documents.select(sanitise_text().alias("text")), sum_partition, schema
    )
    totals = map_batches(partial_sums.repartition("slab"), merge_partial_sums, schema)
    return reshape_chunks(sum_chunks(totals.toArrow().to_batches()))
