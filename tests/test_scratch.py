"""Checkpointing, materialisation and cleanup of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from celltrail.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    frees_scratch,
    materialise,
    get_checkpoint_dir,
)
from tests.support import collect_rows


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize("store", [checkpoint, materialise])
def test_results_are_written_to_configured_checkpoint_dir(spark, store):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert store(spark.range(5)).count() == 5
    assert set(checkpoint_dir.rglob("part-*")) - files_before


@pytest.mark.parametrize("store", [checkpoint, materialise])
def test_stored_results_survive_executor_loss(spark, store):
    # nanoTime is non-deterministic, so recomputing the rows would change their values.
    clock_col = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).alias(
        "clock"
    )
    stored_df = store(spark.range(20).select(clock_col).repartition(3))
    expected = collect_rows(stored_df)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_rows(stored_df) == expected


def test_operator_deletes_only_its_own_intermediate_files(spark):
    intermediate_files = []

    @frees_scratch
    def double_ids(df):
        doubled_df = materialise(df.select((F.col("id") * 2).alias("id")))
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    input_df = materialise(spark.range(3))
    assert collect_rows(double_ids(double_ids(input_df))) == collect_rows(
        spark.range(0, 12, 4)
    )
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )
    assert input_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "k8s://https://localhost:6443"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Path(checkpoint_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
