"""Tests for writing intermediate results to the cluster's configured checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count

from dockmark.sources.tables import get_input_size_bytes
from dockmark.workspace import (
    checkpoint,
    save_with_metrics,
    save_table,
    scratch_folder,
    get_shared_folder,
)
from tests.support import assert_same_rows, collect_tuples


class StubSparkContext:
    def __init__(self, master):
        self.master, self._folder = master, None

    def getCheckpointDir(self):
        return self._folder

    def setCheckpointDir(self, folder):
        self._folder = folder


def make_stub_session(master, conf):
    return SimpleNamespace(sparkContext=StubSparkContext(master), conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    assert (
        get_shared_folder(
            make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_mode_creates_and_reuses_temp_dir():
    spark = make_stub_session("local[2]", {})
    assert Path(get_shared_folder(spark)).is_dir()
    assert get_shared_folder(spark) == get_shared_folder(spark)


def test_scratch_folder_is_removed_on_failure_and_siblings_are_preserved(spark):
    with pytest.raises(InterruptedError), scratch_folder(spark, "test") as folder:
        scratch_dir = Path(folder.removeprefix("file:"))
        (scratch_dir / "inside").touch()
        (scratch_dir.parent / "beside").touch()
        raise InterruptedError
    assert not scratch_dir.exists() and (scratch_dir.parent / "beside").exists()


@pytest.mark.parametrize("save", [checkpoint, save_table])
def test_task_retry_does_not_drop_or_duplicate_rows(spark, set_options, save):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    set_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    df = spark.range(100_000, numPartitions=2).mapInArrow(fail_once, "id long")
    saved_df, metrics = save_with_metrics(df, save, rows_seen=count("*"))
    assert (
        metrics["rows_seen"]
        == saved_df.count()
        == saved_df.distinct().count()
        == 100_000
    )


def test_size_estimate_stays_bounded_across_iterative_self_joins(spark):
    edges_df = spark.range(7).select(
        col("id").alias("src"), ((col("id") + 1) % 7).alias("dst")
    )
    for _ in range(10):
        edges_df = checkpoint(
            edges_df.toDF("src", "via")
            .join(edges_df.toDF("via", "dst"), "via")
            .drop("via")
        )
        assert get_input_size_bytes(edges_df).bit_length() < 1000
    assert_same_rows(
        collect_tuples(edges_df), [(src, (src + 2**10) % 7) for src in range(7)]
    )
