"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from dockmark.sources import files
from dockmark.sources.tables import get_input_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Only a long chain of joins produces a size estimate above this limit.
_SIZE_ESTIMATE_LIMIT_BYTES = 2**256


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary
    folder that is removed when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_SETTING, None) or _get_temp_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="dockmark-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it when the block exits."""
    folder = new_work_folder(spark, prefix)
    files.make_folder(spark, folder)
    try:
        yield folder
    finally:
        files.remove_own_folder(spark, folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame.

    A checkpoint inherits Spark's size estimate, which for a join is the product of both sides.
    With iterative self-joins the estimate is squared on every iteration, until the driver can
    no longer compute or store it. Estimates above the limit are therefore reset to unknown.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    saved_df = rows.checkpoint()
    if get_input_size_bytes(saved_df) <= _SIZE_ESTIMATE_LIMIT_BYTES:
        return saved_df
    # Equivalent to ``createDataFrame(saved_df.rdd, saved_df.schema)``, without serializing rows through Python.
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            saved_df._jdf.rdd(), saved_df._jdf.schema()
        ),
        spark,
    )


def save_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so readers of wide results benefit from column pruning."""
    folder = folder or new_work_folder(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(folder))


def save_with_metrics(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and collect aggregate ``metrics`` in the same job. The metric values must be small."""
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get


def checkpoint_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count those matching ``condition``, e.g. to check a loop for convergence."""
    saved_df, metrics = save_with_metrics(
        rows, count=count_if(lit(True) if condition is None else condition)
    )
    return saved_df, metrics["count"]
