"""Replay archived tables as the drop folders and streams they were recorded from."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, replace
from pyspark.sql.streaming import StreamingQuery

from dockmark.operators.relational import get_shuffle_partitions
from dockmark.sources import files
from dockmark.sources.drops import PARTS_SUFFIX
from dockmark.sources.tables import get_input_size_bytes, repartition_if_small
from dockmark.workspace import new_work_folder

# Compressed archive bytes per output part; this expands to a few hundred megabytes of text.
_BYTES_PER_PART = 32 * 2**20


def restore_drop_folder(lines: DataFrame) -> str:
    """Write archived lines to a new drop folder in ``line_id`` order and return its path.

    Lines are range-partitioned, so a large drop is written by multiple tasks to a ``PARTS_SUFFIX``
    folder of numbered part files. A drop written by a single task becomes a plain file.
    """
    spark = lines.sparkSession
    work_folder = new_work_folder(spark, "drops")
    parts_folder = f"{work_folder}/parts"
    drop_folder = f"{work_folder}/drops"
    partitions_by_size = min(
        get_input_size_bytes(lines) // _BYTES_PER_PART, get_shuffle_partitions(lines)
    )
    num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    # Replace embedded LF with CR so it cannot split the line; JSON treats the two the same.
    text = replace(coalesce("line_text", lit("")), lit("\n"), lit("\r"))
    (
        lines.select("source_file", "line_id", text.alias("text"))
        .repartitionByRange(num_partitions, "source_file", "line_id")
        .sortWithinPartitions("source_file", "line_id")
        .drop("line_id")
        .write.partitionBy("source_file")
        .text(parts_folder, lineSep="\n")
    )
    paths_by_partition = defaultdict(list)
    for path in files.find(spark, parts_folder, "source_file=*/part-*"):
        paths_by_partition[path.partition("/")[0]].append(path)
    source_files = set(map(files.partition_value, paths_by_partition))
    targets = {}
    for partition, paths in paths_by_partition.items():
        if _can_restore(name := files.partition_value(partition), source_files):
            source, target = (
                (paths[0], name)
                if len(paths) == 1
                else (partition, name + PARTS_SUFFIX)
            )
            targets[f"{parts_folder}/{source}"] = f"{drop_folder}/{target}"
    files.make_folder(spark, drop_folder)
    files.move_all(spark, targets)
    return drop_folder


def _can_restore(path: str, all_paths: set[str]) -> bool:
    """Check that ``path`` is not outside the folder, under a file or in a parts folder. Drops always pass."""
    segments = path.split("/")
    parent_paths = ("/".join(segments[:depth]) for depth in range(1, len(segments)))
    has_conflict = segments[0].endswith(PARTS_SUFFIX) or not all_paths.isdisjoint(
        parent_paths
    )
    return not has_conflict and not {"", ".", ".."} & set(segments)


def replay_as_stream(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Replay ``df`` to a streaming job in two batches, split at the median of ``order_col``.

    ``start_query(stream_df, checkpoint_folder)`` must start a query that stops after processing all
    available data. It is called once per batch, so the job has to resume from its checkpoint.
    """
    spark = df.sparkSession
    work_folder = new_work_folder(spark, "replay")
    input_folder = f"{work_folder}/inbox"
    (median,) = df.agg(percentile_approx(order_col, 0.5, 100)).first()
    is_first_batch = col(order_col) <= lit(median)
    for batch_filter in (is_first_batch, ~is_first_batch):
        repartition_if_small(df).where(batch_filter).write.mode("append").parquet(
            input_folder
        )
        stream_df = spark.readStream.schema(df.schema).parquet(
            files.escape_glob(input_folder)
        )
        start_query(stream_df, f"{work_folder}/progress").awaitTermination()
