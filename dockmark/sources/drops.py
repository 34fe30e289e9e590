"""Read the drop folder (one JSON Lines file per snapshot) as a DataFrame of lines.

A drop is any top-level ``NAME.json`` file, including hidden ones. Subfolders are ignored except for
``NAME.json.dockmark-parts``, where this library restores a drop that is too large for one writer as
numbered part files. In both layouts, large drops are read in parallel.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    when,
)

from dockmark.functions.urls import percent_decode
from dockmark.operators.relational import with_non_inlined_column
from dockmark.operators.stations.columns import POSITION_COLUMN
from dockmark.shipping import register_module_by_value
from dockmark.sources import files
from dockmark.sources.task_files import open_folder

register_module_by_value(__name__)

PARTS_SUFFIX = ".dockmark-parts"

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_LINE_SCHEMA = "source_file string, arrived_at timestamp, line_text string, _part long, _split_start long, _row long"
_SPLIT_SCHEMA = (
    "name string, path string, part bigint, start bigint, arrived_at timestamp"
)
_BYTES_PER_SPLIT = 128 * 2**20
_LINES_PER_BATCH = 10_000


def read_drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all drops in ``folder``. An empty or missing folder yields an empty DataFrame.

    ``arrived_at`` is the file's modification time.
    """
    if not files.exists(spark, folder):
        return with_line_positions(spark.createDataFrame([], _LINE_SCHEMA))
    folder = files.qualify_path(spark, folder)
    raw_df = (
        spark.read.schema("value string")
        .options(**_TEXT_OPTIONS)
        .text(files.escape_glob(folder))
    )
    df = _drop_lines(raw_df, folder)
    hidden_drops = _list_hidden_drops(spark, folder)
    return with_line_positions(
        df.unionByName(_read_hidden_drops(spark, folder, hidden_drops))
        if hidden_drops
        else df
    )


def stream_drop_lines(
    spark: SparkSession,
    folder: str,
    spool_folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the lines of drops as they arrive in ``folder``. Apply :func:`with_line_positions` to each micro-batch.

    Each file is read once, so corrections need a new file name and in-progress uploads must not
    end in ``.json``. For long-running queries, call :func:`spool_hidden_drops` periodically.
    """
    folder = files.qualify_path(spark, folder)
    spool_hidden_drops(spark, folder, spool_folder)
    # By default the file source ignores files a week older than the newest one, but late drops must still be read.
    options = _TEXT_OPTIONS | {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    raw_df = (
        spark.readStream.schema("value string")
        .options(**options)
        .text(files.escape_glob(folder))
    )
    spooled_df = (
        spark.readStream.schema(_LINE_SCHEMA)
        .options(**options)
        .parquet(files.escape_glob(spool_folder))
    )
    return _drop_lines(raw_df, folder).unionByName(spooled_df)


def spool_hidden_drops(spark: SparkSession, folder: str, spool_folder: str) -> None:
    """Copy the lines of each hidden drop to the stream's ``spool_folder`` once, as Spark skips hidden files."""
    folder = files.qualify_path(spark, folder)
    files.make_folder(spark, spool_folder)
    spooled_hashes = set(files.find(spark, spool_folder, "*"))
    for name in _list_hidden_drops(spark, folder):
        if (
            name_hash := hashlib.sha256(name.encode()).hexdigest()
        ) not in spooled_hashes:
            staging_folder = f"{spool_folder}/_{uuid.uuid4().hex}"
            _read_hidden_drops(spark, folder, [name]).write.parquet(staging_folder)
            files.move_all(spark, {staging_folder: f"{spool_folder}/{name_hash}"})


def with_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``_position``, the sort key within a drop, to lines read from a folder or the archive."""
    if "line_id" in lines_df.columns:
        return lines_df.withColumn(POSITION_COLUMN, array("line_id"))
    # A task reads each split sequentially, so its row IDs follow the line order within the split.
    position = array(
        "_part", "_split_start", coalesce("_row", monotonically_increasing_id())
    )
    return lines_df.withColumn(POSITION_COLUMN, position).drop(
        "_part", "_split_start", "_row"
    )


def _drop_lines(raw_df: DataFrame, folder: str) -> DataFrame:
    # These expressions are evaluated for every line, so avoid regular expressions over the full path.
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    drop_path, part_path = (
        substring_index(path, "/", folder.count("/") + depth) for depth in (2, 3)
    )
    is_unsplit = (path == drop_path) & name.endswith(".json")
    is_part = (
        (path == part_path)
        & name.startswith("part-")
        & drop_path.endswith(f".json{PARTS_SUFFIX}")
    )
    entry = substring_index(drop_path, "/", -1)
    part_number = regexp_extract(name, r"\d+", 0).try_cast("long")
    # The filter uses only file metadata, so Spark prunes excluded files without opening them.
    # Spark does list some hidden names, such as ``_a=b.json``; leave those to ``_read_hidden_drops``.
    lines_df = raw_df.where((is_unsplit | is_part) & ~entry.startswith("_")).select(
        when(is_unsplit, entry)
        .otherwise(left(entry, length(entry) - len(PARTS_SUFFIX)))
        .alias("source_file"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("line_text"),
        when(is_unsplit, 0).otherwise(part_number).alias("_part"),
        col("_metadata.file_block_start").alias("_split_start"),
        lit(None).cast("long").alias("_row"),
    )
    return with_non_inlined_column(
        lines_df, "source_file", percent_decode(col("source_file"))
    )


def _list_hidden_drops(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.find(spark, folder, "[_.]*")
        if name.removesuffix(PARTS_SUFFIX).endswith(".json")
    ]


def _read_hidden_drops(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read drops that Spark's file sources skip (names starting with ``_`` or ``.``) in parallel splits."""

    def list_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = open_folder(folder)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            drop = name.removesuffix(PARTS_SUFFIX)
            for part, info in enumerate(
                storage.file_at(name) if drop == name else storage.parts_in(name)
            ):
                for start in range(0, info.size, _BYTES_PER_SPLIT):
                    split = {
                        "name": drop,
                        "path": info.path,
                        "part": part,
                        "start": start,
                        "arrived_at": info.mtime,
                    }
                    yield pa.RecordBatch.from_pylist([split])

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = open_folder(folder)
        for split in (split for batch in batches for split in batch.to_pylist()):
            lines = storage.read_lines(
                split["path"], split["start"], split["start"] + _BYTES_PER_SPLIT
            )
            for chunk in batched(enumerate(lines), _LINES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "source_file": [split["name"]] * len(chunk),
                        "arrived_at": [split["arrived_at"]] * len(chunk),
                        "line_text": [line for _, line in chunk],
                        "_part": [split["part"]] * len(chunk),
                        "_split_start": [split["start"]] * len(chunk),
                        "_row": [row_index for row_index, _ in chunk],
                    }
                )

    splits_df = spark.createDataFrame(
        [(name,) for name in names], "name string"
    ).mapInArrow(list_splits, _SPLIT_SCHEMA)
    return splits_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_splits, _LINE_SCHEMA
    )
