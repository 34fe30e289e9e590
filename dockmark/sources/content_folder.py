"""Read a content folder as a DataFrame with one row per file.

Spark's file sources can't be used here because they skip ``_index.md`` and empty notes. Instead, tasks
list the folder breadth-first and then read the notes, so the listing is never collected in one process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when

from dockmark.operators.notes.gitignore import RULE_FILE, is_rule_file
from dockmark.operators.notes.scan import NOTE_EXTENSION
from dockmark.shipping import register_module_by_value
from dockmark.sources import files
from dockmark.sources.task_files import open_folder
from dockmark.workspace import checkpoint_and_count

register_module_by_value(__name__)

_ENTRY_SCHEMA = "file_path string, is_file boolean, saved_at timestamp"
_ENTRIES_PER_BATCH = 10_000


def read_content_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path``, ``body``, ``born_at`` and ``saved_at`` for every file outside hidden folders.

    ``body`` is populated only for notes and ``.gitignore`` files. Object stores don't track creation time,
    so ``born_at`` is also set to the modification time.
    """
    folder = files.qualify_path(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = open_folder(folder)
        schema = pa.schema(
            {
                "file_path": pa.string(),
                "is_file": pa.bool_(),
                "saved_at": pa.timestamp("us", "UTC"),
            }
        )
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            children = (
                {
                    "file_path": child.path,
                    "is_file": child.is_file,
                    "saved_at": child.mtime,
                }
                for child in storage.children(parent)
                if not child.base_name.startswith(".") or child.base_name == RULE_FILE
            )
            for chunk in batched(children, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), schema)

    def read_notes(paths: pa.Array) -> pa.Array:
        storage = open_folder(folder)
        return pa.array(
            [path and storage.read_text(path) for path in paths.to_pylist()],
            pa.string(),
        )

    level_dfs = []
    parents_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    num_pending = 1
    while num_pending:
        listing_df = parents_df.repartition(min(num_pending, parallelism)).mapInArrow(
            list_children, _ENTRY_SCHEMA
        )
        entries_df, num_pending = checkpoint_and_count(listing_df, ~col("is_file"))
        level_dfs.append(entries_df.where("is_file"))
        parents_df = entries_df.where(~col("is_file"))
    path = col("file_path")
    body = arrow_udf(read_notes, "string")(
        when(path.endswith(NOTE_EXTENSION) | is_rule_file(path), path)
    )
    files_df = reduce(DataFrame.union, level_dfs).repartition(parallelism, path)
    return files_df.select(
        path, body.alias("body"), col("saved_at").alias("born_at"), "saved_at"
    )
