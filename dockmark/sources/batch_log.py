"""An append-only JSON Lines table for streaming output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dockmark.sources import files
from dockmark.sources.versioned import (
    FORMAT_OPTIONS,
    Commit,
    VersionedOutput,
    merge_schemas,
)


class BatchLog(VersionedOutput):
    """A log with one folder per batch, published by atomic rename. Appends never read earlier batches.

    Commits record only the schema, so a new commit is created only when the schema changes.
    """

    def append(self, batch_id: str, df: DataFrame) -> None:
        """Append a batch idempotently, skipping it if ``batch_id`` has already been written."""
        batch_folder = f"{self.root}/{batch_id}"
        staging_folder = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        if files.exists(self.spark, batch_folder):
            return
        schema = merge_schemas(self.stored_schema(), df.schema)
        df.write.options(**FORMAT_OPTIONS["json"]).json(staging_folder)
        if len(schema) > len(self.stored_schema()):
            self.publish(Commit(self.current().number + 1, schema=schema.jsonValue()))
        files.move_all(self.spark, {staging_folder: batch_folder})

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        reader = self.spark.read.options(
            **FORMAT_OPTIONS["json"], recursiveFileLookup=True
        )
        return reader.schema(self.stored_schema()).json(files.escape_glob(self.root))
