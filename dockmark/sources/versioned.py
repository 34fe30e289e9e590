"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failure mid-write
loses data and a concurrent reader sees a partial table. Here every write goes to a new
folder and is then published by writing one small commit file::

    silver/_versions/__version=00000002-9f3c61aa/extraction_date=2025-03-01/part-....parquet
    silver/_commits/00000002.json

Readers use the latest commit; ``current_paths`` exposes its folders to other tools. ``retire``
removes superseded versions from the output. Assumes a single writer per output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dockmark.functions.names import quoted
from dockmark.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "mode": "FAILFAST",
    },
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(column.dataType).alias(column.name, metadata=column.metadata)
        for column in schema
    ]
    return spark.range(1).where(lit(False)).select(*columns)


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the union of two schemas. Rejects names that differ only in case, which Spark can't read back."""
    schema = StructType(
        [
            *incoming,
            *(column for column in existing if column.name not in incoming.names),
        ]
    )
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ValueError(f"Some of these columns differ only in case: {schema.names}")
    return schema


@dataclass(frozen=True)
class Commit:
    """A snapshot of an output, called a *draft* until published. ``folders`` are relative to ``_versions``."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    properties: dict[str, Any] = field(default_factory=dict)


class VersionedOutput:
    """A root folder containing versioned data and a commit log that tracks the active folders."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        before_commit: Callable[[], None] | None = None,
    ):
        """``before_commit`` runs after data is written but before it is published; it can raise to abort the commit."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._data = f"{self.root}/_versions"
        self._commits = f"{self.root}/_commits"
        self._before_commit = before_commit
        self._last_seen = Commit()
        self._own_versions: set[str] = set()

    def current(self) -> Commit:
        """Return the latest commit, whose number is 0 if nothing has been published."""
        # The commit log grows with every micro-batch, so list it once and then only probe for the next numbers.
        latest_number = self._last_seen.number
        if not latest_number:
            commit_files = files.find(self.spark, self._commits, "[0-9]*.json")
            latest_number = max(
                (int(name.removesuffix(".json")) for name in commit_files), default=0
            )
        while files.exists(self.spark, self._commit_path(latest_number + 1)):
            latest_number += 1
        if latest_number > self._last_seen.number:
            self._last_seen = Commit(
                **json.loads(
                    files.read_text(self.spark, self._commit_path(latest_number))
                )
            )
        return self._last_seen

    def exists(self) -> bool:
        """Return whether any commit has been published."""
        return self.current().number > 0

    def publish(self, draft: Commit) -> None:
        """Commit ``draft`` as the current snapshot. Fails if another commit was published since it was started."""
        if self._before_commit:
            self._before_commit()
        files.write_new_text(
            self.spark, self._commit_path(draft.number), json.dumps(asdict(draft))
        )

    def stored_schema(self) -> StructType:
        """Return the current schema without listing data files, or an empty schema if there are no commits."""
        return StructType.fromJson(self.current().schema or {"fields": []})

    def current_paths(self) -> list[str]:
        """Return the folders that contain exactly the current snapshot's data."""
        return [f"{self._data}/{folder}" for folder in self.current().folders]

    def superseded_folders(self) -> list[str]:
        """Return the folders from earlier or failed writes that the current snapshot doesn't reference."""
        commit = self.current()
        active_versions = {folder.split("/")[0] for folder in commit.folders}
        next_prefix = _version_prefix(commit.number + 1)
        all_versions = files.find(self.spark, self._data, "__version=*")
        return [
            f"{self._data}/{name}"
            for name in all_versions
            if name not in active_versions and name < next_prefix
        ]

    def retire(self, archive_folder: str | None = None) -> None:
        """Remove superseded folders from the output. Call only when no reader still needs them.

        Versions written by this instance are deleted. This run doesn't own data from earlier runs,
        so those versions are moved to ``archive_folder``, by default the sibling folder ``ROOT.retired``.
        """
        for folder in self.superseded_folders():
            if (name := folder.rpartition("/")[2]) in self._own_versions:
                files.remove_own_folder(self.spark, folder)
            else:
                files.move_all(
                    self.spark,
                    {folder: f"{archive_folder or self.retired_folder()}/{name}"},
                )

    def retired_folder(self) -> str:
        """Return the default archive folder for superseded versions from earlier runs."""
        return f"{files.qualify_path(self.spark, self.root)}.retired"

    def _commit_path(self, number: int) -> str:
        return f"{self._commits}/{number:08d}.json"

    def _published(self) -> Commit:
        commit = self.current()
        if not commit.number:
            raise FileNotFoundError(f"Nothing was published at {self.root}")
        return commit

    def _next_version(self, previous: Commit) -> str:
        version = f"{_version_prefix(previous.number + 1)}-{uuid.uuid4().hex[:8]}"
        self._own_versions.add(version)
        return version


class VersionedFolder(VersionedOutput):
    """A versioned set of arbitrary files, such as a report or a site build."""

    def draft(self) -> Commit:
        """Create an empty draft. Write files to its :meth:`path`, then publish it."""
        previous = self.current()
        return Commit(previous.number + 1, [self._next_version(previous)])

    def path(self, draft: Commit | None = None) -> str:
        """Return the data folder of ``draft``, or of the current snapshot by default."""
        return f"{self._data}/{(draft or self._published()).folders[0]}"


class VersionedTable(VersionedOutput):
    """A Parquet or JSON Lines table, optionally partitioned by one column."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        before_commit: Callable[[], None] | None = None,
    ):
        super().__init__(spark, root, before_commit)
        self.partition_by = partition_by
        self._format = file_format

    def read(
        self, partitions: Collection[Any] | None = None, draft: Commit | None = None
    ) -> DataFrame:
        """Read the current snapshot or ``draft``, optionally pruned to the given partition values.

        The result stays pinned to that snapshot even after later writes to the table.
        """
        commit = draft or self._published()
        schema = StructType.fromJson(commit.schema)
        folders = commit.folders
        if partitions is not None:
            partition_values = _format_partition_values(partitions)
            folders = [
                folder
                for folder in folders
                if files.partition_value(folder) in partition_values
            ]
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format(self._format).options(
            **FORMAT_OPTIONS[self._format], basePath=self._data
        )
        df = reader.schema(schema).load(
            [files.escape_glob(f"{self._data}/{folder}") for folder in folders]
        )
        return df.select(*map(quoted, schema.names))

    def partitions_by_age(self, commit_number: int) -> tuple[list[str], list[str]]:
        """Split the current partition values (as strings) into those written up to and after ``commit_number``."""
        folders = self.current().folders
        boundary = _version_prefix(commit_number + 1)
        older = [
            files.partition_value(folder) for folder in folders if folder < boundary
        ]
        newer = [
            files.partition_value(folder) for folder in folders if folder >= boundary
        ]
        return older, newer

    def draft(self, rows: DataFrame, **properties: Any) -> Commit:
        """Stage a full overwrite of the table with ``rows``, recording ``properties`` in the commit."""
        previous = self.current()
        return Commit(
            previous.number + 1,
            self._write(rows, previous),
            rows.schema.jsonValue(),
            properties,
        )

    def draft_partitions(
        self,
        rows: DataFrame,
        also_clear: Collection[Any] = (),
        compression: str | None = None,
        **properties: Any,
    ) -> Commit:
        """Stage an overwrite of the partitions in ``rows`` or ``also_clear``, leaving the others unchanged.

        Existing columns missing from ``rows`` stay in the schema, and earlier properties carry over.
        """
        previous = self.current()
        schema = merge_schemas(self.stored_schema(), rows.schema)
        new_folders = self._write(rows, previous, compression)
        replaced_partitions = set(
            map(files.partition_value, new_folders)
        ) | _format_partition_values(also_clear)
        retained = [
            folder
            for folder in previous.folders
            if files.partition_value(folder) not in replaced_partitions
        ]
        return Commit(
            previous.number + 1,
            retained + new_folders,
            schema.jsonValue(),
            previous.properties | properties,
        )

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        """Stage a full overwrite with :meth:`draft` and publish it."""
        self.publish(self.draft(rows, **properties))

    def replace_partitions(
        self, rows: DataFrame, also_clear: Collection[Any] = (), **properties: Any
    ) -> None:
        """Stage a partition overwrite with :meth:`draft_partitions` and publish it."""
        self.publish(self.draft_partitions(rows, also_clear, **properties))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by the partition column to avoid small files; skewed partitions are still split."""
        return rows.hint("rebalance", self.partition_by)

    def _write(
        self, rows: DataFrame, previous: Commit, compression: str | None = None
    ) -> list[str]:
        version = self._next_version(previous)
        partition_cols = [self.partition_by] if self.partition_by else []
        writer = rows.write.format(self._format).options(**FORMAT_OPTIONS[self._format])
        if compression:
            writer = writer.option("compression", compression)
        writer.partitionBy(*partition_cols).save(f"{self._data}/{version}")
        return (
            files.find(self.spark, self._data, f"{version}/{self.partition_by}=*")
            if partition_cols
            else [version]
        )


def _version_prefix(commit_number: int) -> str:
    """Format the version as a Hive-style partition so one scan can read partitions from several versions."""
    return f"__version={commit_number:08d}"


def _format_partition_values(values: Collection[Any]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}
