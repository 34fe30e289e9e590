"""Incrementally maintain a content folder's parsed state and rollups from file change events.

Each event has ``change_seq`` (the authoritative order), ``file_path``, ``change_type`` and the full
new ``body``. The state stores the latest sequence number of every file, including deleted ones,
so stale and duplicate events are no-ops. Only added and modified notes are parsed, only the
affected stored rows are shuffled, and only the rows that changed are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from dockmark.concurrency import run_concurrently
from dockmark.functions import slugs
from dockmark.operators.notes import rollups
from dockmark.operators.notes.records import LinkStrategy, parse_records
from dockmark.operators.notes.scan import IGNORED, is_note, scan_files
from dockmark.operators.relational import broadcast_if_small, dedup_latest, row_bytes
from dockmark.sources.keyed import KeyedTable
from dockmark.streaming.triggers import start_foreach_batch
from dockmark.workspace import checkpoint, save_with_metrics

_STATE_COLUMNS = (
    "file_path",
    "kind",
    "slug",
    "title",
    "is_draft",
    "source_chars",
    "last_seq",
    "is_deleted",
)


@dataclass(frozen=True)
class Rollup:
    """Defines a table of counts, its required input columns (``needs``), and how to compute and apply deltas.

    ``keys`` uniquely identify a row. Rows that share the first key column are refreshed together.
    """

    name: str
    keys: tuple[str, ...]
    needs: tuple[str, ...]
    differences: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]


TAGS = Rollup("tags", ("tag",), ("tags",), rollups.tag_differences, rollups.add_counts)
FOLDERS = Rollup(
    "folders", ("folder",), (), rollups.folder_differences, rollups.add_folder_counts
)
BACKLINKS = Rollup(
    "backlinks",
    ("name", "target"),
    ("aliases", "link_names"),
    rollups.backlink_differences,
    rollups.add_backlink_counts,
)


class ContentWatch:
    """Maintains the state table and selected rollups for one content folder under ``root``.

    Each rollup records the state batch it reflects. If a run fails between commits,
    the next start rebuilds any out-of-sync rollups from the state table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kept: Sequence[Rollup] = (TAGS, FOLDERS, BACKLINKS),
        ignored: Sequence[str] = IGNORED,
        link_strategy: LinkStrategy = "shortest",
    ):
        self._spark = spark
        self._ignored = ignored
        self._link_strategy = link_strategy
        self._state = KeyedTable(spark, f"{root}/files", ["file_path"])
        self._rollups = {
            rollup: KeyedTable(spark, f"{root}/{rollup.name}", rollup.keys)
            for rollup in kept
        }

    def initialise(self, files: DataFrame) -> None:
        """Write the initial state from ``files``, keeping only the columns required downstream."""
        initial_df = files.withColumns(
            {"last_seq": lit(None).cast("long"), "is_deleted": lit(False)}
        )
        state = self._parse(initial_df).select(*dict.fromkeys(self._needed_columns()))
        self._state.replace(state, batch=self._batches_applied() + 1)

    def _needed_columns(self) -> list[str]:
        return [
            *_STATE_COLUMNS,
            *(column for rollup in self._rollups for column in rollup.needs),
        ]

    def is_initialised(self) -> bool:
        """Return whether the state table exists."""
        return self._state.versions.exists()

    def start(
        self, events: DataFrame, checkpoint_location: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of events; see :func:`start_foreach_batch` for the other arguments."""
        self._rebuild_stale_rollups()
        return start_foreach_batch(
            events,
            lambda batch, _: self.apply_changes(batch),
            checkpoint_location,
            interval,
        )

    def apply_changes(self, events: DataFrame) -> None:
        """Merge one batch of events into the state and refresh the affected rollup rows."""
        self._rebuild_stale_rollups()
        versions = events.withColumns(
            {
                "last_seq": col("change_seq"),
                "is_deleted": col("change_type") == "delete",
            }
        )
        incoming_df = self._parse(_get_latest_versions(versions)).select(
            self._state.columns()
        )
        # Look up by slug so that files with colliding slugs are processed together.
        incoming_df, existing_df = _lookup_stored_rows(incoming_df, self._state, "slug")
        merged_df = self._merge(existing_df.unionByName(incoming_df))
        changes = _with_delta_sign(existing_df, -1).unionByName(
            _with_delta_sign(merged_df, 1)
        )
        batch = self._batches_applied() + 1
        run_concurrently(
            self._spark,
            partial(self._state.update, existing_df, merged_df, batch=batch),
            *(
                partial(self._refresh, rollup, changes, batch)
                for rollup in self._rollups
            ),
        )
        for table in (self._state, *self._rollups.values()):
            table.compact()

    def _merge(self, versions: DataFrame) -> DataFrame:
        return _get_latest_versions(versions)

    def _batches_applied(self) -> int:
        return self._state.versions.current().properties.get("batch", 0)

    def _parse(self, files: DataFrame) -> DataFrame:
        parsed_df = parse_records(scan_files(files, self._ignored), self._link_strategy)
        return parsed_df.withColumn("source_chars", length("source"))

    def _refresh(self, rollup: Rollup, changes: DataFrame, batch: int) -> None:
        deltas, existing_df = _lookup_stored_rows(
            rollup.differences(changes), self._rollups[rollup], rollup.keys[0]
        )
        self._rollups[rollup].update(
            existing_df, rollup.apply(existing_df, deltas), batch=batch
        )

    def _rebuild_stale_rollups(self) -> None:
        batch = self._batches_applied()
        for rollup, table in self._rollups.items():
            if table.versions.current().properties.get("batch") != batch:
                all_deltas = rollup.differences(_with_delta_sign(self._state.read(), 1))
                table.replace(
                    rollup.apply(all_deltas.limit(0), all_deltas), batch=batch
                )

    def files(self) -> DataFrame:
        """Return the non-deleted files. ``last_seq`` is null for files with no events."""
        note_cols = [
            when(is_note(), col(name)).alias(name)
            for name in ("title", "is_draft", "source_chars")
        ]
        return _exclude_deleted(self._state.read()).select(
            "file_path", "kind", "slug", "last_seq", *note_cols
        )

    def tags(self) -> DataFrame:
        """Return the number of published notes per tag."""
        return self._rollups[TAGS].read()

    def folders(self) -> DataFrame:
        """Return each folder's page count, subfolder count and title, excluding the root and tag folders."""
        return self._rollups[FOLDERS].read().where(col("folder") != slugs.TAG_FOLDER)

    def backlinks(self) -> DataFrame:
        """Return the number of pages linking to each published slug."""
        return rollups.count_backlinks(self._rollups[BACKLINKS].read())


def _lookup_stored_rows(
    df: DataFrame, table: KeyedTable, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` and the rows of ``table`` that match it on ``join_key``, both checkpointed."""
    df, metrics = save_with_metrics(df, size=F.sum(row_bytes(join_key)))
    keys_df = broadcast_if_small(df.select(join_key), metrics["size"])
    return df, checkpoint(
        table.read(lambda existing_df: existing_df.join(keys_df, join_key, "left_semi"))
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return dedup_latest(versions, ["file_path"], ["last_seq"])


def _exclude_deleted(state: DataFrame) -> DataFrame:
    return state.where(~col("is_deleted"))


def _with_delta_sign(state: DataFrame, sign: int) -> DataFrame:
    return _exclude_deleted(state).withColumn("sign", lit(sign))
