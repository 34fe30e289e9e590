"""Keep a full site build up to date from file change events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from dockmark.plans.site_build import (
    SITE_RECORD_COLUMNS,
    SiteSettings,
    parse_site_files,
    publish_site,
)
from dockmark.sources.versioned import VersionedFolder
from dockmark.streaming.watch import ContentWatch


class SiteWatch(ContentWatch):
    """A content watcher that publishes the site from the stored note records after every batch.

    Only changed notes are parsed. Outputs are fully rebuilt, because one file can renumber any listing
    and retarget any link. ``state_folder`` also contains drafts, so it must be outside ``output_folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        output_folder: str,
        clock: Callable[[], datetime],
        commits: DataFrame | None = None,
        settings: SiteSettings = SiteSettings(),
    ):
        if settings.use_gitignore:
            raise ValueError(
                "The watch doesn't follow .gitignore files; name what to leave out in 'ignored'"
            )
        super().__init__(spark, state_folder, kept=())
        self._output = VersionedFolder(spark, output_folder)
        self._clock = clock
        self._commits = commits
        self._settings = settings

    def initialise(self, files: DataFrame) -> None:
        """Write the initial state from ``files`` and publish the first build."""
        super().initialise(files)
        self._publish()

    def is_initialised(self) -> bool:
        """Return whether both the state table and a published build exist."""
        return super().is_initialised() and self._output.exists()

    def apply_changes(self, events: DataFrame) -> None:
        """Merge one batch of events, using ``changed_at`` as the file modification time, and publish the site."""
        timestamp_cols = {
            "saved_at": col("changed_at"),
            "born_at": lit(None).cast("timestamp"),
        }
        super().apply_changes(events.withColumns(timestamp_cols))
        self._publish()

    def _needed_columns(self) -> list[str]:
        return [*super()._needed_columns(), *SITE_RECORD_COLUMNS]

    def _parse(self, files: DataFrame) -> DataFrame:
        return parse_site_files(files, self._settings).withColumn(
            "source_chars", length("source")
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        """Merge file versions, preserving the stored creation time because events don't include it."""
        return super()._merge(
            versions.withColumn(
                "born_at", F.max("born_at").over(Window.partitionBy("file_path"))
            )
        )

    def _publish(self) -> None:
        active_df = self._state.read().where(~col("is_deleted"))
        publish_site(
            active_df, self._output, self._clock(), self._commits, self._settings
        )
