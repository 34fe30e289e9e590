"""A merge-on-read table whose updates write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct

from dockmark.operators.relational import dedup_latest
from dockmark.sources.versioned import VersionedTable

_LAYER, _IS_REMOVED = "layer", "_is_removed"

# Compact a layer once it has at least this many newer layers and their combined row count reaches its own.
_LAYERS_PER_COMPACTION = 4


class KeyedTable:
    """A table with unique, non-null ``keys``, stored as delta layers. Reads return the latest version of each key.

    Layers of similar size are compacted periodically, so both the number of times a row is
    rewritten and the number of layers a reader opens grow logarithmically.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.versions = VersionedTable(spark, root, partition_by=_LAYER)
        self.keys = list(keys)

    def columns(self) -> list[str]:
        """Return the stored column names, excluding internal columns."""
        return [
            name
            for name in self.versions.stored_schema().names
            if name not in (_LAYER, _IS_REMOVED)
        ]

    def layer_rows(self) -> list[int]:
        """Return the row count of each layer, oldest first."""
        return self.versions.current().properties.get("layer_rows", [])

    def read(
        self, scan_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows. The optional ``scan_filter`` must keep or drop all versions of a key together."""
        stored_df = self.versions.read()
        is_base = col(_LAYER) == 0
        if len(self.layer_rows()) == 1:
            df = scan_filter(stored_df) if scan_filter else stored_df
        elif scan_filter:
            df = self._newest(scan_filter(stored_df))
        else:
            changes_df = stored_df.where(~is_base)
            df = self._newest(changes_df).unionByName(
                stored_df.where(is_base).join(changes_df, self.keys, "left_anti")
            )
        return df.where(~col(_IS_REMOVED)).select(self.columns())

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``df``."""
        self._write_layer(0, df.withColumn(_IS_REMOVED, lit(False)), properties)

    def update(
        self, before_df: DataFrame, after_df: DataFrame, **properties: Any
    ) -> None:
        """Replace the stored rows in ``before_df`` with ``after_df``. Unchanged rows are not rewritten."""
        old_df, new_df = (
            df.select(*self.keys, struct(self.columns()).alias(name))
            for name, df in (("old", before_df), ("new", after_df))
        )
        diff_df = old_df.join(new_df, self.keys, "full").where(
            ~col("old").eqNullSafe(col("new"))
        )
        changes_df = diff_df.select(
            coalesce("new", "old").alias("row"), col("new").isNull().alias(_IS_REMOVED)
        )
        self._write_layer(
            len(self.layer_rows()), changes_df.select("row.*", _IS_REMOVED), properties
        )

    def compact(self) -> None:
        """Compact eligible layers. DataFrames previously read from this table must be materialized first."""
        sizes = self.layer_rows()
        eligible_layers = (
            i
            for i, size in enumerate(sizes[:-_LAYERS_PER_COMPACTION])
            if size <= sum(sizes[i + 1 :])
        )
        if (start_layer := next(eligible_layers, None)) is not None:
            merged_df = self._newest(self.versions.read(range(start_layer, len(sizes))))
            self._write_layer(
                start_layer,
                merged_df if start_layer else merged_df.where(~col(_IS_REMOVED)),
                {},
            )
            self.versions.retire()

    def _newest(self, layers_df: DataFrame) -> DataFrame:
        return dedup_latest(layers_df, self.keys, [_LAYER])

    def _write_layer(
        self, layer: int, df: DataFrame, properties: dict[str, Any]
    ) -> None:
        """Write ``df`` as ``layer``, replacing that layer and all later ones."""
        sizes = self.layer_rows()
        observation = Observation()
        observed_df = df.withColumn(_LAYER, lit(layer)).observe(
            observation, count("*").alias("rows")
        )
        draft = self.versions.draft_partitions(
            observed_df, range(layer, len(sizes)), **properties
        )
        new_sizes = (
            [observation.get["rows"]] if observation.get["rows"] or not layer else []
        )
        self.versions.publish(
            replace(
                draft,
                properties=draft.properties | {"layer_rows": sizes[:layer] + new_sizes},
            )
        )
