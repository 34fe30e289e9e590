"""A materialized batch of readings shared by the writers of several layers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, count_if, size, when

from dockmark.operators.stations.columns import EXTRA_FIELDS_COLUMN
from dockmark.operators.stations.extra_fields import discover_fields
from dockmark.operators.stations.quality import IS_VALID_COLUMN
from dockmark.workspace import save_with_metrics, save_table, scratch_folder


@dataclass(frozen=True)
class Batch:
    """Validated readings and the batch metadata that writers need up front."""

    checked: DataFrame
    fields: list[str]
    batch_id: str | None
    rows_read: int
    rows_rejected: int
    days: list[date]
    valid_days: list[date]
    ingest_days: list[date]


@contextmanager
def open_batch(validated: DataFrame) -> Iterator[Batch]:
    """Materialize ``validated`` on shared storage for the duration of the context.

    This ensures that lines are parsed once and that all layers get the same rows, even if a drop
    file is overwritten or an executor is lost during the run.
    """
    day = col("extraction_date")
    is_valid = col(IS_VALID_COLUMN)
    with scratch_folder(validated.sparkSession, "batch") as folder:
        materialized, metrics = save_with_metrics(
            validated,
            partial(save_table, folder=f"{folder}/readings"),
            batch_id=F.max("_batch_id"),
            rows_read=count("*"),
            rows_rejected=count_if(~is_valid),
            days=collect_set(day),
            valid_days=collect_set(when(is_valid, day)),
            ingest_days=collect_set("ingest_date"),
            has_extras=bool_or(size(EXTRA_FIELDS_COLUMN) > 0),
        )
        fields = discover_fields(materialized) if metrics.pop("has_extras") else []
        yield Batch(materialized, fields, **metrics)
