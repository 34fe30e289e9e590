"""Compute the run report's facts and render them as Markdown."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from dockmark.functions.text import apply_regex_rules
from dockmark.functions.times import as_utc
from dockmark.operators.stations.availability import mean_slots, aggregate_slot_totals

# Static report text: overview labels and section headers.
_TOTAL_LABELS = (
    "Total Registros Leídos",
    "Registros Válidos",
    "Registros en Cuarentena",
)
_CONTEXT_LABELS = ("Fuentes de Datos", "Periodo Analizado")
_SECTION_HEADERS = {
    "1": (
        "# Reporte de Disponibilidad de Estaciones\n"
        "- **Fecha de generación:** {clock:%Y-%m-%d %H:%M:%S}\n"
        "- **ID de Ejecución (Batch ID):** {batch_id}\n"
        "---\n## 1. Resumen de la Ejecución\n| Métrica | Valor |\n|---|---|"
    ),
    "2": "---\n## 2. Contexto de los Datos",
    "3.1": (
        "---\n## 3. Análisis de Disponibilidad\n### 3.1. Disponibilidad Media de Slots por Barrio\n"
        "| Barrio | Disponibilidad Media |\n|:---|---:|"
    ),
    "3.2": "### 3.2. Conteo de Estaciones por Estado\n| Estado | Nº Estaciones |\n|:---|---:|",
}


def summarise_silver(silver: DataFrame) -> DataFrame:
    """Aggregate silver by district, by status and by source file, as input for the gold layer and the report.

    Each row populates only its own grouping column out of ``barrio``, ``estado`` and ``_source_file``.
    """
    dimensions = "barrio", "estado", "_source_file"
    # Pre-aggregate, because the grouping sets triple the number of input rows.
    totals = aggregate_slot_totals(silver, *dimensions, "extraction_date")
    return totals.groupingSets(
        [[dimension] for dimension in dimensions], *dimensions
    ).agg(
        F.sum("station_days").alias("station_days"),
        F.sum("slots_sum").alias("slots_sum"),
        F.min("extraction_date").alias("first_day"),
        F.max("extraction_date").alias("last_day"),
    )


def report_facts(summary: DataFrame, rows_read: int, rows_rejected: int) -> DataFrame:
    """Convert the output of :func:`summarise_silver` to one row per fact: section, position, label, amount, detail."""
    # The whole summary is written to one report file, so a single task can number the rows.
    coalesced = summary.coalesce(1)
    is_status = col("estado").isNotNull()
    totals = (
        lit(rows_read),
        F.sum(when(is_status, col("station_days"))),
        lit(rows_rejected),
    )
    sources = array_join(sort_array(collect_list("_source_file")), ", ")
    period = concat(lit("De "), F.min("first_day"), lit(" a "), F.max("last_day"))
    overview = [
        *(
            _fact("1", lit(i + 1), lit(_TOTAL_LABELS[i]), amount=total)
            for i, total in enumerate(totals)
        ),
        _fact("2", lit(1), lit(_CONTEXT_LABELS[0]), detail=sources),
        _fact("2", lit(2), lit(_CONTEXT_LABELS[1]), detail=period),
    ]
    section = when(is_status, "3.2").otherwise("3.1")
    label = coalesce("estado", "barrio")
    amount = when(is_status, col("station_days")).otherwise(
        mean_slots(col("slots_sum"), col("station_days"))
    )
    position = row_number().over(
        Window.partitionBy(section).orderBy(when(is_status, -amount), label)
    )
    overview_facts = coalesced.agg(array(*overview).alias("facts")).select(
        explode("facts").alias("fact")
    )
    breakdown_facts = coalesced.where(label.isNotNull()).select(
        _fact(section, position, label, amount)
    )
    return overview_facts.union(breakdown_facts).select("fact.*")


def _fact(
    section: str | Column,
    position: Column,
    label: Column,
    amount: Column | None = None,
    detail: Column | None = None,
) -> Column:
    return struct(
        lit(section).alias("section"),
        position.alias("position"),
        label.alias("label"),
        lit(amount).cast("double").alias("amount"),
        lit(detail).cast("string").alias("detail"),
    )


def render_markdown_lines(
    facts: DataFrame, run_time: datetime, batch_id: str
) -> DataFrame:
    """Render the report as Markdown in a ``line`` column. Callers must sort by ``section`` and ``position``."""
    section = col("section")
    amount = col("amount")
    escaped_label = apply_regex_rules(
        col("label"), [(r"\|", r"\\|"), (r"[\r\n]+", " ")]
    )
    line = (
        when(section == "2", format_string("- **%s:** %s", "label", "detail"))
        .when(section == "3.1", format_string("| %s | %.2f |", escaped_label, amount))
        .otherwise(format_string("| %s | %.0f |", escaped_label, amount))
    )
    headers = [
        struct(
            lit(name),
            lit(0),
            lit(template.format(clock=as_utc(run_time), batch_id=batch_id)),
        )
        for name, template in _SECTION_HEADERS.items()
    ]
    body = facts.select("section", "position", line.alias("line"))
    return body.union(facts.sparkSession.tvf.inline(array(*headers)))
