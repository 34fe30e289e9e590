"""Mix data sources according to target weights, with a cap on how often any text is repeated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dockmark.llm.corpus import WORD, column, select_id_and_text
from dockmark.operators.relational import skew_join, number_within_groups
from dockmark.workspace import save_with_metrics, save_table

# Each source is hashed into buckets ("lots") of about this many documents, so no task holds a whole source.
_DOCUMENTS_PER_LOT = 10_000


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's sample count as ``(doc_id, size, source_size, target, taken, source, copies)``.

    Sizes are in words. A budget of ``budget_ratio`` times the corpus size is allocated to sources by weight.
    Each ``target`` is capped at ``max_epochs`` times the source size; the excess is redistributed by weight, or
    left unspent once all sources are capped. Every document gets one copy per full epoch of its source, and a
    seeded sample gets one more, which brings the source within half a document of its target.

    ``weights`` is either a ``(source, weight)`` DataFrame, where missing sources have weight 0, or a sequence
    that is assigned round-robin to the sources in code point order.

    A null source is treated as a regular source and sorts last. A null text has size 0, and a source with no words
    is never sampled. Rows with a null or duplicate id are sampled normally, and long texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    if budget_ratio < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_ratio must not be negative, and max_epochs must be positive"
        )
    texts = select_id_and_text(docs, id_col, text_col, _source_key(column(source_col)))
    sizes = save_table(
        texts.select(
            "doc_id", "key", regexp_count("text", lit(WORD)).cast("long").alias("size")
        )
    )
    sources = save_table(
        sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
    )
    targets = _allocate_capped_targets(
        _with_weights(sources, weights), budget_ratio, max_epochs
    )
    return _with_copies(skew_join(sizes, targets, ["key"]), seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        when(~col("key.is_null"), col("key.name")).alias("source"),
        "copies",
    )


def _source_key(source: Column) -> Column:
    """Build a null-safe join key that sorts nulls last."""
    name = coalesce(source.cast("string"), lit(""))
    return struct(source.isNull().alias("is_null"), name.alias("name")).alias("key")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key(col("source"))).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = sources.join(source_weights, "key", "left")
    else:
        numbered = number_within_groups(
            sources.withColumn("corpus", lit(0)), "corpus", [col("key")]
        )
        weight_index = (col("position") - 1) % len(weights)
        weighted = numbered.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        )
    return weighted.select(
        *sources.columns, greatest("weight", lit(0.0)).alias("weight")
    )


def _allocate_capped_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: each pass raises the words per unit weight to absorb capped sources' excess."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    sources, totals = save_with_metrics(
        sources, save_table, words=F.sum("source_size"), weight=F.sum(weight)
    )
    budget = budget_ratio * (totals["words"] or 0)
    scale = 0.0
    capped_words = 0.0
    uncapped_weight = totals["weight"]
    while (
        uncapped_weight
        and (next_scale := (budget - capped_words) / uncapped_weight) > scale
    ):
        scale = next_scale
        is_capped = weight * scale > cap
        capped_words_expr = F.sum(when(is_capped, cap).otherwise(0))
        capped_words, uncapped_weight = sources.agg(
            capped_words_expr, F.sum(when(~is_capped, weight))
        ).first()
    return sources.withColumn("target", least(weight * scale, cap)).drop("weight")


def _with_copies(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: one per full epoch, plus one for the first documents in a seeded ordering of the source."""
    sample_hash = xxhash64(lit(seed), "doc_id", "size")
    rows = rows.withColumn(
        "lot", pmod(sample_hash, ceil(col("documents") / _DOCUMENTS_PER_LOT))
    )
    bucket_sizes = rows.groupBy("key", "lot").agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(Window.partitionBy("key").orderBy("lot")) - col(
        "words"
    )
    with_offsets = rows.join(
        bucket_sizes.select("key", "lot", bucket_offset.alias("before_lot")),
        ["key", "lot"],
    )

    window = (
        Window.partitionBy("key", "lot")
        .orderBy(sample_hash, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = col("before_lot") + F.sum("size").over(window) - col("size") / 2
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    return with_offsets.withColumn(
        "copies", full_epochs + (midpoint < remainder).cast("long")
    )
