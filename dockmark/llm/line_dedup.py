"""Line-level deduplication of boilerplate shared by many documents, such as menus, banners and licence notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from dockmark.llm.corpus import ASCII_SPACE, ascii_lower, hash_pair, select_id_and_text
from dockmark.operators.relational import with_non_inlined_column, skew_join
from dockmark.workspace import save_table

_DOCUMENT_KEY = ["doc_id", "version"]
_LINE_KEY = ["hash_a", "hash_b"]


def remove_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    min_length: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove common lines and return ``(doc_id, n_lines, n_dropped, text)`` for every input row.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` code points that occurs in at least ``min_documents`` documents is
    kept only in the document with the largest id, which retains all of its occurrences.

    A null or empty text counts as one empty line. Rows that share an id count as one document, but each gets
    its own output row. Rows with a null id are not counted and are returned unchanged. There is no limit on lines
    per text, other columns are ignored regardless of name, and empty input returns no rows.

    Lines are shuffled as 128-bit hashes with map-side aggregation; the texts are shuffled once, by id.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "version", F.hash("text")
    )
    line_hashes = save_table(_hash_lines(texts, min_length))
    common_lines = (
        line_hashes.groupBy(*_LINE_KEY)
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .where(col("documents") >= min_documents)
    )
    dropped_positions = (
        skew_join(line_hashes, common_lines, _LINE_KEY)
        .where(col("doc_id") != col("keeper"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    return _reassemble(texts.join(dropped_positions, _DOCUMENT_KEY, "left"))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.where(col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(ASCII_SPACE))).where(
        length("line") >= min_length
    )
    normalized = trimmed.withColumn("line", ascii_lower(col("line")))
    return normalized.withColumns(dict(zip(_LINE_KEY, hash_pair("line")))).drop("line")


def _reassemble(texts: DataFrame) -> DataFrame:
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    retained_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    return with_non_inlined_column(texts, "lines", split("text", "\n")).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
        when(col("dropped").isNull(), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
    )
