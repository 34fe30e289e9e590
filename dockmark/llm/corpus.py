"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from dockmark.functions.names import quoted

ASCII_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast column ``name`` to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``(doc_id, text)`` and ``extra_cols``, dropping other input columns to avoid name collisions."""
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *extra_cols,
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    # ``lower`` is many times faster than ``translate`` and is equivalent for ASCII input.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def hash_pair(*cols: Column | str) -> tuple[Column, Column]:
    """Return two differently seeded 64-bit hashes, since a single hash would collide across billions of values."""
    return xxhash64(*cols), xxhash64(lit("second"), *cols)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Join to ``decisions (doc_id, copies)`` and return each document ``copies`` times, with all its columns.

    Documents are deduplicated by id, treating null as a single id. If several rows share an id, one
    is chosen deterministically and gets the maximum ``copies`` for that id.
    """
    copy_counts = (
        decisions.where(col("copies") > 0)
        .groupBy("doc_id")
        .agg(F.max("copies").cast("int").alias("copies"))
    )
    packed = docs.select(
        column(id_col).cast("long").alias("id"), struct("*").alias("row")
    )
    # Materialise the null-safe keys as columns so the window and the join share one shuffle of the documents.
    packed = packed.select("row", *_null_safe_join_keys("id"))
    dedup_window = Window.partitionBy("key", "is_null").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = packed.withColumn("rank", row_number().over(dedup_window)).where(
        col("rank") == 1
    )
    joined = deduplicated.join(
        copy_counts.select("copies", *_null_safe_join_keys("doc_id")),
        ["key", "is_null"],
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _null_safe_join_keys(name: str) -> list[Column]:
    return [zeroifnull(name).alias("key"), col(name).isNull().alias("is_null")]
