"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "node version content bucket start key size count copies kept row rank id digest position lines language "
    "component_id family group vector payload path found probability _key_hash a.b"
).split()


def random_words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    rng, edited_words = Random(seed), list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return " ".join(edited_words)


def make_table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, with extra columns to expose name collisions in operators."""
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )
    extra_cols = [
        lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES if name not in types
    ]
    return df.repartition(3).select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples; ``lang`` and ``source`` are optional."""
    return make_table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )
