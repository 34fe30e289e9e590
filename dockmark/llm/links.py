"""Build near-duplicate clusters from candidate groups without loading a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dockmark.operators.graphs import connected_components
from dockmark.operators.relational import skew_join, get_shuffle_partitions
from dockmark.workspace import save_with_metrics, save_table

_EDGES_PER_TASK = 500_000


def group_into_tiles(
    df: DataFrame, key: str, weight: Column, capacity: int
) -> GroupedData:
    """Group ``df (key, node, is_probe, ...)`` so each probe/non-probe pair within a key shares exactly one tile.

    Both sides of a key are hashed into blocks with a total ``weight`` of about ``capacity``. A tile pairs
    one block from each side, so its size is independent of the number of rows for that key.
    """
    is_probe = col("is_probe")

    def select_by_side(probe_col: str, other_col: str) -> Column:
        return when(is_probe, col(probe_col)).otherwise(col(other_col))

    block_counts = df.groupBy(key).agg(
        ceil(F.sum(when(is_probe, weight)) / capacity).alias("probe_blocks"),
        ceil(F.sum(when(~is_probe, weight)) / capacity).alias("other_blocks"),
    )
    # Materialize the counts so Spark knows their size and can broadcast them if small, avoiding a shuffle of df.
    replicated = skew_join(df, save_table(block_counts.dropna()), [key]).select(
        *df.columns,
        pmod(xxhash64("node"), select_by_side("probe_blocks", "other_blocks")).alias(
            "own"
        ),
        explode(
            sequence(lit(0), select_by_side("other_blocks", "probe_blocks") - 1)
        ).alias("facing"),
    )
    tiled = replicated.select(
        *df.columns,
        select_by_side("own", "facing").alias("across"),
        select_by_side("facing", "own").alias("up"),
    )
    return repartition_and_group(tiled, key, "across", "up")


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so Spark doesn't coalesce small, compute-heavy groups into a few tasks."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def find_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint. Coalesces ``edges`` first so each task merges many locally."""
    saved_edges, metrics = save_with_metrics(
        edges.toDF("src", "dst"), save_table, edges=count("*")
    )
    return connected_components(
        saved_edges.coalesce(metrics["edges"] // _EDGES_PER_TASK + 1)
    )


def with_component_id(df: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's component, and ``kept``, true for rows with that id.

    Rows that share a ``node`` are exact duplicates and so share a component. A row with a null node is a singleton.
    """
    joined = skew_join(df, components, ["node"], "left")
    joined = joined.withColumn("component", coalesce("component", "node"))
    min_ids = joined.groupBy("component").agg(F.min(id_col).alias("smallest"))
    component_id = coalesce("smallest", id_col)
    return skew_join(joined, min_ids, ["component"], "left").select(
        *df.columns,
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(id_col)).alias("kept"),
    )
