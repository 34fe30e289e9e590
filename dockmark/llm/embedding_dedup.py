"""Near-duplicate detection for embeddings, by cosine similarity within each label.

Each vector is indexed in one cell of an inverted multi-index and probes its nearest cells. A label's cells
are partitioned into shards. A probe is shuffled once to each shard containing any of its cells, and compared
with the vectors indexed in those cells. Tasks emit only link counts and spanning edges, never all pairs.

A cluster of near-duplicates that would skew its cell is handled separately as a dense ball. Links between
its members are derived from the member count, and only vectors near its boundary are compared with them.
"""

from __future__ import annotations

from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    forall,
    inline,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from dockmark.llm.batches import Batches, to_list_array, to_numpy
from dockmark.llm.corpus import column, hash_pair
from dockmark.llm.dense_balls import NO_BALL, DenseBalls
from dockmark.llm.links import find_components, with_component_id
from dockmark.llm.multi_index import MultiIndex
from dockmark.llm.vector_tiles import (
    compare_in_tiles,
    assign_single_cell,
    normalize_vectors,
    vector_bytes,
)
from dockmark.operators.relational import skew_join
from dockmark.shipping import broadcast_with_code, register_module_by_value
from dockmark.workspace import save_with_metrics, save_table

register_module_by_value(__name__)

_ROWS_PER_CELL = 32
_SAMPLES_PER_CODE = 16
_ROWS_PER_STEP = 1024

# As fractions of a block: the average shard size, set so few shards need two blocks, and the minimum dense ball size.
_SHARD_FILL = 0.75
_BALL_FILL = 0.125

# Maximum number of values (rows x dimensions) in the codebook training sample.
_MAX_SAMPLE_VALUES = 2**23


def find_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    target_recall: float = 0.97,
    sample_rows: int = 50_000,
    block_bytes: int = 8 * 2**20,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row, marking each component's smallest id as kept.

    Vectors with the same dimension, and the same label if ``label_col`` is given, are linked if their
    double-precision cosine similarity is at least ``threshold``. There are no false positives. Recall is about
    ``target_recall`` at the threshold and higher for more similar pairs. The codebooks are trained on at most
    ``sample_rows`` vectors, and every row is indexed. ``block_bytes`` limits the vector data a task compares at once.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null
    label. Duplicate rows are linked to each other. A row with a null id is linked like any other, but is
    kept only if every id in its component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    if not (-1 <= threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "threshold must be a cosine, and target_recall above 0 and at most 1"
        )
    df = _assign_node_ids(vectors, id_col, vector_col, label_col)
    nodes = save_table(
        df.dropna(subset="node")
        .groupBy("node", "group", "vector")
        .agg(count("*").alias("copies"))
    )
    group_stats = nodes.groupBy("group").agg(
        count("*").alias("members"), F.max(size("vector")).alias("dimensions")
    )
    largest_group = F.max(
        struct("members", "dimensions", vector_bytes(col("dimensions")))
    )
    group_stats, metrics = save_with_metrics(
        group_stats, save_table, largest=largest_group
    )
    max_group_size, dimensions, row_bytes = metrics["largest"] or (1, 1, 1)

    sample, population_size = _sample_vectors(nodes, dimensions, sample_rows, seed)
    balls = DenseBalls.find(
        sample,
        threshold,
        min_share=_BALL_FILL * block_bytes / row_bytes / population_size,
    )
    is_indexed = balls.place(sample)[0] == NO_BALL
    sample = sample[is_indexed] if is_indexed.any() else sample
    codebook_size = max(
        min(isqrt(max_group_size // _ROWS_PER_CELL), len(sample) // _SAMPLES_PER_CODE),
        1,
    )
    index = MultiIndex.fit(sample, codebook_size, threshold, target_recall, seed)

    assignments = _assign_cells_and_balls(
        skew_join(nodes, group_stats.drop("dimensions"), ["group"]), index, balls
    )
    candidates = _assign_to_shards(
        assignments, codebook_size**2, block_bytes
    ).unionByName(_assign_to_balls(assignments))
    matches = save_table(
        compare_in_tiles(candidates, threshold, block_bytes).unionByName(
            _find_links_within_balls(assignments)
        )
    )

    duplicate_links = nodes.where(col("copies") > 1).select(
        "node", (col("copies") - 1).alias("links")
    )
    link_counts = (
        matches.select("node", "links")
        .union(duplicate_links)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    with_counts = skew_join(df.select("vec_id", "node"), link_counts, ["node"], "left")
    with_counts = with_counts.select(
        "vec_id", zeroifnull("links").alias("n_links"), "node"
    )
    return with_component_id(
        with_counts, find_components(matches.select("node", "centre")), "vec_id"
    ).drop("node")


def measure_recall(
    vectors: DataFrame,
    results: DataFrame,
    *,
    threshold: float = 0.95,
    query_step: int = 50,
    block_bytes: int = 8 * 2**20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> float:
    """Return the link recall of ``results`` from :func:`find_similar_vectors`, or 1 if there are no true links.

    For the ground truth, rows whose id is divisible by ``query_step`` are compared with all rows
    by brute force, in blocks.
    """
    df = (
        _assign_node_ids(vectors, id_col, vector_col, label_col)
        .dropna(subset="node")
        .withColumn("copies", lit(1))
    )
    df = df.withColumns(
        {"shard": col("group"), "node": concat_ws("#", "node", "vec_id")}
    )
    is_query = col("vec_id") % query_step == 0
    # Queries have zero weight, so only queries accumulate link counts. Each also matches its own row.
    queries = assign_single_cell(
        df.where(is_query).withColumn("copies", lit(0)), is_probe=True
    )
    matches = compare_in_tiles(
        queries.unionByName(assign_single_cell(df, is_probe=False)),
        threshold,
        block_bytes,
    )
    true_links = (matches.agg(F.sum("links")).first()[0] or 0) - queries.count()
    return (
        results.where(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _assign_node_ids(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Return ``(vec_id, vector, group, node)``. Equal vectors in a group share a node id; invalid ones get null."""
    vector = column(vector_col)
    label = column(label_col).cast("string") if label_col else lit("")
    group = concat(size(vector).cast("string"), lit(":"), label)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = group.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    node = when(is_valid, concat_ws(":", *map(F.hex, hash_pair(group, vector))))
    return vectors.select(
        column(id_col).cast("long").alias("vec_id"),
        vector.alias("vector"),
        group.alias("group"),
        node.alias("node"),
    )


def _sample_vectors(
    nodes: DataFrame, dimensions: int, max_rows: int, seed: int
) -> tuple[np.ndarray, int]:
    """Return a normalized sample of the vectors with the given dimension, and the population size.

    The sample is deterministic for a given seed, regardless of partitioning.
    """
    eligible = nodes.where(size("vector") == dimensions).withColumn(
        "draw", xxhash64("node", lit(seed))
    )
    max_rows = max(min(max_rows, _MAX_SAMPLE_VALUES // dimensions), 1)
    population_size = max(eligible.count(), 1)
    sampled = (
        eligible.where(pmod("draw", lit(population_size)) < max_rows)
        .orderBy("draw")
        .limit(max_rows)
    )
    vectors = sampled.select("vector").toArrow()["vector"]
    return (
        normalize_vectors(vectors) if len(vectors) else np.eye(1, dimensions)
    ), population_size


def _assign_cells_and_balls(
    nodes: DataFrame, index: MultiIndex, balls: DenseBalls
) -> DataFrame:
    """Add columns for the ``cells`` to probe, the ``ball`` containing the vector, and the other ``balls`` to probe."""
    new_cols = {"cells": "array<int>", "ball": "int", "balls": "array<int>"}
    schema = nodes.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in new_cols.items()}
    ).schema
    models = broadcast_with_code(nodes.sparkSession, (index, balls))
    return save_table(nodes.mapInArrow(partial(_assign_batches, models=models), schema))


def _assign_batches(
    batches: Batches, models: Broadcast[tuple[MultiIndex, DenseBalls]]
) -> Batches:
    """Assign cells and balls to each vector.

    Vectors whose dimension differs from the index's share one cell, so they are compared exhaustively.
    """
    index, balls = models.value
    for chunk in (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_ROWS_PER_STEP)
    ):
        cells = np.zeros((len(chunk), index.visits), np.int32)
        ball_ids = np.full(len(chunk), NO_BALL, np.int32)
        is_near = np.zeros((len(chunk), len(balls.centres)), bool)
        if (
            dims_match := to_numpy(chunk["vector"].value_lengths()) == index.dimensions
        ).any():
            unit_vectors = normalize_vectors(chunk["vector"].filter(dims_match))
            cells[dims_match], (ball_ids[dims_match], is_near[dims_match]) = (
                index.cells_to_visit(unit_vectors),
                balls.place(unit_vectors),
            )
        new_cols = {
            "cells": to_list_array(cells.ravel(), np.full(len(chunk), index.visits)),
            "ball": ball_ids,
            "balls": to_list_array(
                np.nonzero(is_near)[1].astype(np.int32), is_near.sum(axis=1)
            ),
        }
        yield pa.record_batch(dict(zip(chunk.column_names, chunk.columns)) | new_cols)


def _assign_to_shards(
    assignments: DataFrame, num_cells: int, block_bytes: int
) -> DataFrame:
    """For each vector outside the balls, emit an indexed row for its own shard and a probe row per probed shard."""
    num_shards = ceil(
        col("members") * vector_bytes(size("vector")) / (_SHARD_FILL * block_bytes)
    )

    def build_shard_entry(cell: Column, is_probe: bool) -> Column:
        shard_index = floor(cell * num_shards / num_cells)
        return struct(
            concat_ws("/", shard_index, "group").alias("shard"),
            lit(is_probe).alias("is_probe"),
        )

    probe_entries = array_distinct(
        transform("cells", lambda cell: build_shard_entry(cell, True))
    )
    entries = array_append(probe_entries, build_shard_entry(col("cells")[0], False))
    return assignments.where(col("ball") == NO_BALL).select(
        "node", "vector", "copies", "cells", inline(entries)
    )


def _assign_to_balls(assignments: DataFrame) -> DataFrame:
    """Emit each ball's members as indexed rows and its neighbouring vectors as probe rows."""
    shard = concat_ws("/", lit("ball"), "ball", "group")
    members = assignments.where(col("ball") != NO_BALL)
    neighbours = assignments.withColumn("ball", explode("balls"))
    indexed = assign_single_cell(members.withColumn("shard", shard), is_probe=False)
    return indexed.unionByName(
        assign_single_cell(neighbours.withColumn("shard", shard), is_probe=True)
    )


def _find_links_within_balls(assignments: DataFrame) -> DataFrame:
    members = assignments.where(col("ball") != NO_BALL)
    ball_keys = ["group", "ball"]
    totals = members.groupBy(*ball_keys).agg(
        F.sum("copies").alias("total"), F.min("node").alias("centre")
    )
    link_count = (col("total") - col("copies")).alias("links")
    return skew_join(members, totals, ball_keys).select("node", "centre", link_count)
