"""Graph algorithms over an edge list ``(src, dst)`` with string node IDs.

The algorithms run as iterative joins and aggregations. Each iteration is checkpointed to shared
storage, which truncates the query plan and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from dockmark.operators.relational import broadcast_if_small, skew_join, row_bytes
from dockmark.shipping import register_module_by_value
from dockmark.workspace import checkpoint, checkpoint_and_count, save_with_metrics

register_module_by_value(__name__)

# Arrow batches that a task merges at once: about a million edges at Spark's default batch size.
_BATCHES_PER_BLOCK = 100

# Join size limits that determine whether an iteration can use path doubling.
_JOIN_ROWS_PER_PATH = 4
_TRIVIAL_JOIN_ROWS = 5_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``(node, other)``."""
    both_directions = array(array("src", "dst"), array("dst", "src"))
    return edges.select(explode(both_directions).alias("pair")).select(
        *_unpack_pair("node", "other")
    )


def _unpack_pair(first_alias: str, second_alias: str) -> list:
    return [col("pair")[0].alias(first_alias), col("pair")[1].alias(second_alias)]


def breadth_first_search(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(start, node, hops)`` for every node within ``radius`` undirected hops of each distinct ``start``."""
    undirected_edges = symmetrize_edges(edges)
    can_expand = col("hops") < col("radius")
    start_nodes = seeds.select(
        "start", "radius", col("start").alias("node"), lit(0).alias("hops")
    )
    expandable_bytes = F.sum(when(can_expand, row_bytes("start", "node")))
    frontier, metrics = save_with_metrics(start_nodes, size=expandable_bytes)
    levels = [frontier]
    while metrics["size"]:
        neighbours = skew_join(
            undirected_edges,
            broadcast_if_small(frontier.where(can_expand), metrics["size"]),
            ["node"],
        )
        neighbours = neighbours.select(
            "start",
            "radius",
            col("other").alias("node"),
            (col("hops") + 1).alias("hops"),
        )
        # In an undirected graph, already visited neighbours can only be in the last two levels.
        visits_by_node = reduce(DataFrame.union, levels[-2:], neighbours).groupBy(
            "start", "radius", "node"
        )
        next_frontier = visits_by_node.agg(F.min("hops").alias("hops")).where(
            col("hops") == len(levels)
        )
        frontier, metrics = save_with_metrics(next_frontier, size=expandable_bytes)
        levels.append(frontier)
    return reduce(DataFrame.union, levels).drop("radius")


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return shortest distances ``(src, dst, hops)`` for pairs connected by a directed path of at least one edge."""
    return deque(_expand_shortest_paths(edges), maxlen=1)[0]


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` edges within strongly connected components, including self-loops.

    Paths are expanded until mutually reachable nodes are found. Those nodes are contracted and the search
    restarts on the smaller graph, so a dense component collapses long before all its pairs are enumerated.
    """
    group_cols = ("from_group", "to_group")
    is_same_group = col("from_group") == col("to_group")
    labelled_edges = (
        edges.select("src", "dst")
        .distinct()
        .withColumns(dict(zip(group_cols, (col("src"), col("dst")))))
    )
    while True:
        labelled_edges = checkpoint(labelled_edges)
        for paths in _expand_shortest_paths(
            labelled_edges.where(~is_same_group).select(*group_cols).toDF("src", "dst")
        ):
            pair_counts = paths.groupBy(
                least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
            ).count()
            mutual_pairs, mutual_count = checkpoint_and_count(
                pair_counts.where(col("count") == 2)
            )
            if mutual_count:
                break
        else:
            return labelled_edges.where(is_same_group).select("src", "dst")
        components = checkpoint(connected_components(mutual_pairs))
        labelled_edges = _relabel(
            _relabel(labelled_edges, group_cols[0], components),
            group_cols[1],
            components,
        )


def _expand_shortest_paths(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the shortest paths ``(src, dst, hops)`` known at each iteration; the last result is complete.

    Every longer shortest path has a prefix of exactly the current maximum length. Extending those
    prefixes with all known paths doubles that length, so a chain of 1,000 edges takes ten iterations.
    Where paths branch and reconverge, doubling would produce many duplicate pairs, so those
    iterations extend the prefixes by a single edge instead.
    """
    hops = col("hops")
    paths = edges.select("src", "dst").distinct().withColumn("hops", lit(1))
    max_hops = 1
    while True:
        paths, metrics = save_with_metrics(
            paths, known=F.count("*"), at_limit=count_if(hops == max_hops)
        )
        yield paths
        if not metrics["at_limit"]:
            return
        prefixes = paths.where(hops == max_hops).select("src", col("dst").alias("via"))
        suffixes = paths.withColumnRenamed("src", "via")
        max_join_rows = _JOIN_ROWS_PER_PATH * metrics["known"] + _TRIVIAL_JOIN_ROWS
        can_double = (
            metrics["at_limit"] * metrics["known"] <= max_join_rows
            or _estimate_join_rows(prefixes, suffixes) <= max_join_rows
        )
        stride = max_hops if can_double else 1
        extended_paths = skew_join(prefixes, suffixes.where(hops <= stride), ["via"])
        candidates = paths.union(extended_paths.select("src", "dst", hops + max_hops))
        paths = candidates.groupBy("src", "dst").agg(F.min(hops).alias("hops"))
        max_hops = max_hops + stride


def _estimate_join_rows(prefixes: DataFrame, suffixes: DataFrame) -> float:
    """Estimate the row count of the join on ``via`` without running the join."""
    join_keys = prefixes.select("via", lit(True).alias("is_first")).union(
        suffixes.select("via", lit(False))
    )
    rows_per_key = count_if("is_first").cast("double") * count_if(~col("is_first"))
    return (
        join_keys.groupBy("via")
        .agg(rows_per_key.alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge, using a member node as the component ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the smallest hash, rehashed at each level, which shrinks any graph by a constant factor per level.
    Before each level, tasks also replace their local edges with star graphs of the same connectivity, which
    collapses most of the graph at once. To limit skew, high-degree nodes are only processed by partial
    aggregations or splittable joins.
    """
    mappings = []
    for level in count():
        ranks = (
            xxhash64(endpoint, lit(level)).alias(f"{endpoint}_rank")
            for endpoint in ("src", "dst")
        )
        star_edges = checkpoint(
            edges.select("src", "dst", *ranks).mapInArrow(
                _contract_local_components, "node string, centre string"
            )
        )
        min_hash_centre = F.min(struct(xxhash64("centre", lit(level)), "centre"))[
            "centre"
        ]
        assignments = star_edges.groupBy("node").agg(
            min_hash_centre.alias("component"),
            (F.min("centre") != F.max("centre")).alias("joins_stars"),
        )
        mapping, shared_node_count = checkpoint_and_count(
            assignments, col("joins_stars")
        )
        mappings.append(mapping.drop("joins_stars"))
        if not shared_node_count:
            return reduce(
                lambda coarse, fine: _relabel(fine, "component", coarse),
                reversed(mappings),
            )
        contracted = _relabel(
            _relabel(star_edges.toDF("src", "dst"), "src", mappings[-1]),
            "dst",
            mappings[-1],
        )
        # Rebalancing by endpoint co-locates adjacent edges while splitting the skewed partitions of high-degree nodes.
        edges = (
            contracted.where(col("src") != col("dst"))
            .distinct()
            .hint("rebalance", "dst")
        )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labelled = skew_join(df, mapping.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each block of edges, map every node to the lowest-ranked node in its connected component."""
    for block in batched(batches, _BATCHES_PER_BLOCK):
        table = pa.Table.from_batches(block)
        endpoints = (
            pa.chunked_array(table["src"].chunks + table["dst"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [table["src_rank"].to_numpy(), table["dst_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "centre": nodes.take(label_local_components(src, dst, len(nodes))),
            }
        )


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the smallest node index in its task-local connected component."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root
