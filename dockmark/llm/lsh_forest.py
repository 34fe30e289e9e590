"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different slice of their MinHash signatures, so documents with
a long common prefix are adjacent. Documents that match up to the minimum depth form a region
(an LSH bucket). A small region is a single leaf; a large one is split on longer prefixes until its leaves are small.
Not all pairs in a large region are compared, so :func:`find_unresolved_nodes` returns nodes that need an exact search.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    pmod,
    xxhash64,
)

from dockmark.llm.batches import Batches, to_list_array, to_numpy, mix64, rebatch_by_key
from dockmark.operators.relational import skew_join, join_without_broadcast
from dockmark.shipping import register_module_by_value
from dockmark.workspace import save_table

register_module_by_value(__name__)

PLACEMENT_SCHEMA = (
    "regions array<long>, paths array<long>, sketch_a long, sketch_b long"
)

# A document's path stores one byte per tree level below its region.
_PATH_LEVELS = 8

# One bit from each of this many signature values estimates similarity well enough to filter out chance collisions.
_SKETCH_BITS = 128


@dataclass(frozen=True)
class LSHForest:
    """LSH forest sized so that a pair at ``threshold`` shares no region with probability at most ``miss_rate``."""

    threshold: float
    miss_rate: float = 1e-5
    min_depth: int = 4
    leaf_size: int = 8
    rows_per_region: int = 100_000

    @property
    def trees(self) -> int:
        return ceil(
            log(self.miss_rate)
            / log(max(1 - self.threshold**self.min_depth, self.miss_rate))
        )

    @property
    def hash_functions(self) -> int:
        return max(self.trees * (self.min_depth + _PATH_LEVELS), _SKETCH_BITS)

    @property
    def max_sketch_distance(self) -> int:
        """The Hamming distance between sketches that a pair at the threshold exceeds with negligible probability."""
        mismatch_prob = (1 - self.threshold) / 2
        distance_probs = (
            comb(_SKETCH_BITS, bits)
            * mismatch_prob**bits
            * (1 - mismatch_prob) ** (_SKETCH_BITS - bits)
            for bits in range(_SKETCH_BITS)
        )
        return sum(
            cumulative_prob < 1 - self.miss_rate / 10
            for cumulative_prob in accumulate(distance_probs)
        )

    def places(self, signatures: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return the ``PLACEMENT_SCHEMA`` columns: each signature's region and path in every tree, and its sketch."""
        depth = self.min_depth + _PATH_LEVELS
        levels = signatures[:, : self.trees * depth].reshape(-1, self.trees, depth)
        regions = np.zeros(levels.shape[:2], np.uint64)
        for level in range(self.min_depth):
            regions = mix64(regions + levels[:, :, level])
        paths = levels[:, :, self.min_depth :].astype(np.uint8).view(">i8")
        sketches = np.packbits(
            signatures[:, -_SKETCH_BITS:] >> np.uint64(63) > 0, axis=1
        ).view(np.int64)
        lengths = np.full(len(signatures), self.trees)
        return {
            "regions": to_list_array(regions.astype(np.int64).ravel(), lengths),
            "paths": to_list_array(paths.astype(np.int64).ravel(), lengths),
            "sketch_a": sketches[:, 0],
            "sketch_b": sketches[:, 1],
        }


def find_candidate_pairs(placements: DataFrame, forest: LSHForest) -> DataFrame:
    """Return a few ``(src, dst)`` neighbour pairs per node and tree. ``placements`` has one row per ``node``.

    Regions larger than ``rows_per_region`` are salted so that no task receives the whole region.
    The salt differs in each tree, so the region's documents still end up connected.
    """
    entries = placements.select(
        "node", "sketch_a", "sketch_b", inline(arrays_zip("regions", "paths"))
    )
    entries = entries.withColumnsRenamed({"regions": "region", "paths": "path"})
    shared_regions = entries.groupBy("region").count().where(col("count") > 1)
    salt = pmod(
        xxhash64("region", "node"), F.ceil(col("count") / forest.rows_per_region)
    )
    salted = join_without_broadcast(entries, shared_regions, ["region"]).withColumn(
        "region", xxhash64("region", salt)
    )
    sorted_entries = (
        salted.drop("count")
        .repartition("region")
        .sortWithinPartitions("region", "path", "node")
    )
    return sorted_entries.mapInArrow(
        partial(_pair_neighbours, forest=forest), "src string, dst string"
    )


def find_unresolved_nodes(
    placements: DataFrame, families: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return each ``node`` in a region that is larger than a leaf and spans multiple ``families (node, family)``.

    Any other two nodes that share a region were compared in its only leaf, or already belong to the same family.
    """
    entries = placements.select("node", explode("regions").alias("region"))
    oversized = (
        entries.groupBy("region")
        .count()
        .where(col("count") > min(forest.leaf_size, forest.rows_per_region))
    )
    members = skew_join(entries, save_table(oversized), ["region"]).join(
        families, "node", "left"
    )
    family = coalesce("family", "node")
    mixed_regions = (
        members.groupBy("region")
        .agg((F.min(family) != F.max(family)).alias("is_mixed"))
        .where("is_mixed")
    )
    return (
        skew_join(entries, save_table(mixed_regions), ["region"])
        .select("node")
        .distinct()
    )


def common_prefixes(regions: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the common path prefix length of each row and the next, or -1 if their regions differ."""
    differences = (
        (paths[:-1] ^ paths[1:]).astype(">i8").view(np.uint8).reshape(-1, _PATH_LEVELS)
    )
    return np.where(
        regions[:-1] == regions[1:],
        np.cumprod(differences == 0, axis=1).sum(axis=1),
        -1,
    )


def compute_leaf_depths(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return each row's minimum depth below its region at which its subtree has at most ``leaf_size`` rows."""
    window_minima = sliding_window_view(
        np.pad(prefix_lengths, leaf_size, constant_values=-1), leaf_size
    ).min(axis=1)
    return sliding_window_view(window_minima, leaf_size + 1).max(axis=1) + 1


def _pair_neighbours(batches: Batches, forest: LSHForest) -> Batches:
    """Pair each row with the rest of its leaf and with its adjacent rows, which share its longest prefixes."""
    for batch in rebatch_by_key(batches, "region"):
        prefix_lengths = common_prefixes(
            to_numpy(batch["region"]), to_numpy(batch["path"])
        )
        leaf_depths = compute_leaf_depths(prefix_lengths, forest.leaf_size)
        pair_prefix_lengths = prefix_lengths
        sketches = np.stack(
            [to_numpy(batch["sketch_a"]), to_numpy(batch["sketch_b"])], axis=1
        ).view(np.uint64)
        for offset in range(1, min(forest.leaf_size, len(batch))):
            src_rows = np.flatnonzero(
                pair_prefix_lengths >= (0 if offset == 1 else leaf_depths[:-offset])
            )
            distances = np.bitwise_count(
                sketches[src_rows] ^ sketches[src_rows + offset]
            ).sum(axis=1)
            src_rows = src_rows[distances <= forest.max_sketch_distance]
            yield pa.record_batch(
                {
                    "src": batch["node"].take(src_rows),
                    "dst": batch["node"].take(src_rows + offset),
                }
            )
            pair_prefix_lengths = np.minimum(
                pair_prefix_lengths[:-1], prefix_lengths[offset:]
            )
