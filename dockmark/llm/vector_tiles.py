"""Exact cosine similarity comparison of vectors in tiles of bounded size.

Each *shard assignment* row has a ``node``, its ``vector``, the number of ``copies`` it represents, the ``cells``
it probes (its own cell first), its target ``shard``, and ``is_probe``, which is false if it is indexed in that shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, lit, size

from dockmark.llm.batches import to_numpy, run_start_mask
from dockmark.llm.links import group_into_tiles
from dockmark.llm.multi_index import normalize_rows
from dockmark.operators.graphs import label_local_components
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

_PAIRS_PER_STEP = 2**17

# Size estimates assume at least this many dimensions, which caps the number of rows per block.
_MIN_DIMENSIONS = 64


def vector_bytes(dimensions: Column) -> Column:
    """Estimate the number of bytes a vector occupies in a block."""
    return 8 * greatest(dimensions, lit(_MIN_DIMENSIONS))


def compare_in_tiles(
    assignments: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Return ``(node, centre, links)`` per tile and linked node: its component root and link count in that tile."""
    tiled = group_into_tiles(
        assignments, "shard", vector_bytes(size("vector")), block_bytes
    )
    return tiled.applyInArrow(
        lambda tile: _link_tile(tile, threshold),
        "node string, centre string, links long",
    )


def assign_single_cell(df: DataFrame, is_probe: bool) -> DataFrame:
    """Pair all probes in a shard with all its indexed vectors: probes search cell 0 from a cell that is never probed."""
    cells = array(lit(int(is_probe)), lit(0))
    return df.select(
        "node",
        "vector",
        "copies",
        cells.alias("cells"),
        "shard",
        lit(is_probe).alias("is_probe"),
    )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors of equal dimension to a matrix of unit-length rows."""
    return normalize_rows(to_numpy(pc.list_flatten(vectors)).reshape(len(vectors), -1))


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked row's number of similar vectors and its connected component root within this tile."""
    unit_vectors = normalize_vectors(tile["vector"])
    copy_counts = to_numpy(tile["copies"])
    is_probe = to_numpy(tile["is_probe"])
    ranks = to_numpy(pc.rank(tile["node"], tiebreaker="dense"))
    cells = to_numpy(pc.list_flatten(tile["cells"])).reshape(len(tile), -1)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for probe_rows, indexed_rows in _iter_comparison_batches(cells, is_probe):
        probe_matches, indexed_matches = np.nonzero(
            unit_vectors[probe_rows] @ unit_vectors[indexed_rows].T >= threshold
        )
        src = probe_rows[probe_matches]
        dst = indexed_rows[indexed_matches]
        # Two vectors that probe each other's cells are compared twice, so count the pair only once.
        keep_mask = (ranks[src] < ranks[dst]) | (cells[dst] != cells[src, :1]).all(
            axis=1
        )
        src, dst = src[keep_mask], dst[keep_mask]
        np.add.at(link_counts, src, copy_counts[dst])
        np.add.at(link_counts, dst, copy_counts[src])
        if (roots[src] != roots[dst]).any():
            roots = label_local_components(roots[src], roots[dst], len(tile))[roots]
    return pa.table(
        {"node": tile["node"], "centre": tile["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _iter_comparison_batches(
    cells: np.ndarray, is_probe: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe rows and indexed rows of each cell, batching the probes to limit the pairs per step."""
    num_rows = len(cells)
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(~is_probe)
    cell_probe_keys = np.sort(
        cells[probe_rows].astype(np.int64) * num_rows + probe_rows[:, None], axis=None
    )
    probed_cells, probes_by_cell = np.divmod(
        cell_probe_keys[run_start_mask(cell_probe_keys)], num_rows
    )
    indexed_rows = indexed_rows[np.argsort(cells[indexed_rows, 0])]
    for cell_rows in np.split(
        indexed_rows, np.flatnonzero(run_start_mask(cells[indexed_rows, 0]))
    )[1:]:
        cell = cells[cell_rows[0], 0]
        batch_size = max(_PAIRS_PER_STEP // len(cell_rows), 1)
        cell_start, cell_end = np.searchsorted(probed_cells, [cell, cell + 1])
        for start in range(cell_start, cell_end, batch_size):
            yield probes_by_cell[start : min(start + batch_size, cell_end)], cell_rows
