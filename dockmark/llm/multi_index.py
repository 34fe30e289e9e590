"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, so two small codebooks give a fine grid
of cells. A search probes the cells in order of increasing distance from the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

_LLOYD_ITERATIONS = 10
_ROWS_PER_STEP = 2048
_CALIBRATION_PAIRS = 2000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding intermediate overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Two equal-sized codebooks and the number of cells to probe. Cell ``i * size + j`` pairs centroids i and j."""

    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        size: int,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> MultiIndex:
        """Fit the codebooks to the unit vectors in ``sample`` and tune ``visits`` to reach ``target_recall``.

        Recall is calibrated on the hardest matches: pairs with a cosine similarity of exactly ``threshold``.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(
                _fit_k_means(half, size, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )
        queries, neighbours = _generate_pairs_at_cosine(threshold, sample, rng)
        neighbour_cells = next(index.traverse(neighbours))
        is_found = np.zeros(len(queries), bool)
        for visits, cells in enumerate(index.traverse(queries), 1):
            is_found |= cells == neighbour_cells
            if is_found.mean() >= target_recall:
                break
        return replace(index, visits=visits)

    @property
    def size(self) -> int:
        return len(self.codebooks[0])

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells_to_visit(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of cells to probe per vector, nearest first. The first cell contains the vector."""
        return np.transpose(list(islice(self.traverse(vectors), self.visits)))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Run the multi-sequence algorithm on all ``vectors`` at once, yielding the next nearest cell for each.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, so the
        next nearest cell is always the first unvisited cell of some row.
        """
        distances = list(
            map(
                _relative_squared_distances,
                np.array_split(vectors, 2, axis=1),
                self.codebooks,
            )
        )
        row_codes, col_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_dists, col_dists = (np.sort(half, axis=1) for half in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_ids = np.arange(len(vectors))
        next_cols = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + col_dists[:, :1]
        for step in range(self.size**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = next_cols[vector_ids, row]
            yield row_codes[vector_ids, row] * self.size + col_codes[vector_ids, col]
            next_cols[vector_ids, row] = col + 1
            frontier[vector_ids, row] = (
                row_dists[vector_ids, row] + col_dists[vector_ids, col + 1]
            )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect the centroid ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, num_clusters, replace=False)
    batches = np.split(points, range(_ROWS_PER_STEP, len(points), _ROWS_PER_STEP))
    for _ in range(_LLOYD_ITERATIONS):
        labels = np.concatenate(
            [
                _relative_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=num_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _generate_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and rotated copies with a cosine similarity of ``cosine``.

    Each copy is rotated towards another sampled vector, so it follows the directions in which the data varies.
    """
    queries, directions = (rng.choice(sample, _CALIBRATION_PAIRS) for _ in range(2))
    directions += rng.normal(scale=1e-3, size=directions.shape)
    orthogonal = directions - queries * (directions * queries).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return queries, cosine * queries + np.sqrt(1 - cosine**2) * orthogonal
