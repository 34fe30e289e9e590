"""Vectorized marginalization over all segmentations of words into vocabulary pieces.

The forward algorithm runs at two levels, so words of any length are handled exactly while staying vectorized.
Short chunks are processed together, once per position at which a segmentation can enter them. The chunk results
are then combined in log space. Most words fit in one chunk; text in a script without spaces spans many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dockmark.llm.batches import get_flat_bytes, lengths_to_offsets, run_start_mask
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

# A product of CHUNK_BYTES probabilities, each at least MIN_PROBABILITY, cannot underflow.
CHUNK_BYTES = 32
MIN_PROBABILITY = 1e-9

# Target lattice size (chunks x languages), chosen so that its arrays fit in the CPU cache.
_LATTICE_CELLS = 2**15


class PieceTrie:
    """Trie over a vocabulary that includes every single byte. Piece ``i`` is node ``i``; other prefixes follow."""

    def __init__(self, pieces: Sequence[bytes]):
        vocab = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
        )
        self.pieces = list(vocab)
        prefixes = dict.fromkeys(
            piece[:end] for piece in vocab for end in range(2, len(piece))
        )
        nodes = {prefix: node for node, prefix in enumerate(vocab | prefixes)}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in list(nodes)[256:]],
            dtype=np.int64,
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(size, indices into starts, piece ids)`` for the matches of each size, up to ``max_lengths``."""
        rows = np.arange(len(starts))
        nodes = data[starts].astype(np.int64)
        size = 1
        while len(rows):
            is_piece = nodes < len(self.pieces)
            yield size, rows[is_piece], nodes[is_piece]
            can_extend = max_lengths[rows] > size
            rows = rows[can_extend]
            transitions = self._steps.get_indexer(
                nodes[can_extend] * 256 + data[starts[rows] + size]
            )
            matched = np.flatnonzero(transitions >= 0)
            rows = rows[matched]
            nodes = transitions[matched] + 256
            size = size + 1


class Lattice:
    """Lattice of all pieces that start in the given chunks. A piece may overrun its chunk, within ``max_lengths``.

    Exit ``i`` ends ``exits[i]`` bytes after the start of chunk ``rows[i]``.
    """

    def __init__(
        self,
        trie: PieceTrie,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        max_lengths: np.ndarray,
    ):
        self._arcs = []
        for start in range(lengths.max()):
            rows = np.flatnonzero(lengths > start)
            for size, matched, piece_ids in trie.matches(
                data, starts[rows] + start, max_lengths[rows] - start
            ):
                self._arcs.append((start, start + size, rows[matched], piece_ids))
        self._shape = (max(end for _, end, _, _ in self._arcs) + 1, len(starts))
        is_reachable = np.zeros(self._shape, bool)
        for _, end, rows, _ in self._arcs:
            is_reachable[end][rows] = True
        self.rows, self.exits = np.nonzero(
            is_reachable.T & (np.arange(len(is_reachable)) >= lengths[:, None])
        )

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        alpha = np.zeros((*self._shape, *probabilities.shape[1:]))
        alpha[0] = 1
        for start, end, rows, piece_ids in self._arcs:
            incoming = alpha[start].take(rows, axis=0) * probabilities.take(
                piece_ids, axis=0
            )
            alpha[end][rows] = alpha[end].take(rows, axis=0) + incoming
        return alpha

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each exit's probability, summed over all segmentations, for each column of piece probabilities."""
        return self._forward(probabilities)[self.exits, self.rows]

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the exit frequencies in ``weights``."""
        alpha = self._forward(probabilities)
        exit_indices = (self.exits, self.rows)
        beta = np.zeros_like(alpha)
        counts = np.zeros_like(probabilities)
        beta[exit_indices] = weights / alpha[exit_indices]
        for start, end, rows, piece_ids in reversed(self._arcs):
            outgoing = probabilities[piece_ids] * beta[end][rows]
            beta[start][rows] += outgoing
            np.add.at(counts, piece_ids, alpha[start][rows] * outgoing)
        return counts


class _LatticeEdges(NamedTuple):
    """Lattice exits as edges between nodes, grouped into ``steps`` that each depend only on earlier steps."""

    lattice: Lattice
    sources: np.ndarray
    targets: np.ndarray
    log_likelihoods: np.ndarray
    steps: list[slice]


class Segmentations:
    """All segmentations of ``words``, each prefixed with a space. Nodes are chunk entry points, then word ends."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        self._trie = trie
        self._data, lengths = get_flat_bytes(pc.binary_replace_slice(words, 0, 0, b" "))
        self._bounds = lengths_to_offsets(lengths)
        self._entries = self._find_entries()
        self._owners, self._depths, self._lengths, self._room = self._locate(
            self._entries
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of each word (rows) under each column of piece ``probabilities``."""
        edges = (
            self._legs(block, probabilities)
            for block in self._blocks(languages=probabilities.shape[1])
        )
        return self._forward(edges, probabilities.shape[1:])[len(self._entries) :]

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``weights``."""
        blocks = self._blocks(languages=1)
        # Cache the last block: the backward pass starts with it, and it is usually the only one.
        get_edges = lru_cache(1)(lambda i: self._legs(blocks[i], probabilities))
        block_ids = range(len(blocks))
        log_alpha = self._forward(map(get_edges, block_ids))
        counts = np.zeros_like(probabilities)
        log_beta = np.full_like(log_alpha, -np.inf)
        word_ends = slice(len(self._entries), None)
        log_beta[word_ends] = np.log(weights) - log_alpha[word_ends]
        for lattice, sources, targets, log_probs, steps in map(
            get_edges, reversed(block_ids)
        ):
            for step in reversed(steps):
                np.logaddexp.at(
                    log_beta, sources[step], log_probs[step] + log_beta[targets[step]]
                )
            counts += lattice.expected_counts(
                probabilities,
                np.exp(log_alpha[sources] + log_probs + log_beta[targets]),
            )
        return counts

    def _forward(
        self, edges: Iterable[_LatticeEdges], trailing_shape: tuple[int, ...] = ()
    ) -> np.ndarray:
        word_starts = np.searchsorted(self._entries, self._bounds[:-1])
        log_alpha = np.full(
            (len(self._entries) + len(word_starts), *trailing_shape), -np.inf
        )
        log_alpha[word_starts] = 0
        for _, sources, targets, log_probs, steps in edges:
            for step in steps:
                np.logaddexp.at(
                    log_alpha, targets[step], log_alpha[sources[step]] + log_probs[step]
                )
        return log_alpha

    def _locate(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's word index, chunk index in that word, and bytes left in the chunk and the word."""
        word_indices = np.searchsorted(self._bounds, positions, "right") - 1
        chunk_indices, chunk_offsets = np.divmod(
            positions - self._bounds[word_indices], CHUNK_BYTES
        )
        remaining_bytes = self._bounds[word_indices + 1] - positions
        return (
            word_indices,
            chunk_indices,
            np.minimum(CHUNK_BYTES - chunk_offsets, remaining_bytes),
            remaining_bytes,
        )

    def _find_entries(self) -> np.ndarray:
        """Return the chunk entry points: word starts, and the ends of pieces that begin in an earlier chunk."""
        is_entry = np.zeros(len(self._data) + 1, bool)
        lengths = np.diff(self._bounds)
        is_entry[self._bounds] = True
        long_word_positions = np.flatnonzero(np.repeat(lengths > CHUNK_BYTES, lengths))
        for positions in _split_into_chunks(long_word_positions, _LATTICE_CELLS):
            _, _, chunk_bytes_left, word_bytes_left = self._locate(positions)
            for size, matched, _ in self._trie.matches(
                self._data, positions, word_bytes_left
            ):
                is_entry[
                    positions[matched[chunk_bytes_left[matched] <= size]] + size
                ] = True
        return np.flatnonzero(is_entry[:-1])

    def _blocks(self, languages: int) -> list[np.ndarray]:
        return _split_into_chunks(
            np.lexsort([self._lengths, self._depths]),
            max(_LATTICE_CELLS // languages, 1024),
        )

    def _legs(self, block: np.ndarray, probabilities: np.ndarray) -> _LatticeEdges:
        lattice = Lattice(
            self._trie,
            self._data,
            self._entries[block],
            self._lengths[block],
            self._room[block],
        )
        sources = block[lattice.rows]
        targets = len(self._entries) + self._owners[sources]
        mid_word = lattice.exits < self._room[sources]
        targets[mid_word] = np.searchsorted(
            self._entries, self._entries[sources[mid_word]] + lattice.exits[mid_word]
        )
        step_bounds = [
            *np.flatnonzero(run_start_mask(self._depths[sources])),
            len(sources),
        ]
        steps = [slice(*bounds) for bounds in pairwise(step_bounds)]
        return _LatticeEdges(
            lattice, sources, targets, np.log(lattice.likelihoods(probabilities)), steps
        )


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
