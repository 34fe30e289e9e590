"""Word shingling for batches of texts, using hashes for MinHash signatures and unique ids for exact comparison.

Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than the
shingle size produces one shingle, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from dockmark.llm.batches import (
    lengths_to_offsets,
    positions_within_segments,
    mix64,
    split_words,
    run_start_mask,
)
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

_MATRIX_CELLS = 2**22


def _word_columns(
    word_ids: np.ndarray, word_counts: np.ndarray, size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one array of word ids per shingle position, padding short texts with -1, and each text's shingle count."""
    offsets = lengths_to_offsets(np.maximum(word_counts, size))
    padded = np.full(offsets[-1], -1)
    padded[
        np.repeat(offsets[:-1], word_counts) + positions_within_segments(word_counts)
    ] = word_ids
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    shingle_starts = np.repeat(
        offsets[:-1], shingle_counts
    ) + positions_within_segments(shingle_counts)
    return (
        padded[position:].take(shingle_starts) for position in range(size)
    ), shingle_counts


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the number of hashes per text."""
    words, word_ids, word_counts = split_words(texts)
    word_hashes = np.array([*map(xxh3_64_intdigest, words.to_pylist()), 0], np.uint64)
    columns, shingle_counts = _word_columns(word_ids, word_counts, size)
    hashes = np.zeros(shingle_counts.sum(), np.uint64)
    for column in columns:
        hashes = mix64(hashes + word_hashes.take(column))
    for text_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1]):
        text_hashes.sort()
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    is_first = run_start_mask(hashes, text_indices)
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def compute_minhash_signatures(
    hashes: np.ndarray, set_sizes: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature. Two sets match in a column with probability equal to their Jaccard index."""
    seeds = mix64(np.arange(1, num_permutations + 1, dtype=np.uint64))
    values = hashes.astype(np.uint32)
    starts = lengths_to_offsets(set_sizes)[:-1][set_sizes > 0]
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts)
        for multiplier in seeds.astype(np.uint32) | 1
    ]
    signatures = np.zeros((len(set_sizes), num_permutations), np.uint64)
    signatures[set_sizes > 0] = np.transpose(min_hashes)
    # Minimum hashes are biased toward small values. Rehash them so that all bits are equally informative.
    return mix64(signatures ^ seeds)


def count_shared_shingles(
    texts: pa.Array, size: int, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact shingle intersection sizes between probes (rows) and texts (columns), and each text's set size."""
    words, word_ids, word_counts = split_words(texts)
    columns, shingle_counts = _word_columns(word_ids, word_counts, size)
    shingle_ids = np.zeros(shingle_counts.sum(), np.int64)
    for column in columns:
        shingle_ids = pd.factorize(shingle_ids * (len(words) + 1) + column)[0]
    postings = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), shingle_counts)
    )
    shingle_ids, text_indices = np.divmod(
        postings[run_start_mask(postings)], len(texts)
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shared_ids = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    text_indices = text_indices[is_shared]
    intersection_sizes = np.zeros((len(probes), len(texts)), np.int64)
    num_shared = shared_ids.max(initial=-1) + 1
    block_width = _MATRIX_CELLS // len(texts)
    for block_start in range(0, num_shared, block_width):
        block = slice(
            *np.searchsorted(shared_ids, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (len(texts), min(block_width, num_shared - block_start)), np.float32
        )
        incidence[text_indices[block], shared_ids[block] - block_start] = 1
        intersection_sizes += (incidence[probes] @ incidence.T).astype(np.int64)
    intersection_sizes[np.arange(len(probes)), probes] = set_sizes[probes]
    return intersection_sizes, set_sizes
