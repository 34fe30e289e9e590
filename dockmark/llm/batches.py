"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any of ``keys`` differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def get_flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``strings``, and the byte length of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_batch_at(batch: pa.RecordBatch, is_start: np.ndarray) -> Batches:
    """Split ``batch`` into slices that begin where ``is_start`` is true."""
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*np.flatnonzero(is_start), len(batch)])
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], col_name: str, max_bytes: int
) -> Batches:
    """Split batches so that each holds about ``max_bytes`` in column ``col_name``, or one larger value."""
    for batch in batches:
        yield from split_batch_at(
            batch,
            run_start_mask(
                lengths_to_offsets(to_numpy(pc.binary_length(batch[col_name])))[1:]
                // max_bytes
            ),
        )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows so that equal keys share a batch. The input must be sorted by the integer column ``key``."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(run_start_mask(to_numpy(combined[key])))[-1]
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace.

    Returns the dictionary of distinct words as bytes, the dictionary index of every word in input order,
    and the word count of each text.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = to_numpy(pc.binary_length(tokens)) > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = np.diff(lengths_to_offsets(is_word)[to_numpy(token_lists.offsets)])
    return encoded.dictionary.cast(pa.binary()), to_numpy(encoded.indices), word_counts
