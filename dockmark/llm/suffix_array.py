"""Suffix array construction for a batch of short byte strings, using two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successor, about half of all suffixes) are sorted by comparison.
A single scan over the first-byte buckets then induces the order of the remaining L-type suffixes. Suffixes
never cross string boundaries, and ties are broken by input string order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from dockmark.llm.batches import (
    get_flat_bytes,
    to_numpy,
    lengths_to_offsets,
    positions_within_segments,
)
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)


def read_uint64_windows(data: bytes | np.ndarray) -> np.ndarray:
    """Read every full 8-byte sliding window of ``data`` as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()


class SuffixArray:
    """Suffix array over concatenated strings: ``order`` holds sorted suffix offsets, ``remaining`` suffix lengths."""

    def __init__(self, strings: pa.Array):
        self.text, self.lengths = get_flat_bytes(strings)
        self.remaining = np.repeat(
            self.lengths, self.lengths
        ) - positions_within_segments(self.lengths)
        is_s_type = self._smaller_than_successor()
        self.order = self._induce(
            self._sort_directly(np.flatnonzero(is_s_type)), is_s_type
        )

    def _smaller_than_successor(self) -> np.ndarray:
        """Flag S-type suffixes by the next differing byte. A string's last suffix is larger than the empty suffix."""
        deltas = np.diff(self.text.astype(np.int16), append=0)
        deltas[self.remaining == 1] = -1
        change_positions = np.flatnonzero(deltas)
        return np.repeat(
            deltas[change_positions] > 0, np.diff(change_positions, prepend=-1)
        )

    def _sort_directly(self, starts: np.ndarray) -> np.ndarray:
        sizes = self.remaining[starts]
        width = sizes.max(initial=1)
        windows = sliding_window_view(np.pad(self.text, (0, width)), width)[starts]
        data = windows[np.tri(width + 1, width, -1, dtype=bool)[sizes]]
        buffers = [None, pa.py_buffer(lengths_to_offsets(sizes)), pa.py_buffer(data)]
        return starts[
            to_numpy(
                pc.sort_indices(
                    pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
                )
            )
        ]

    def _induce(self, sorted_s_type: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
        """Scan buckets in ascending order, placing each suffix's L-type predecessor in its bucket's next free slot."""
        bucket_bounds = lengths_to_offsets(np.bincount(self.text, minlength=256))
        s_type_counts = np.bincount(self.text[sorted_s_type], minlength=256)
        next_free = bucket_bounds[:-1].copy()
        s_type_starts = bucket_bounds[1:] - s_type_counts
        order = np.empty(len(self.text), np.int64)
        order[
            np.repeat(s_type_starts, s_type_counts)
            + positions_within_segments(s_type_counts)
        ] = sorted_s_type
        has_l_type_predecessor = np.roll(~is_s_type & (self.remaining > 1), 1)

        def append_to_buckets(positions: np.ndarray) -> None:
            counts = np.bincount(self.text[positions], minlength=256)
            by_bucket = positions[np.argsort(self.text[positions], kind="stable")]
            order[np.repeat(next_free, counts) + positions_within_segments(counts)] = (
                by_bucket
            )
            next_free[:] += counts

        def induce_from_range(start: int, end: int) -> int:
            suffixes = order[start:end]
            append_to_buckets(suffixes[has_l_type_predecessor[suffixes]] - 1)
            return end

        append_to_buckets(np.flatnonzero(self.remaining == 1))
        for byte in np.flatnonzero(np.diff(bucket_bounds)):
            cursor = bucket_bounds[byte]
            while cursor < next_free[byte]:
                cursor = induce_from_range(cursor, next_free[byte])
            induce_from_range(s_type_starts[byte], bucket_bounds[byte + 1])
        return order

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix in ``order`` with the previous one (0 if none)."""
        words = read_uint64_windows(np.pad(self.text, (0, 8)))
        previous = np.roll(self.order, 1)
        max_lcp = np.minimum(self.remaining[previous], self.remaining[self.order])
        lcp = np.zeros_like(max_lcp)
        pending = np.arange(1, len(max_lcp))
        depth = 0
        while len(pending):
            diff_bits = (
                words[previous[pending] + depth] ^ words[self.order[pending] + depth]
            )
            equal_low_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lcp[pending] += equal_low_bits // 8
            depth += 8
            pending = pending[(diff_bits == 0) & (max_lcp[pending] > depth)]
        return np.minimum(lcp, max_lcp)

    def later_repeats(self, length: int) -> np.ndarray:
        """Return the sorted start positions of ``length``-byte substrings that also occur at an earlier position."""
        is_group_start = self.common_prefixes() < length
        earliest = np.minimum.reduceat(self.order, np.flatnonzero(is_group_start))
        return np.sort(self.order[self.order > earliest[np.cumsum(is_group_start) - 1]])
