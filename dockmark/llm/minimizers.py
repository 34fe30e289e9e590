"""Split a text into runs of windows that share a minimizer (Roberts et al., 2004).

A window's minimizer is the smallest hash among its n-grams (fixed-length substrings). It depends only on
the window's bytes, so identical windows always share a minimizer, and adjacent windows usually do.
"""

from __future__ import annotations

import numpy as np

from dockmark.llm.batches import positions_within_segments, run_start_mask
from dockmark.llm.suffix_array import read_uint64_windows
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

MIN_WINDOW_BYTES = 8

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_STEP = 2**16


def gram_lengths(window: int) -> list[int]:
    """Return the n-gram lengths for ``window``, from coarse to fine.

    Longer n-grams give shorter runs and fewer distinct windows per minimizer, down to one at the last length.
    """
    return sorted(
        {
            max(length, MIN_WINDOW_BYTES)
            for length in (window // 24 * 8, window - 7, window)
        }
    )


def find_minimizer_runs(content: bytes, window: int, gram: int) -> np.ndarray:
    """Return ``(minimizer, start, num_windows, has_repeat)`` rows that cover each window of ``content`` once.

    ``has_repeat`` is 1 if the minimizer recurs within the run; only then can the run contain duplicate windows.
    """
    starts = range(0, len(content) - window + 1, _WINDOWS_PER_STEP)
    runs = [
        _compute_runs(
            content[start : start + _WINDOWS_PER_STEP + window - 1], window, gram, start
        )
        for start in starts
    ]
    return np.concatenate(runs) if runs else np.empty((0, 4), np.int64)


def _compute_runs(content: bytes, window: int, gram: int, offset: int) -> np.ndarray:
    hashes = _hash_grams(content, gram)
    grams_per_window = window - gram + 1
    minimizers = _sliding_minimum(hashes, grams_per_window)
    is_run_start = run_start_mask(minimizers)
    run_starts = np.flatnonzero(is_run_start)
    # If a minimizer slides out of the window but the minimum is unchanged, the same hash must occur again.
    is_repeated = hashes[: len(minimizers)] == minimizers
    is_repeated[:-1] &= ~is_run_start[1:]
    is_repeated[-1] = False

    runs = np.empty((len(run_starts), 4), np.int64)
    runs[:, 0], runs[:, 1] = minimizers[run_starts].view(np.int64), run_starts + offset
    runs[:-1, 2], runs[-1, 2] = (
        run_starts[1:] - run_starts[:-1],
        len(minimizers) - run_starts[-1],
    )
    runs[:, 3] = np.logical_or.reduceat(is_repeated, run_starts)
    return (
        runs
        if runs[:, 2].max() <= grams_per_window
        else _split_long_runs(runs, grams_per_window)
    )


def _hash_grams(content: bytes, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes at every position, starting from 8-byte hashes and repeatedly doubling the span."""
    hashes = read_uint64_windows(content) * _MULTIPLIER
    span = MIN_WINDOW_BYTES
    while span < gram:
        step = min(span, gram - span)
        left = hashes[:-step]
        hashes = (
            (left ^ (left >> np.uint64(29))) * _MULTIPLIER + hashes[step:]
        ) * _MULTIPLIER
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _split_long_runs(runs: np.ndarray, max_windows: int) -> np.ndarray:
    """Split runs longer than ``max_windows`` to bound segment size, since runs in periodic text can be any length."""
    split_counts = -(-runs[:, 2] // max_windows)
    runs = np.repeat(runs, split_counts, axis=0)
    offsets = positions_within_segments(split_counts) * max_windows
    runs[:, 1] += offsets
    runs[:, 2] = np.minimum(runs[:, 2] - offsets, max_windows)
    return runs
