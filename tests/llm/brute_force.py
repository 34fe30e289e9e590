"""Brute-force reference implementations of the corpus operators, for small ``{doc_id: text}`` inputs."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

Texts = dict[int, str | None]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, components = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def shingle_set(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def near_duplicates(texts: Texts, shingle_size: int, threshold_pct: int) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        passes_size_filter = a and 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b)
        )
        return passes_size_filter and 100 * len(a & b) >= threshold_pct * (
            len(a) + len(b) - len(a & b)
        )

    components = connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def repeated_passages(
    texts: Texts, min_length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        ranges = []
        for start in range(len(content) - min_length + 1):
            window = content[start : start + min_length]
            if window in seen:
                ranges.append(
                    (
                        ranges.pop()[0] if ranges and start <= ranges[-1][1] else start,
                        start + min_length,
                    )
                )
            seen.add(window)
        for start, end in reversed(ranges):
            content = content[:start] + content[end:]
        results[doc_id] = ranges, content
    return results


def similar_vectors(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    """Cluster vectors with the same label by cosine similarity, using row indices as IDs."""
    normed = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normed @ normed.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normed), dtype=bool)
    )
    components = connected_components(
        range(len(normed)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, degree, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(1).tolist())
    ]
