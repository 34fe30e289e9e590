from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from dockmark.llm.dense_balls import NO_BALL, DenseBalls
from dockmark.llm.embedding_dedup import find_similar_vectors, measure_recall
from dockmark.llm.multi_index import MultiIndex, normalize_rows
from tests.llm import brute_force
from tests.llm.corpora import make_table
from tests.support import assert_same_rows, collect_tuples


def embeddings(spark, rows):
    return make_table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def run_vector_dedup(spark, rows, **options):
    return collect_tuples(
        find_similar_vectors(
            embeddings(spark, rows), threshold=0.93, label_col="label", **options
        )
    )


def test_recall_against_brute_force_with_many_links_near_threshold(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(600, 64))
    vectors = (
        centroids[rng.integers(600, size=4000)]
        + rng.normal(scale=0.27, size=(4000, 64))
    ).astype("f4")
    labels = rng.integers(2, size=len(vectors))
    embeddings_df = embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    result_df = find_similar_vectors(
        embeddings_df, threshold=0.93, label_col="label", block_bytes=256_000
    )
    link_counts = np.array(sorted(collect_tuples(result_df)))[:, 1]
    true_link_counts = np.array(brute_force.similar_vectors(vectors, labels, 0.93))[
        :, 1
    ]
    assert true_link_counts.sum() > 5000
    assert (link_counts <= true_link_counts).all()
    assert link_counts.sum() >= 0.95 * true_link_counts.sum()
    recall = measure_recall(
        embeddings_df,
        result_df,
        threshold=0.93,
        label_col="label",
        query_step=5,
        block_bytes=256_000,
    )
    assert recall == pytest.approx(link_counts[::5].sum() / true_link_counts[::5].sum())


@pytest.mark.parametrize("spread", [0.05, 0.2], ids=["tight", "loose"])
def test_adjacent_dense_clusters_count_each_link_once_across_tiles(spark, spread):
    rng = np.random.default_rng(1)
    centroids = np.ones(16) + rng.normal(scale=0.25, size=(2, 16))
    clusters = centroids.repeat(250, axis=0) + rng.normal(scale=spread, size=(500, 16))
    vectors = np.concatenate(
        [rng.normal(size=(600, 16)), clusters, clusters[:40]]
    ).astype("f4")
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    expected = brute_force.similar_vectors(vectors, labels, 0.93)
    assert_same_rows(
        run_vector_dedup(spark, rows, block_bytes=51_200, target_recall=1), expected
    )


def test_large_near_duplicate_cluster_forms_one_ball_with_no_probes():
    rng = np.random.default_rng(3)
    is_near_duplicate = np.arange(3000) % 3 == 0
    sample = normalize_rows(
        rng.normal(size=(3000, 64)) + 10 * is_near_duplicate[:, None]
    )
    ball_ids, probes = DenseBalls.find(sample, threshold=0.93, min_share=0.1).place(
        sample
    )
    assert (
        np.array_equal(ball_ids, np.where(is_near_duplicate, 0, NO_BALL))
        and not probes.any()
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1, 1], None), (13, [1, 1], None), (14, [1, 1], 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(15)]
    rows += [(20, [1, 1], 1), (20, [1, 1], 1), (21, [3e38, 3e38], 1), (None, [2, 2], 1)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    rows += [(30, [1, 1, 0], 1), (31, [1, 1, 0.1], 1)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(run_vector_dedup(spark, rows), expected)


def test_handles_empty_input(spark):
    assert run_vector_dedup(spark, []) == []


def test_traversal_visits_all_cells_in_distance_order():
    sample = normalize_rows(np.random.default_rng(2).normal(size=(200, 7)))
    index = MultiIndex.fit(sample, 5, threshold=0.9, target_recall=0.9, seed=0)
    cell_centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    expected_order = np.linalg.norm(sample[:, None] - cell_centroids, axis=2).argsort(
        axis=1
    )
    assert np.array_equal(np.transpose(list(index.traverse(sample))), expected_order)
    assert 1 < index.visits < len(cell_centroids)
