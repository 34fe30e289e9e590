from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from dockmark.llm import near_dedup
from dockmark.llm.lsh_forest import (
    LSHForest,
    find_candidate_pairs,
    common_prefixes,
    compute_leaf_depths,
    find_unresolved_nodes,
)
from dockmark.llm.near_dedup import find_near_duplicates
from dockmark.llm.shingles import (
    hash_shingles,
    compute_minhash_signatures,
    count_shared_shingles,
)
from dockmark.workspace import save_table
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, random_text, random_words
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def test_handles_edge_case_texts_transitive_chains_and_threshold_boundary(spark):
    chain_words = random_words(1, 400)
    long_doc_words = random_words(2, 200_000)
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\vTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a",
    ]
    # Jaccard similarity is exactly 85% for 17 of 20 shingles, and just below that for 16 of 19.
    texts += [
        random_text(3, 22),
        random_text(3, 19),
        random_text(4, 21),
        random_text(4, 18),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 1, 50),
        " ".join(long_doc_words[:100_000] + random_words(5, 100_000)),
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), shingle_words=3, threshold=0.85
    )
    assert_same_rows(
        collect_tuples(result_df),
        brute_force.near_duplicates(dict(enumerate(texts)), 3, 85),
    )


@pytest.mark.parametrize(
    "few_outsiders", [1024, 0], ids=["whole families", "narrowed families"]
)
def test_finds_all_links_in_components_spanning_many_blocks(
    spark, monkeypatch, few_outsiders
):
    monkeypatch.setattr(near_dedup, "_FEW_OUTSIDERS", few_outsiders)
    original = random_words(1, 150)
    template = random_text(2, 170)
    texts = [apply_random_edits(original, seed, seed % 6) for seed in range(300)]
    texts += [
        f"{template} {random_text(seed // 2, 30)} {seed}" for seed in range(1000, 1200)
    ]
    texts += [" ".join(original[:length]) for length in (124, 100, 81, 50)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_bytes=40_000
    )
    assert_same_rows(
        collect_tuples(result_df),
        brute_force.near_duplicates(dict(enumerate(texts)), 5, 80),
    )


def test_links_short_near_duplicates_when_many_longer_documents_share_their_passage(
    spark,
):
    passage = random_text(1, 50)
    # The first two texts share 48 of 56 shingles, but no path of LSH forest neighbours connects them.
    texts = [f"{passage} {random_text(seed, 4)}" for seed in (6988, 6989)]
    texts += [f"{passage} {random_text(seed, 50)}" for seed in range(1000, 2000)]
    actual = collect_tuples(
        find_near_duplicates(
            documents(spark, enumerate(texts)), shingle_words=3, threshold=0.85
        )
    )
    assert (1, 52, 0, False) in actual
    assert_same_rows(actual, brute_force.near_duplicates(dict(enumerate(texts)), 3, 85))


def test_oversized_region_stays_connected_when_split(spark):
    forest = LSHForest(0.8, rows_per_region=40)
    original = random_words(1, 200)
    texts = pa.array([apply_random_edits(original, seed, 1) for seed in range(600)])
    lsh_keys = forest.places(
        compute_minhash_signatures(*hash_shingles(texts, 5), forest.hash_functions)
    )
    indexed_df = spark.createDataFrame(
        pa.table({"node": list(map(str, range(len(texts))))} | lsh_keys)
    )
    pairs = [
        tuple(map(int, pair))
        for pair in collect_tuples(find_candidate_pairs(indexed_df, forest))
    ]
    assert set(brute_force.connected_components(range(len(texts)), pairs).values()) == {
        0
    }
    assert len(pairs) < 2 * forest.trees * len(texts)


def test_oversized_region_is_unresolved_in_all_splits_unless_single_component(spark):
    nodes_by_region = {1: "ab", 2: "cde", 3: "fgh", 4: "ijklmnopq"}
    rows = [
        (node, [region]) for region, nodes in nodes_by_region.items() for node in nodes
    ]
    indexed_df = spark.createDataFrame(rows, "node string, regions array<long>")
    components_df = spark.createDataFrame(
        list(zip("cdefg", "cccff")), "node string, family string"
    )
    unresolved_df = find_unresolved_nodes(
        indexed_df, components_df, LSHForest(0.8, leaf_size=2, rows_per_region=4)
    )
    assert_same_rows(
        collect_tuples(unresolved_df),
        [(node,) for node in nodes_by_region[3] + nodes_by_region[4]],
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(2, "a b"), (2, "a b"), (None, "A b"), (None, "c"), (None, None)]
    expected = [
        (2, 1, 2, True),
        (2, 1, 2, True),
        (None, 1, 2, False),
        (None, 1, None, True),
        (None, 0, None, True),
    ]
    assert_same_rows(
        collect_tuples(find_near_duplicates(documents(spark, rows))), expected
    )


def test_heavily_duplicated_row_is_compared_once(spark):
    rows = [(1, random_text(1, 30))] * 30_000 + [(2, random_text(1, 31))]
    counts_df = (
        find_near_duplicates(documents(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert_same_rows(collect_tuples(counts_df), [(1, 1, 30_000), (2, 1, 1)])


def test_shingles_of_small_input_file_are_not_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_save(df):
        plans.append(get_executed_plan(df))
        return save_table(df)

    monkeypatch.setattr(near_dedup, "save_table", capture_plan_and_save)
    members_df = save_table(
        spark.createDataFrame(
            [(str(i), random_text(1, 100 + i)) for i in range(10)], ["node", "text"]
        )
    )
    edges_df = near_dedup._ComponentVerifier(
        shingle_words=5, threshold=0.8, block_bytes=2**20
    ).ties(members_df)
    assert not [
        plan for plan in (*plans, get_executed_plan(edges_df)) if "Broadcast" in plan
    ]
    assert {
        node
        for node, representative in collect_tuples(edges_df)
        if representative == "0"
    } == set("0123456789")


def test_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicates(documents(spark, []))) == []


def test_shared_shingle_counts_match_set_intersections():
    texts = ["a b c d e", "A b c d", "a b", "", "e d c b a a b c"]
    shingle_sets = [brute_force.shingle_set(text, 3) for text in texts]
    shared_counts, sizes = count_shared_shingles(
        pa.array(texts), 3, np.arange(len(texts))
    )
    assert shared_counts.tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]
    assert sizes.tolist() == list(map(len, shingle_sets))


def test_region_collision_rate_at_threshold_matches_expected_probability():
    forest = LSHForest(0.8)
    texts = pa.array(
        [random_text(seed, length) for seed in range(2000) for length in (54, 44)]
    )
    lsh_keys = forest.places(
        compute_minhash_signatures(*hash_shingles(texts, 5), forest.hash_functions)
    )
    regions = np.array(lsh_keys["regions"].to_pylist())
    collisions = regions[::2] == regions[1::2]
    assert collisions.mean() == pytest.approx(0.8**forest.min_depth, abs=0.01)
    assert collisions.any(axis=1).all()


def test_leaf_depth_increases_only_for_oversized_regions():
    regions = np.array([1, 1, 2, 2, 2, 2])
    paths = np.array([0x0100, 0x0200, 0x0100, 0x0201, 0x0202, 0x0203]) << 48
    assert compute_leaf_depths(
        common_prefixes(regions, paths), leaf_size=2
    ).tolist() == [0, 0, 1, 2, 2, 2]
