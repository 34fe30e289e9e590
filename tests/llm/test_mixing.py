from __future__ import annotations

import pytest

from dockmark.llm import mixing
from dockmark.llm.mixing import mix_sources
from tests.llm.corpora import documents
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    group,
    collect_dicts,
    collect_tuples,
)


def make_corpus(spark, sizes_by_source: dict[str | None, list[int]]):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [
            (doc_id, "w\t" * size, None, source)
            for doc_id, (source, size) in enumerate(source_size_pairs)
        ],
    )


def targets(mix_df) -> dict[str | None, float]:
    return {row["source"]: row["target"] for row in collect_dicts(mix_df)}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Weights follow code point order: "Z" gets 5, "a" 2, "é" 1 and null 5. Capping "Z" pushes "a" over its cap too.
    docs_df = make_corpus(spark, {None: [600], "é": [270], "a": [120], "Z": [10]})
    actual = targets(mix_sources(docs_df, (5, 2, 1), budget_ratio=1.5, max_epochs=2))
    assert actual == pytest.approx(
        {"Z": 20, "a": 240, "é": 1240 / 6, None: 1240 * 5 / 6}
    )


def test_weights_table_with_budget_exceeding_all_caps(spark):
    weights_df = spark.createDataFrame(
        [("a", 1.0), (None, 3.0), ("absent", 9.0)], "source string, weight double"
    )
    mix_df = mix_sources(
        make_corpus(spark, {"a": [10], None: [20], "b": [30]}),
        weights_df,
        budget_ratio=10,
        max_epochs=2.5,
    )
    assert targets(mix_df) == {"a": 25, None: 50, "b": 0}


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_DOCUMENTS_PER_LOT", 40)
    docs_df = make_corpus(
        spark, {"hot": [i % 30 for i in range(900)], "tied": [7] * 300, "few": [20, 25]}
    )
    mix_df = mix_sources(docs_df, (5, 2, 1), budget_ratio=1.2, max_epochs=2)
    for rows in group(collect_dicts(mix_df), lambda row: row["source"]).values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        assert max(row["copies"] for row in rows) <= min(
            2, min(row["copies"] for row in rows) + 1
        )
    assert_same_rows(
        collect_tuples(
            mix_sources(
                docs_df.repartition(7), (5, 2, 1), budget_ratio=1.2, max_epochs=2
            )
        ),
        collect_tuples(mix_df),
    )
    assert "Python" not in get_executed_plan(mix_df)


def test_handles_nulls_duplicate_rows_and_very_long_text(spark):
    rows = [
        (1, None, None, "blank"),
        (2, " \n", None, "blank"),
        (3, "a\xa0b c"),
        (3, "a\xa0b c"),
    ]
    rows.append((None, "w " * 500_000))
    mix_df = mix_sources(documents(spark, rows), [1], budget_ratio=2).select(
        "doc_id", "size", "copies"
    )
    assert_same_rows(
        collect_tuples(mix_df),
        [(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2), (None, 500_000, 2)],
    )


def test_handles_empty_input(spark):
    assert collect_tuples(mix_sources(documents(spark, []), [1])) == []
