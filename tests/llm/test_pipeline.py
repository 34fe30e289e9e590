from __future__ import annotations

import pytest

import corpus_pipeline
from dockmark.workspace import save_table
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, random_text, random_words
from tests.support import Tables, collect_dicts

pytestmark = pytest.mark.usefixtures("vocabularies")


def ids_after_each_stage(spark, rows) -> list[list[int | None]]:
    docs_df, ids_by_stage = documents(spark, rows), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = save_table(stage(spark, docs_df, ""))
        ids_by_stage.append(
            sorted(
                (row["doc_id"] for row in collect_dicts(docs_df.select("doc_id"))),
                key=lambda doc_id: doc_id or 0,
            )
        )
    return ids_by_stage


def test_each_stage_handles_edge_case_rows(spark):
    original = random_words(1, 200)
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "123 456", "en", "a")]
    rows += [
        (4, "Plain words", "en", "a"),
        (5, "plain WORDS", None, "a"),
        (5, "plain WORDS", None, "a"),
    ]
    rows += [
        (6, " ".join(original), "en", "a"),
        (7, apply_random_edits(original, 1, 2), "en", "a"),
    ]
    rows += [(None, random_text(2, 50), "en", "a")]
    rows += [(8, random_text(3, 100_000), None, None)]
    (
        after_language_id,
        after_exact_dedup,
        after_near_dedup,
        after_mixing,
        after_tokenization,
    ) = ids_after_each_stage(spark, rows)
    assert after_language_id == [None, 4, 5, 5, 6, 7, 8]
    assert after_exact_dedup == [None, 5, 6, 7, 8]
    assert after_near_dedup == [None, 5, 6, 8]
    assert after_mixing == after_tokenization == [None, None, 5, 5, 6, 6, 8]


def test_handles_empty_input(spark):
    assert ids_after_each_stage(spark, []) == [[]] * 5


def test_pipeline_tokenizes_deduplicated_source_mix(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in Tables(sample_dir).documents}
    rows = collect_dicts(corpus_pipeline.run(spark, sample_dir).drop("token_ids"))
    sampled_texts = {row["doc_id"]: texts[row["doc_id"]] for row in rows}
    assert len(texts) / 2 < len(sampled_texts) < len(texts) < len(rows)
    assert all(
        row["decoded_sha256"] == brute_force.sha256(texts[row["doc_id"]].encode())
        for row in rows
    )
    assert all(
        is_kept for *_, is_kept in brute_force.near_duplicates(sampled_texts, 5, 80)
    )
