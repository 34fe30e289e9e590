"""The ready-made corpus queries on the sample tables, against SQL or a brute-force version."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from dockmark.llm import queries, sql
from tests.llm import brute_force
from tests.support import Tables, assert_same_rows, group, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def texts(sample_dir) -> brute_force.Texts:
    return {row["doc_id"]: row["text"] or "" for row in Tables(sample_dir).documents}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.common_lines, sql.COMMON_LINES),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
    ],
    ids=["lines", "pages", "duplicates"],
)
def test_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    result_df = query(spark, sample_dir)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(collect_tuples(result_df), expected.fetchall())


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_content),
            len(ranges),
            brute_force.sha256(retained_content),
        )
        for doc_id, (ranges, retained_content) in brute_force.repeated_passages(
            texts, 100
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert_same_rows(
        collect_tuples(queries.repeated_passages(spark, sample_dir)), expected
    )


def test_near_duplicates(spark, sample_dir, texts):
    assert_same_rows(
        collect_tuples(queries.near_duplicates(spark, sample_dir)),
        brute_force.near_duplicates(texts, 3, 85),
    )


def test_similar_embeddings(spark, sample_dir):
    rows = sorted(Tables(sample_dir).embeddings, key=lambda row: row["vec_id"])
    vectors, labels, ids = (
        np.array([row[column] for row in rows])
        for column in ("embedding", "label", "vec_id")
    )
    expected_by_index = brute_force.similar_vectors(vectors, labels, 0.93)
    expected = [
        (ids[index], link_count, ids[min_index], is_kept)
        for index, link_count, min_index, is_kept in expected_by_index
    ]
    assert_same_rows(
        collect_tuples(queries.similar_embeddings(spark, sample_dir)), expected
    )


def test_source_mix(spark, sample_dir, texts):
    rows = collect_dicts(queries.source_mix(spark, sample_dir))
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    source_groups = group(rows, lambda row: row["source"]).values()
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert sum(
        source_rows[0]["target"] for source_rows in source_groups
    ) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
    for source_rows in source_groups:
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2
        )


def test_token_round_trip(spark, sample_dir, texts, vocabularies):
    decoded_hashes = {
        row["doc_id"]: row["decoded_sha256"]
        for row in collect_dicts(queries.token_round_trip(spark, sample_dir))
    }
    assert decoded_hashes == {
        doc_id: brute_force.sha256(text.encode()) for doc_id, text in texts.items()
    }


def test_identifies_language_of_held_out_documents(spark, sample_dir, vocabularies):
    labels = {row["doc_id"]: row["lang"] for row in Tables(sample_dir).documents}
    held_out = [
        row
        for row in collect_dicts(queries.document_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert 0.15 * len(labels) < len(held_out) < 0.25 * len(labels)
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
