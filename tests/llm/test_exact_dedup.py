from __future__ import annotations

import pyarrow as pa
import pytest

from dockmark.llm import exact_dedup
from dockmark.llm.exact_dedup import (
    ContentHashTable,
    combine_copies,
    find_exact_duplicates,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, random_text
from tests.support import assert_same_rows, group, collect_tuples


@pytest.mark.parametrize(
    "table_bytes", [2**20, 700], ids=["in memory", "spilled repeatedly"]
)
def test_duplicate_groups_are_independent_of_memory_limit(spark, table_bytes):
    rows = [(i, random_text(i % 150 if i % 3 else 0, 20)) for i in range(400)]
    rows += [
        (400, random_text(1, 100_000)),
        (401, random_text(1, 100_000)),
        (402, random_text(1, 100_000) + "!"),
    ]
    expected = [
        (
            doc_id,
            max(duplicates)[0],
            len(duplicates),
            doc_id == max(duplicates)[0],
            sha256(text.encode()),
        )
        for duplicates in group(rows, lambda row: row[1]).values()
        for doc_id, text in duplicates
    ]
    assert_same_rows(
        collect_tuples(
            find_exact_duplicates(documents(spark, rows), table_bytes=table_bytes)
        ),
        expected,
    )


def test_handles_ascii_case_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "Café"),
        (2, "CAFé"),
        (3, "CAFÉ"),
        (4, None),
        (5, ""),
        (6, "x"),
        (6, "x"),
        (None, "x"),
        (None, "y"),
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows), ignore_ascii_case=True
    ).drop("text_sha256")
    expected_text_cases = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]
    expected_id_cases = [
        (6, 6, 3, True),
        (6, 6, 3, False),
        (None, 6, 3, False),
        (None, None, 1, True),
    ]
    assert_same_rows(collect_tuples(result_df), expected_text_cases + expected_id_cases)


def test_hash_collisions_do_not_merge_distinct_contents(monkeypatch):
    monkeypatch.setattr(exact_dedup, "xxh3_64_intdigest", lambda content: 63)
    table = ContentHashTable()
    for doc_id in range(300):
        table.group_of(b"%d" % (doc_id % 100)).add(doc_id, 1)
    assert table.entries == 100
    assert (table.group_of(b"7").rows, table.group_of(b"7").keep_id) == (3, 207)


def test_handles_empty_input(spark):
    assert collect_tuples(find_exact_duplicates(documents(spark, []))) == []


def test_map_side_combine_emits_hot_key_once_per_task():
    ids = list(range(3000))
    contents = [
        b"text %d" % (doc_id // 3) if doc_id % 3 else b"Hot text" for doc_id in ids
    ]
    batches = pa.table({"doc_id": ids, "content": contents}).to_batches(50)
    emitted_rows = pa.Table.from_batches(
        combine_copies(batches, ignore_ascii_case=True, table_bytes=4000)
    ).to_pylist()
    assert [
        (row["doc_id"], row["rows"])
        for row in emitted_rows
        if row["content"] == b"hot text"
    ] == [(2997, 1000)]
    assert sorted(row["doc_id"] for row in emitted_rows) == ids
    assert sum(row["rows"] for row in emitted_rows) == len(ids)
