from __future__ import annotations

from dockmark.llm.line_dedup import remove_common_lines
from tests.llm.corpora import documents
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

BANNER = "Subscribe to our newsletter"


def run_line_dedup(spark, rows, **options):
    return collect_tuples(remove_common_lines(documents(spark, rows), **options))


def test_keeps_common_line_only_in_last_document(spark):
    rows = [
        (1, f"{BANNER}\nfirst\n\t {BANNER.upper()}\r"),
        (2, BANNER),
        (3, f"{BANNER}\nthird\n{BANNER}\n"),
        (4, "no banner"),
    ]
    expected = [
        (1, 3, 2, "first"),
        (2, 1, 1, ""),
        (3, 4, 0, rows[2][1]),
        (4, 1, 0, "no banner"),
    ]
    assert_same_rows(run_line_dedup(spark, rows), expected)


def test_keeps_short_rare_and_differently_accented_lines(spark):
    short_line = "é" * 19
    rare_line = "only two documents hold this line"
    rows = [
        (1, f"{short_line}\n{rare_line}\n{rare_line}\nÉ {BANNER}"),
        (2, f"{short_line}\n{rare_line}\né {BANNER}"),
        (3, f"{short_line}\né {BANNER}\n\xa0{rare_line}"),
    ]
    assert_same_rows(
        run_line_dedup(spark, rows),
        [(doc_id, text.count("\n") + 1, 0, text) for doc_id, text in rows],
    )


def test_handles_nulls_and_duplicate_ids(spark):
    rows = [
        (1, BANNER),
        (1, BANNER),
        (1, f"own\n{BANNER}"),
        (2, BANNER),
        (None, BANNER),
        (5, None),
        (6, ""),
    ]
    unchanged = [(None, 1, 0, BANNER), (2, 1, 0, BANNER), (5, 1, 0, ""), (6, 1, 0, "")]
    changed = [(1, 1, 1, ""), (1, 1, 1, ""), (1, 2, 1, "own")]
    assert_same_rows(run_line_dedup(spark, rows, min_documents=2), changed + unchanged)
    assert {
        num_dropped
        for _, _, num_dropped, _ in run_line_dedup(spark, rows, min_documents=3)
    } == {0}


def test_preserves_line_order_in_very_long_text(spark):
    unique_lines = [f"line {i}" for i in range(60_000)]
    rows = [(1, f"\n{BANNER}\n".join(unique_lines)), (2, BANNER), (3, BANNER)]
    assert min(run_line_dedup(spark, rows)) == (
        1,
        119_999,
        59_999,
        "\n".join(unique_lines),
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_plan_has_no_python_udfs(spark):
    plan = get_executed_plan(remove_common_lines(documents(spark, [(1, BANNER)])))
    assert "Python" not in plan and "InArrow" not in plan
