"""Tests for secret scanning. All keys and passwords are synthetic test data."""

from __future__ import annotations

import json
from dataclasses import asdict
from random import Random
from string import ascii_letters, digits

import pyarrow as pa
import pytest

from dockmark.llm.secret_scan import (
    SecretForest,
    find_candidates,
    fit_secret_forest,
    scan_for_secrets,
)
from tests.llm.corpora import documents, random_text, make_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_tuples,
)


def make_secret_key(seed: int) -> str:
    return "".join(Random(seed).choices(ascii_letters + digits, k=24 + seed % 17))


def make_findings(spark, seeds, *extra_rows):
    def make_finding(seed: int) -> tuple:
        value, prefix, path, is_secret = [
            (make_secret_key(seed), 'api_key = "', "app/main.py", True),
            (make_secret_key(seed), 'password: "', "", True),
            (make_secret_key(seed), 'api_key = "', "tests/login.py", False),
            (make_secret_key(seed), 'checksum = "', "app/main.py", False),
            (f"insert_your_api_key_here{seed}", 'api_key = "', "app/main.py", False),
        ][seed % 5]
        return value, f"{random_text(seed, 3)} {prefix}", '"', path, is_secret

    text_columns = dict.fromkeys(["candidate", "before", "after", "path"], pa.string())
    return make_table(
        spark,
        [*map(make_finding, seeds), *extra_rows],
        **text_columns,
        is_secret=pa.bool_(),
    )


@pytest.fixture(scope="module")
def forest(spark):
    edge_cases = [(None, None, None, None, False), ("unreviewed", "", "", "", None)]
    return fit_secret_forest(
        make_findings(spark, range(1000), *edge_cases), max_findings=600
    )


def test_classifies_held_out_findings_by_value_context_and_path(spark, forest):
    restored_forest = SecretForest(**json.loads(json.dumps(asdict(forest))))
    predictions = collect_dicts(
        restored_forest.score(make_findings(spark, range(5000, 5500)))
    )
    assert sum(
        (row["probability"] >= 0.5) == row["is_secret"] for row in predictions
    ) >= 0.98 * len(predictions)


def test_scan_locates_secrets_at_any_offset_in_edge_case_rows(spark, forest):
    long_text = f'{random_text(1, 200_000)}\nchecksum = "{make_secret_key(7)}"\n😀 api_key = "{make_secret_key(7)}"'
    short_text = f'api_key = "{make_secret_key(8)}"'
    rows = [
        (1, long_text),
        (2, short_text),
        (2, short_text),
        (None, short_text),
        (3, short_text, None, "tests/a.py"),
        (4, None),
        (5, ""),
    ]
    findings_df = scan_for_secrets(documents(spark, rows), forest, path_col="source")
    expected = [
        (1, long_text.index(make_secret_key(7)), 31, False),
        (1, long_text.rindex(make_secret_key(7)), 31, True),
    ]
    expected += [(2, 11, 32, True), (None, 11, 32, True), (3, 11, 32, False)]
    assert_same_rows(collect_tuples(findings_df.drop("probability")), expected)
    assert "Python" not in get_executed_plan(
        findings_df
    ) and "UDF" not in get_executed_plan(findings_df)


def test_extracts_candidates_with_surrounding_context(spark):
    text = f"incomprehensibilities a1b2\npwd: 'hunter2!x' end\nnext {'a' * 300_000} 'unassigned'"
    candidates_df = find_candidates(documents(spark, [(1, text)])).select(
        "candidate", "before", "after"
    )
    assert collect_tuples(candidates_df) == [("hunter2!x", "pwd: '", "' end")]


def test_unquoted_credentials_and_passwords_in_urls_are_candidates(spark):
    # All credentials here are synthetic test data.
    cases = {
        "DB_PASSWORD=S3cr3t!pw9": ["S3cr3t!pw9"],
        "😀 pwd: x\ntoken := a#1, next": ["x", "a#1"],
        f"secret_{'of_' * 30}it{' ' * 50}= it's$1": ["it's$1"],
        'run -e "PASS=a&b;c" Server=db;Pwd=q!7;Database=app': ["a&b;c", "q!7"],
        "Authorization: Bearer ab!12 bad token: password: cd!34": ["ab!12", "cd!34"],
        "postgres://app:p4ssw0rd@db redis://:p@s:s@cache/0": ["p4ssw0rd", "p@s:s"],
        "AUTH_DB=mysql://me@corp:a/b@c@db/x": ["mysql://me@corp:a/b@c@db/x", "a/b@c"],
        f"token={make_secret_key(1)} key={make_secret_key(2)}!tail": [
            make_secret_key(1),
            make_secret_key(2),
            f"{make_secret_key(2)}!tail",
        ],
        f"https://{make_secret_key(3)}:pw1@host": [f"//{make_secret_key(3)}", "pw1"],
        f"password={'z!' * 100_000}": ["z!" * 100_000],
        "colour=red!1 http://host:8080/@me ssh://git@host password:\nnext key = ''": [],
    }
    candidates_df = find_candidates(documents(spark, enumerate(cases))).select(
        "doc_id", "start", "candidate"
    )
    expected = [
        (doc_id, text.index(value), value)
        for doc_id, text in enumerate(cases)
        for value in cases[text]
    ]
    assert_same_rows(collect_tuples(candidates_df), expected)


def test_key_like_variable_name_is_kept_as_context_for_its_value(spark):
    # The password is synthetic test data.
    candidates_df = find_candidates(
        documents(spark, [(1, "S3_BACKUP_PASSWORD=pw!1 end")])
    ).where("start > 0")
    assert collect_tuples(candidates_df.select("candidate", "before", "after")) == [
        ("pw!1", "S3_BACKUP_PASSWORD=", " end")
    ]


def test_untrained_forest_flags_every_candidate(spark):
    untrained_forest = fit_secret_forest(make_findings(spark, []))
    assert collect_tuples(
        scan_for_secrets(documents(spark, [(1, make_secret_key(1))]), untrained_forest)
    ) == [(1, 0, 25, 1.0, True)]


def test_handles_empty_input(spark, forest):
    assert collect_tuples(scan_for_secrets(documents(spark, []), forest)) == []
