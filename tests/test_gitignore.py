"""Test gitignore rule evaluation on hand-checked paths and against git check-ignore."""

from __future__ import annotations

import re
import shutil
import subprocess
from random import Random

import pytest

from dockmark.operators.notes.gitignore import evaluate_gitignore_rules
from tests.support import assert_same_rows, collect_tuples, write_files

RULE_PARTS = [
    "a",
    "b",
    "ab",
    "*",
    "*",
    "**",
    "?",
    "/",
    "/",
    "/",
    ".md",
    "[ab]",
    "[!a]",
    "[a-c]",
    "[]a]",
    "[[:digit:]]",
]
RULE_PARTS += [
    "1",
    "\\ ",
    " ",
    "\\!",
    "\\#",
    "#",
    "[",
    "\\*",
    "[b-a]",
    "[a-]",
    "/**/",
    "[\\]]",
]
NAMES = ["a", "b", "ab", "ba", "1", "A", "a b", "a ", "!a", "#", "*", "]", "-", "["]


def get_spark_verdicts(spark, files):
    return collect_tuples(
        evaluate_gitignore_rules(
            spark.createDataFrame(list(files.items()), "file_path string, body string")
        )
    )


def get_git_verdicts(folder, files):
    write_files(folder, {path: body or "" for path, body in files.items()})
    git_cmd = [
        "git",
        "-C",
        str(folder),
        "-c",
        "core.excludesFile=",
        "-c",
        "core.ignoreCase=false",
    ]
    subprocess.run([*git_cmd, "init", "--quiet"], check=True)
    check_cmd = [
        *git_cmd,
        "check-ignore",
        "--verbose",
        "--non-matching",
        "--stdin",
        "-z",
    ]
    fields = subprocess.run(
        check_cmd, input="\0".join(files), capture_output=True, encoding="utf-8"
    ).stdout.split("\0")
    records = zip(*(fields[i::4] for i in range(4)))
    return [
        (path, rule[:1] not in ("", "!"), source or None, int(line) if line else None)
        for source, line, rule, path in records
    ]


def test_rule_precedence_and_excluded_folders(spark):
    rules = {
        ".gitignore": "# note\r\n*.pdf\r\n!keep.pdf\r\nold/\r\n?tem.md",
        "a/.gitignore": "!*.pdf",
    }
    rules["b/.gitignore"] = None
    rules["old/.gitignore"] = "!*"
    expected = [
        ("x.pdf", True, ".gitignore", 2),
        ("b/keep.pdf", False, ".gitignore", 3),
        ("a/deep/x.pdf", False, "a/.gitignore", 1),
        ("old/keep.pdf", True, ".gitignore", 4),
        ("a/old", False, None, None),
        ("Ítem.md", True, ".gitignore", 5),
        ("I\N{COMBINING ACUTE ACCENT}tem.md", False, None, None),
        ("x.PDF", False, None, None),
    ]
    actual = get_spark_verdicts(spark, rules | {row[0]: None for row in expected})
    assert_same_rows((row for row in actual if row[0] not in rules), expected)


def test_repeated_wildcards_do_not_take_exponential_time(spark):
    rules = f"{'*a' * 40}[b]\n{'**/a/' * 40}[b]"
    assert not any(
        row[1]
        for row in get_spark_verdicts(
            spark, {".gitignore": rules, "a" * 200: None, "a/" * 100 + "c": None}
        )
    )


@pytest.mark.skipif(not shutil.which("git"), reason="git isn't installed")
def test_random_rules_match_git_check_ignore(spark, tmp_path):
    rng, files = Random(0), {}

    def generate_rule():
        pattern = "".join(rng.choices(RULE_PARTS, k=rng.randint(1, 4)))
        # Contrary to its documentation, git lets ** match across directories when it follows literal text.
        return (
            generate_rule()
            if re.match(r"[^*?\[\\]*[^*?\[\\/]\*\*", pattern)
            else rng.choice(["", "", "!"]) + pattern
        )

    for project in range(150):
        folders = [
            "/".join([f"p{project}", *rng.choices(NAMES, k=depth), ""])
            for depth in (0, 1, 1, 2, 3)
        ]
        files |= {
            f"{folder}.gitignore": "\n".join(generate_rule() for _ in range(8))
            for folder in folders[:2]
        }
        paths = {
            folder + rng.choice(NAMES) + rng.choice(["", ".md"])
            for folder in folders * 4
        }
        files |= {
            path: ""
            for path in sorted(paths)
            if not any(folder.startswith(f"{path}/") for folder in folders)
        }
    assert_same_rows(
        get_spark_verdicts(spark, files), get_git_verdicts(tmp_path, files)
    )
