"""Transclusion expansion runs in time proportional to its output size, even with cyclic embeds."""

from __future__ import annotations

from random import Random

import pytest

from dockmark.operators.graphs import find_cycle_edges
from dockmark.operators.notes.linking import with_links
from dockmark.operators.notes.metadata import extract_metadata
from dockmark.operators.notes.scan import scan_files
from dockmark.operators.notes.transclusion import expand_transclusions
from dockmark.workspace import checkpoint
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def expanded(spark):
    notes = {
        f"all{i}": " ".join(f"![[all{j}]]" for j in range(30)) + " ![[leaf]]"
        for i in range(30)
    }
    notes |= {f"step{i}": f"{i} ![[step{i + 1}]]" for i in range(200)} | {
        "step200": "end",
        "leaf": "leaf",
    }
    notes |= {
        "outside": "![[ping]] ![[ping]]",
        "ping": "ping ![[pong]]",
        "pong": "pong ![[ping]]",
    }
    files_df = spark.createDataFrame(
        [(f"{name}.md", body) for name, body in notes.items()], ["file_path", "body"]
    )
    rows = collect_tuples(
        expand_transclusions(
            checkpoint(with_links(extract_metadata(scan_files(files_df))))
        )
    )
    return {row[0].removesuffix(".md"): row[1:] for row in rows}


def test_cyclic_embeds_become_links(expanded):
    assert expanded["all7"] == (
        " ".join(f"[[all{i}]]" for i in range(30)) + " leaf",
        1,
        30,
        1,
    )


def test_long_embed_chain_is_fully_expanded(expanded):
    assert expanded["step0"] == (" ".join(map(str, range(200))) + " end", 200, 0, 200)


def test_embed_from_outside_cycle_expands_one_level(expanded):
    assert expanded["outside"] == ("ping [[./pong]] ping [[./pong]]", 2, 2, 1)


def test_finds_cycle_edges_in_random_graph(spark):
    rng = Random(4)
    edges = {(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(90)}
    closure = set(edges)
    while (
        new_pairs := {
            (start, end) for start, via in closure for src, end in edges if via == src
        }
        - closure
    ):
        closure |= new_pairs
    expected = [(src, dst) for src, dst in edges if (dst, src) in closure]
    assert 5 < len(expected) < len(edges)
    assert_same_rows(
        collect_tuples(
            find_cycle_edges(spark.createDataFrame(sorted(edges), ["src", "dst"]))
        ),
        expected,
    )
