from __future__ import annotations

from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockmark.llm.minimizers import find_minimizer_runs
from dockmark.llm.passage_dedup import remove_repeated_passages
from dockmark.llm.suffix_array import SuffixArray
from tests.llm import brute_force
from tests.llm.corpora import documents, random_text
from tests.support import assert_same_rows, collect_tuples

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abababababab"]), max_size=30
).map(b"".join)


def run_passage_dedup(spark, rows, **options):
    results = collect_tuples(
        remove_repeated_passages(documents(spark, rows), **options)
    )
    return [
        (doc_id, [tuple(span.values()) for span in ranges], content)
        for doc_id, _, ranges, content in results
    ]


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES.filter(len), min_size=1, max_size=5))
def test_suffix_array_matches_sorted_suffixes(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    sorted_suffixes = sorted(suffixes)
    suffix_array = SuffixArray(pa.array(strings))
    assert suffix_array.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    assert suffix_array.common_prefixes().tolist() == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(8, 60), st.integers(8, 60))
def test_equal_windows_share_bucket_and_repeat_only_in_periodic_runs(
    content, window_size, gram_size
):
    starts, bucket_by_window = [], {}
    for bucket, run_start, count, is_periodic in find_minimizer_runs(
        content, window_size, min(gram_size, window_size)
    ).tolist():
        starts += range(run_start, run_start + count)
        windows = {
            content[start : start + window_size]
            for start in range(run_start, run_start + count)
        }
        assert is_periodic or len(windows) == count
        assert {bucket_by_window.setdefault(window, bucket) for window in windows} == {
            bucket
        }
    assert starts == list(range(len(content) - window_size + 1))


@pytest.mark.parametrize(
    ("min_bytes", "segments_per_bucket"), [(100, 2048), (100, 3), (12, 20)]
)
def test_matches_brute_force_window_lookup(spark, min_bytes, segments_per_bucket):
    rng = Random(0)
    passage = random_text(1, 60)
    boundary_passage = "".join(Random(1).choices("0123456789", k=100))
    texts = [
        None,
        "",
        "short",
        "a" * 100,
        "a" * 101,
        "b" * 1000,
        "xyz" * 35,
        "€ü" * 300,
        f"<{boundary_passage}>",
        f"[{boundary_passage}]",
    ]
    texts += [
        f"({boundary_passage[:99]})",
        boundary_passage[:50],
        boundary_passage[50:],
        passage + " and again " + passage,
    ]
    texts += [
        f"{random_text(seed, 20)} {passage[rng.randrange(200) :]} {random_text(seed + 99, 9)}"
        for seed in range(2, 40)
    ]
    texts += ["".join(rng.choices(["ab", "abc", "a" * 30], k=80)) for _ in range(20)]
    texts += [
        random_text(500, 40_000),
        random_text(501, 20_000) + random_text(500, 40_000)[50_000:150_000],
        texts[-1],
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    expected = [
        (doc_id, *result)
        for doc_id, result in brute_force.repeated_passages(
            dict(rows), min_bytes
        ).items()
    ]
    assert_same_rows(
        run_passage_dedup(
            spark, rows, min_bytes=min_bytes, segments_per_bucket=segments_per_bucket
        ),
        expected,
    )


def test_handles_null_and_duplicate_ids(spark):
    text = random_text(1, 40)
    other_text = random_text(2, 40)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, other_text), (None, text)]
    unchanged = ([], text.encode())
    fully_removed = ([(0, len(text.encode()))], b"")
    expected = [
        (1, *unchanged),
        (1, *unchanged),
        (2, *fully_removed),
        (2, *fully_removed),
        (2, [], other_text.encode()),
        (None, *unchanged),
    ]
    assert_same_rows(run_passage_dedup(spark, rows), expected)


def test_handles_empty_input(spark):
    assert run_passage_dedup(spark, []) == []
