from __future__ import annotations

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dockmark.llm.byte_pairs import (
    DEFAULT_VOCABULARY,
    SPLIT_PATTERN,
    BytePairCodec,
    split_into_chunks,
)
from dockmark.llm.vocabulary import get_default_path, read_ranks
from tests.llm.corpora import documents, random_text, make_table
from tests.support import assert_same_rows, collect_tuples

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\x1c",
    "'",
    "'s",
    "ll",
    "a",
    "É",
    "7",
    ".",
    "漢",
    "。",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library(vocabularies):
    ranks = read_ranks(get_default_path(DEFAULT_VOCABULARY))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=40).map("".join),
    st.integers(0, 5),
)
def test_chunking_preserves_regex_matches(text, chunk_chars):
    matches = [
        match
        for chunk in split_into_chunks(text, chunk_chars)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [3, 2**15])
def test_token_ids_match_tiktoken(spark, library, chunk_chars):
    edge_case_text = "".join(
        first + second for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
    )
    rows = [
        (1, None),
        (2, ""),
        (3, edge_case_text),
        (3, edge_case_text),
        (None, "no id"),
        (4, random_text(1, 20_000)),
    ]
    encoded = BytePairCodec(spark, chunk_chars=chunk_chars).encode(
        documents(spark, rows)
    )
    assert_same_rows(
        collect_tuples(encoded),
        [(doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows],
    )


def test_round_trips_long_text_without_safe_split_points(spark, vocabularies):
    rows = list(enumerate([" " * 1_200_000 + "x", "a" * 1_200_000, "漢" * 100_000]))
    decoded = BytePairCodec(spark).round_trip(documents(spark, rows)).drop("token_ids")
    assert sorted(collect_tuples(decoded)) == [
        (doc_id, text.encode()) for doc_id, text in rows
    ]


def test_decode_returns_raw_bytes(spark, library):
    partial_char_tokens = library.encode_ordinary("😀")[:1]
    rows = [
        (1, partial_char_tokens),
        (2, None),
        (3, []),
        (4, [None, *library.encode_ordinary("hi")]),
    ]
    decoded = BytePairCodec(spark).decode(
        make_table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int64()))
    )
    assert_same_rows(
        collect_tuples(decoded),
        [
            (1, library.decode_bytes(partial_char_tokens)),
            (2, b""),
            (3, b""),
            (4, b"hi"),
        ],
    )


def test_round_trips_empty_input(spark, vocabularies):
    assert collect_tuples(BytePairCodec(spark).round_trip(documents(spark, []))) == []
