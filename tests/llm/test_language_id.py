from __future__ import annotations

from collections import Counter
from math import log, prod
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockmark.llm.language_id import fit_language_model
from dockmark.llm.lattice import PieceTrie, Segmentations
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_tuples

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku to na mi".split(),
    "ro": "ro ré sch ung na".split(),
    "zh": list("山水火木金"),
}

TRIE = PieceTrie([b" a", b"ab", b"aba", b"ba", b" abab", b"zzzz", b"x" * 70])
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)))

SHORT_WORDS = [b"ababa", b"b", b"zzz", b"abab"]
# Pieces cross chunk boundaries at every offset, and one piece spans two full chunks.
LONG_WORDS = [
    b"c" * offset + b"ababa" + b"c" * 25 + b"zzzzzz" for offset in range(24, 36)
] + [b"c" * 20 + b"x" * 73]


def generate_text(language: str, seed: int, num_words: int = 12) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def segmentations(data: bytes) -> list[list[int]]:
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(TRIE.pieces) if data.startswith(piece)
    )
    return [
        [first, *rest]
        for first in prefix_ids
        for rest in segmentations(data[len(TRIE.pieces[first]) :])
    ] or [[]]


def run_language_id(spark, model, rows):
    predictions_df = documents(spark, rows).select(
        "doc_id", model.identify(col("text")).alias("found")
    )
    return collect_tuples(
        predictions_df.select("doc_id", "found.language", F.round("found.score", 3))
    )


@pytest.fixture(scope="module")
def model(spark, vocabularies):
    rows = [
        (seed, generate_text(language, seed), language)
        for seed, language in enumerate(list(SYLLABLES) * 60)
    ]
    edge_cases = [
        (900, None, "empty"),
        (901, "123", "digits"),
        (902, "unlabelled", None),
        (None, generate_text("ka", 1), "ka"),
    ]
    return fit_language_model(
        documents(spark, rows + rows[:5] + edge_cases), sample_per_language=40
    )


@pytest.mark.parametrize("words", [SHORT_WORDS, LONG_WORDS + SHORT_WORDS, []])
def test_forward_algorithm_sums_all_segmentations(words):
    expected = [
        log(sum(prod(PROBABILITIES[path]) for path in segmentations(b" " + word)))
        for word in words
    ]
    actual = Segmentations(TRIE, pa.array(words, pa.binary())).log_likelihoods(
        PROBABILITIES[:, None]
    )
    assert actual[:, 0] == pytest.approx(expected)


def test_word_spanning_many_lattices_matches_bytewise_forward_pass():
    length, log_probs = 300_000, np.log(PROBABILITIES)
    byte_log_prob = log_probs[ord("z")]
    piece_log_prob = log_probs[TRIE.pieces.index(b"zzzz")]
    log_alpha = [log_probs[ord(" ")] + byte_log_prob * size for size in range(4)]
    while len(log_alpha) <= length:
        log_alpha.append(
            np.logaddexp(log_alpha[-1] + byte_log_prob, log_alpha[-4] + piece_log_prob)
        )
    lattice = Segmentations(TRIE, pa.array([b"z" * length]))
    assert lattice.log_likelihoods(PROBABILITIES[:, None])[0, 0] == pytest.approx(
        log_alpha[-1], rel=1e-10
    )
    counts = lattice.expected_counts(PROBABILITIES, np.array([1]))
    assert counts @ list(map(len, TRIE.pieces)) == pytest.approx(length + 1)


@pytest.mark.parametrize("word", SHORT_WORDS + LONG_WORDS)
def test_expected_counts_weight_segmentations_by_probability(word):
    paths = segmentations(b" " + word)
    expected = Counter()
    total = sum(prod(PROBABILITIES[path]) for path in paths)
    for path in paths:
        for piece_id in path:
            expected[piece_id] += 3 * prod(PROBABILITIES[path]) / total
    counts = Segmentations(TRIE, pa.array([word])).expected_counts(
        PROBABILITIES, np.array([3])
    )
    assert counts == pytest.approx(
        [expected[piece_id] for piece_id in range(len(counts))]
    )


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 20
    rows = [
        (seed, generate_text(language, seed).upper())
        for seed, language in enumerate(languages, 1000)
    ]
    assert model.languages == tuple(SYLLABLES)
    assert [
        language for _, language, _ in sorted(run_language_id(spark, model, rows))
    ] == languages


def test_classifies_edge_case_texts_without_truncation(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... ½"),
        (None, generate_text("ro", 1)),
        (4, "山水" * 200_000),
        (4, "山水"),
    ]
    rows += [(5, f"{generate_text('ro', 1, 20_000)} {generate_text('ka', 1, 100_000)}")]
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "ro", 1),
        (4, "zh", 1),
        (4, "zh", 1),
        (5, "ka", 1),
    ]
    assert_same_rows(run_language_id(spark, model, rows), expected)


def test_ties_resolve_to_first_language_in_sort_order(spark, vocabularies):
    tied_model = fit_language_model(
        documents(spark, [(1, "same", "b"), (2, "same", "a")]), sample_per_language=None
    )
    assert run_language_id(spark, tied_model, [(1, "same")]) == [(1, "a", 0.5)]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert run_language_id(spark, model, []) == []
    assert run_language_id(
        spark, fit_language_model(documents(spark, [])), [(1, "text")]
    ) == [(1, "und", 0)]
