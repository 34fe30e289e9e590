"""Language identification with one unigram model per language over a fixed vocabulary.

A text's likelihood under a language is summed over all segmentations of its words into subword pieces,
using the forward algorithm. Piece probabilities are fitted by expectation maximisation
over the same lattices (Kudo, 2018); the vocabulary itself is never changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from dockmark.llm.batches import (
    Batches,
    to_numpy,
    lengths_to_offsets,
    rebatch_by_bytes,
    split_words,
)
from dockmark.llm.corpus import column, select_id_and_text
from dockmark.llm.lattice import MIN_PROBABILITY, PieceTrie, Segmentations
from dockmark.llm.vocabulary import get_default_path, read_ranks
from dockmark.shipping import broadcast_with_code, register_module_by_value
from dockmark.workspace import save_table, scratch_folder

register_module_by_value(__name__)

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Limits the size of the broadcast model, which stores a probability per language and piece.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 1e-3

_BATCH_BYTES = 8 * 2**20

# Scoring stores one value per word and language, so the batch size is scaled down above this many languages.
_LANGUAGES_PER_FULL_BATCH = 8


@dataclass(frozen=True)
class LanguageModel:
    """Fitted unigram models. ``probabilities`` has one row per piece in ``trie`` and one column per language."""

    languages: tuple[str, ...]
    trie: Broadcast[PieceTrie]
    probabilities: Broadcast[np.ndarray]

    def identify(self, text: Column) -> Column:
        """Return ``struct(language, score)``: the most likely language of the whole text and its posterior probability.

        The prior is uniform, and ties go to the first language in code point order. The result is ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages.
        The result depends only on ``text``, so duplicate rows get the same result and other columns have no effect.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        batch_bytes = min(
            _BATCH_BYTES,
            _BATCH_BYTES * _LANGUAGES_PER_FULL_BATCH // len(self.languages),
        )

        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = rebatch_by_bytes(
                    [pa.record_batch({"text": texts})], "text", batch_bytes
                )
                yield pa.concat_arrays(
                    [self._classify(chunk["text"]) for chunk in chunks]
                )

        return arrow_udf(classify, "language string, score double")(
            when(has_letter(text), text).otherwise("")
        )

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        words, word_indices, word_counts = split_words(texts)
        word_log_probs = Segmentations(self.trie.value, words).log_likelihoods(
            self.probabilities.value
        )
        has_words = word_counts > 0
        start_offsets = lengths_to_offsets(word_counts)[:-1][has_words]
        text_log_probs = np.zeros((len(self.languages), len(texts)))
        for text_scores, word_scores in zip(
            text_log_probs, np.ascontiguousarray(word_log_probs.T)
        ):
            text_scores[has_words] = np.add.reduceat(
                word_scores.take(word_indices), start_offsets
            )
        posterior = 1 / np.exp(text_log_probs - text_log_probs.max(axis=0)).sum(axis=0)
        label_indices = np.where(
            has_words, text_log_probs.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(posterior * has_words)], ["language", "score"]
        )


def has_letter(text: Column) -> Column:
    """Return whether ``text`` contains a Unicode letter, or false if it is null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def fit_language_model(
    docs: DataFrame,
    *,
    vocabulary_file: str | Path | None = None,
    sample_per_language: int | None = 2000,
    iterations: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit a model to the labelled rows of ``docs``.

    Training uses a deterministic sample of about ``sample_per_language`` whole documents per language, or
    all documents if that is None. Ids are used only for sampling. Rows with no label or no letters are
    ignored, duplicate rows are all counted, and input with no valid rows produces a model with no languages.
    """
    spark = docs.sparkSession
    broadcast = partial(broadcast_with_code, spark)
    trie = broadcast(
        PieceTrie(
            list(read_ranks(vocabulary_file or get_default_path(DEFAULT_VOCABULARY)))
        )
    )
    labelled = select_id_and_text(
        docs, id_col, text_col, column(language_col).cast("string").alias("language")
    )
    examples = _sample_by_language(
        labelled.where(col("language").isNotNull()), sample_per_language
    )
    word_counts = examples.where(has_letter(col("text"))).mapInArrow(
        _count_words, "language string, word binary, n long"
    )
    word_counts = word_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    with scratch_folder(spark, "words") as folder:
        # Sort so that each batch forms one lattice of words of similar length.
        sorted_counts = save_table(
            word_counts.sortWithinPartitions("language", length("word")),
            f"{folder}/counts",
        )
        languages = tuple(
            sorted(
                row.language
                for row in sorted_counts.select("language").distinct().collect()
            )
        )
        shape = (len(trie.value.pieces), len(languages))
        model = LanguageModel(languages, trie, broadcast(np.full(shape, 1 / shape[0])))
        for _ in range(iterations if languages else 0):
            model = LanguageModel(
                languages, trie, broadcast(_reestimate(sorted_counts, model))
            )
    return model


def _sample_by_language(
    labelled: DataFrame, sample_per_language: int | None
) -> DataFrame:
    doc_counts = dict(labelled.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if sample_per_language is None or not doc_counts:
        return labelled
    doc_count = map_from_arrays(lit(list(doc_counts)), lit(list(doc_counts.values())))[
        col("language")
    ]
    return labelled.where(
        pmod(xxhash64("doc_id", octet_length("text")), doc_count) < sample_per_language
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        for language, rows in _group_by_language(batch):
            words, word_indices, _ = split_words(rows["text"])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(words)),
                    "word": words,
                    "n": np.bincount(word_indices),
                }
            )


def _reestimate(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one expectation maximisation step. Only one sum per language and piece is collected to the driver."""
    partial_sums = word_counts.mapInArrow(
        partial(_compute_expected_counts, model=model),
        "piece long, language long, n double",
    )
    sums = (
        partial_sums.groupBy("piece", "language").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros_like(model.probabilities.value)
    counts[to_numpy(sums["piece"]), to_numpy(sums["language"])] = to_numpy(sums["n"])
    return np.maximum(
        (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts),
        MIN_PROBABILITY,
    )


def _compute_expected_counts(batches: Batches, model: LanguageModel) -> Batches:
    counts = np.zeros_like(model.probabilities.value)
    for batch in batches:
        for language, rows in _group_by_language(batch):
            lang_index = model.languages.index(language)
            lattice = Segmentations(model.trie.value, rows["word"])
            counts[:, lang_index] += lattice.expected_counts(
                model.probabilities.value[:, lang_index], to_numpy(rows["n"])
            )
    piece_indices, lang_indices = np.nonzero(counts)
    yield pa.record_batch(
        {
            "piece": piece_indices,
            "language": lang_indices,
            "n": counts[piece_indices, lang_indices],
        }
    )
