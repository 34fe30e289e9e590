"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` and preserve its schema.
Each id, including null, identifies one document: from the second stage on, rows that share an id are
deduplicated to one representative row. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, size

from dockmark.llm.byte_pairs import BytePairCodec
from dockmark.llm.corpus import join_decisions
from dockmark.llm.exact_dedup import find_exact_duplicates
from dockmark.llm.language_id import fit_language_model, has_letter
from dockmark.llm.mixing import mix_sources
from dockmark.llm.near_dedup import find_near_duplicates
from dockmark.llm.queries import read_documents
from dockmark.workspace import new_work_folder, releasing_shuffles, save_table

MIN_LANGUAGE_SCORE = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the ``lang`` column. If no row is labeled, only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    text = col("text")
    return docs.where(
        model.identify(text)["score"] >= MIN_LANGUAGE_SCORE
        if model.languages
        else has_letter(text)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id."""
    return _filter_kept_documents(
        docs, find_exact_duplicates(docs, ignore_ascii_case=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster."""
    return _filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting zero, one or two copies of each document."""
    return join_decisions(
        docs,
        mix_sources(
            docs, SOURCE_WEIGHTS, budget_ratio=BUDGET_RATIO, max_epochs=MAX_EPOCHS
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids, decoded_sha256)`` per row. The digest matches that of the input text."""
    return (
        BytePairCodec(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            "token_ids",
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def _filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return join_decisions(docs, decisions.where("kept").withColumn("copies", lit(1)))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = save_table(result, new_work_folder(spark, name))
    return docs
