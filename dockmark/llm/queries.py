"""Predefined queries that apply each corpus operator to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from dockmark.llm.archive_reader import read_archives, resolve_revisits
from dockmark.llm.archive_writer import write_archives
from dockmark.llm.byte_pairs import BytePairCodec
from dockmark.llm.embedding_dedup import find_similar_vectors
from dockmark.llm.exact_dedup import find_exact_duplicates
from dockmark.llm.language_id import fit_language_model
from dockmark.llm.line_dedup import remove_common_lines
from dockmark.llm.mixing import mix_sources
from dockmark.llm.near_dedup import find_near_duplicates
from dockmark.llm.passage_dedup import remove_repeated_passages
from dockmark.queries.clock import RUN_TIME
from dockmark.sources.tables import repartition_if_small, read_table
from dockmark.workspace import new_work_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents (doc_id, text, lang, source, n_chars)``, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's links and connected component within its label, at cosine similarity >= 0.93."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, label_col="label"
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters shared by 3+ documents, keeping them in one, and summarize each document."""
    cleaned = remove_common_lines(
        read_documents(spark, data_dir), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every page through ZIP-packaged WARC files, storing duplicate payloads as revisit records."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    manifest = write_archives(
        pages, new_work_folder(spark, "archives"), RUN_TIME, min_revisit_bytes=100
    )
    return resolve_revisits(read_archives(manifest)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data mix 1.5 times the corpus size, cycling through source weights 5, 2 and 1, capped at two epochs."""
    return mix_sources(
        read_documents(spark, data_dir), (5, 2, 1), budget_ratio=1.5, max_epochs=2
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 100 bytes that occur earlier in the corpus, and summarize each document."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("content")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("content", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the one to keep in each group."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), ignore_ascii_case=True
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking those that share at least 85% of their 3-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    return (
        BytePairCodec(spark)
        .round_trip(read_documents(spark, data_dir))
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~_is_held_out()))
    return docs.select("doc_id", model.identify(col("text")).alias("found")).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
