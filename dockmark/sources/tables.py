"""Parquet input tables for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "drop_lines": "line_id bigint, source_file string, arrived_at timestamp, line_text string",
    "station_readings": (
        "seq bigint, id string, barrio string, estado string, slots_libres string, extraction_date date, "
        "_ingest_ts timestamp, _source_file string, _batch_id string"
    ),
    "station_observations": "seq bigint, station_id bigint, observed_at timestamp, estado string, slots_libres string",
    "station_register": "station_id bigint, barrio string, docks int",
    "vault_files": "file_path string, body string, born_at timestamp, saved_at timestamp",
    "vault_commits": "commit_id string, file_path string, committed_at timestamp",
    "vault_changes": "change_seq bigint, file_path string, change_type string, body string, changed_at timestamp",
    "site_pages": (
        "slug string, file_path string, title string, description string, tags array<string>, "
        "links array<string>, page_text string, modified_at timestamp"
    ),
    "search_requests": "search_id bigint, search_text string",
    "graph_requests": "request_id bigint, slug string, max_hops int",
    "pages": "page_id bigint, url string, html string",
}

# A Parquet file up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20

# Minimum bytes per task: parsing this much compressed text outweighs the task startup overhead.
_WORTH_A_TASK = 256 * 2**10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``, using its declared schema, if any, to avoid a schema inference job.

    ``bronze_history`` has no declared schema because its columns depend on the fields in past drops.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the input files of ``df``, from Spark's plan statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame by its first column to parallelize expensive per-row work.

    Large inputs already have multiple splits and are never shuffled.
    """
    size = get_input_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _WORTH_A_TASK
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1 and size <= _ROW_GROUP_BYTES
        else df
    )
