"""Relational operators that tolerate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from dockmark.workspace import checkpoint

BROADCAST_BYTE_LIMIT = 32 * 2**20

# Estimated size of a narrow row in a hash table, excluding string data.
_BYTES_PER_ROW = 96

# Fraction of rows sampled to plan a range shuffle.
_SAMPLE_FRACTION = 0.002

# Keys with at least this many rows are pruned before a range shuffle.
_HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 10_000

# Target uncompressed bytes per sort task, and the minimum that justifies a task for an idle core.
_TASK_BYTES = 64 * 2**20
_MIN_TASK_BYTES = 4 * 2**20

_TASK_COLUMN = "_gathering_task"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_non_inlined_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters and projections reuse instead of recomputing.

    The optimizer inlines an ordinary column's expression into every filter on it, but does not
    inline generators. The expression is projected first, since a generator falls back to interpreting
    the whole expression if any part of it, such as a lambda, doesn't support codegen.
    """
    return rows.withColumn(name, expr).withColumn(name, explode(array(name)))


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle: every map task
    emits at most ``limit`` rows per key, regardless of input size.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= limit)


def dedup_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    gather_by: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by`` (nulls lowest). Null keys compare equal.

    If ``gather_by`` names one of the keys, the same shuffle also range-partitions the output by that column,
    ready for a partitioned write. The partition count scales with the size of ``rows`` so that each task can
    sort in memory. In that case ``rows`` is read twice, first for sampling, so it should come from storage.
    """
    if gather_by:
        keys = [gather_by, *(key for key in keys if key != gather_by)]
        sample = checkpoint(rows.sample(_SAMPLE_FRACTION, seed=0))
        repartitioned = _repartition_by_sampled_ranges(
            _prune_hot_keys(rows, sample, keys, order_by), sample, keys
        )
        # The keys determine the partition id. Including it tells Spark that no further shuffle is needed.
        return dedup_latest(repartitioned, [*keys, _TASK_COLUMN], order_by).drop(
            _TASK_COLUMN
        )
    return top_per_group(
        rows, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def _repartition_by_sampled_ranges(
    rows: DataFrame, sample: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Range-partition by the first key using ``sample``, avoiding the extra full scan of ``repartitionByRange``.

    Sorted key values get consecutive spans sized by their sampled bytes, and the total is split evenly into partitions.
    The hash of all keys gives a row's offset within its span. All rows of an unsampled value go to one partition.
    """
    spark = rows.sparkSession
    value_hash = xxhash64(keys[0])
    value_sizes = sample.groupBy(value_hash.alias("hash")).agg(
        F.min(keys[0]).alias("value"),
        F.sum(row_bytes(struct("*").cast("string"))).alias("size"),
    )
    histogram = (
        value_sizes.coalesce(1).sortWithinPartitions("value").drop("value").collect()
    )
    hashes = [row["hash"] for row in histogram]
    sizes = [row["size"] for row in histogram]
    columns = {
        "_span_hash": hashes,
        "_span_size": sizes,
        "_span_end": list(accumulate(sizes)),
    }
    spans = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )

    num_partitions = _estimate_task_count(spark, sum(sizes) / _SAMPLE_FRACTION)
    offset = col("_span_end") - 1 - pmod(xxhash64(*keys), col("_span_size"))
    partition_id = coalesce(
        floor(offset / (sum(sizes) // num_partitions + 1)),
        pmod(value_hash, num_partitions),
    ).cast("int")
    spans = broadcast_if_small(spans, len(histogram) * _BYTES_PER_ROW)
    joined = rows.join(spans, value_hash == col("_span_hash"), "left")
    return (
        joined.withColumn(_TASK_COLUMN, partition_id)
        .drop(*columns)
        .repartitionById(num_partitions, _TASK_COLUMN)
    )


def _estimate_task_count(spark: SparkSession, size: float) -> int:
    """Estimate the task count from the uncompressed size in bytes.

    Adaptive execution uses compressed sizes, but repetitive rows take ten times as much space in a sort.
    """
    # Partition sizes are estimates; two tasks per core help balance the load.
    parallel_tasks = min(
        2 * spark.sparkContext.defaultParallelism, math.ceil(size / _MIN_TASK_BYTES)
    )
    return max(math.ceil(size / _TASK_BYTES), parallel_tasks, 1)


def _prune_hot_keys(
    rows: DataFrame, sample: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep only each hot key's latest sampled row and any newer rows, since range partitioning can't split a key.

    This leaves a few hundred rows per hot key regardless of its size, including the latest. Other keys are unaffected.
    """
    key_hash = xxhash64(*keys)
    key_counts = sample.groupBy(key_hash.alias("hash")).count()
    hot_keys = key_counts.where(
        col("count") >= _HOT_KEY_ROWS * _SAMPLE_FRACTION
    ).orderBy(desc("count"))
    if not (hot_hashes := [row["hash"] for row in hot_keys.take(_MAX_HOT_KEYS)]):
        return rows
    latest_sampled = dedup_latest(
        sample.where(key_hash.isin(hot_hashes)), keys, order_by
    )
    # Within structs, nulls are equal to each other and lower than any value.
    key = struct(*keys)
    sort_key = struct(*order_by)
    bounds = broadcast(
        latest_sampled.select(key.alias("_leader_key"), sort_key.alias("_leader_rank"))
    )
    is_superseded = (key == col("_leader_key")) & (sort_key <= col("_leader_rank"))
    return rows.join(bounds, is_superseded, "left_anti").union(latest_sampled)


def number_within_groups(
    rows: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``position`` (1-based, sorted by ``order_by``) and ``group_size`` to every row.

    A window would sort each group in a single task. Instead, a range shuffle splits large groups across
    partitions, rows are numbered within each partition, and the window runs only over per-partition counts.
    """
    partitioned = rows.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    # Range bounds come from a sample, so both consumers below must read the same checkpoint.
    partitioned = checkpoint(
        partitioned.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(key)
    offsets = (
        partitioned.groupBy(key, "_slice")
        .agg(count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            key,
            "_slice",
            (F.sum("_size").over(window.orderBy("_slice")) - col("_last_row")).alias(
                "_shift"
            ),
            F.sum("_size").over(window).alias("group_size"),
        )
    )
    position = (col("_row") + col("_shift")).cast("int").alias("position")
    return partitioned.join(offsets, [key, "_slice"]).select(
        *rows.columns, position, "group_size"
    )


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive execution split skewed keys in ``rows``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on their partitioning. A side that was just grouped by ``keys``
    prevents this. Adding the key hash to the join keys forces a new shuffle on each side.
    Spark still decides whether either side is small enough to broadcast.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_without_broadcast(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`skew_join` as a sort-merge join, for inputs whose size Spark may badly underestimate.

    Spark estimates size from the compressed files, ignoring how many rows each stored row expands into.
    A few megabytes of similar texts could therefore have all their shingles collected on the driver.
    """
    return skew_join(rows, other.hint("merge"), keys)


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number of rows that share each row's ``key``, without shuffling a whole group to one task."""
    sizes = rows.groupBy(key).agg(count("*").alias(name))
    return skew_join(rows, sizes, [key], "left").select(*rows.columns, name)


def row_bytes(*text_cols: str | Column) -> Column:
    """Estimate the size of a row with these string columns and a few numbers. Sum it for :func:`broadcast_if_small`."""
    return sum(
        (zeroifnull(octet_length(text_col)) for text_col in text_cols),
        lit(_BYTES_PER_ROW).cast("long"),
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Broadcast ``rows`` if ``size_bytes`` (None when empty) is within the limit; otherwise add no hint."""
    return broadcast(rows) if (size_bytes or 0) <= BROADCAST_BYTE_LIMIT else rows


def split_by_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], incoming_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into upsert candidates and unaffected rows that can be retained without a shuffle.

    Only key hashes are broadcast. If even those exceed the broadcast limit, all stored rows are candidates.
    """
    if incoming_count * _BYTES_PER_ROW > BROADCAST_BYTE_LIMIT:
        return stored, stored.limit(0)
    hashes = broadcast(incoming.select(xxhash64(*keys).alias("_key_hash")))
    hash_matches = xxhash64(*keys) == col("_key_hash")
    return stored.join(hashes, hash_matches, "left_semi"), stored.join(
        hashes, hash_matches, "left_anti"
    )
