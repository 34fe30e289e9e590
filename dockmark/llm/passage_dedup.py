"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A single suffix array would require the whole corpus on one machine. Instead, texts are split into overlapping
segments whose windows share a minimizer, so identical windows always land in the same bucket.
A segment whose minimizer occurs only once contains no repeats, so its bytes are never shuffled. The rest are
partitioned by bucket, and suffix arrays over whole buckets find every occurrence of a window after the first.

Skewed buckets that are too large for one task are deduplicated, keeping the earliest copy of each segment. The
remaining segments are split again with longer n-grams, which separate the different contexts of a common phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dockmark.llm.batches import (
    Batches,
    to_list_array,
    split_batch_at,
    to_numpy,
    lengths_to_offsets,
    rebatch_by_bytes,
    run_start_mask,
    rebatch_by_key,
)
from dockmark.llm.corpus import select_id_and_text
from dockmark.llm.minimizers import MIN_WINDOW_BYTES, gram_lengths, find_minimizer_runs
from dockmark.llm.suffix_array import SuffixArray
from dockmark.operators.relational import skew_join, top_per_group
from dockmark.shipping import register_module_by_value
from dockmark.workspace import (
    releasing_shuffles,
    save_with_metrics,
    save_table,
    scratch_folder,
)

register_module_by_value(__name__)

_DOCUMENT_KEY = ["doc_id", "version"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]

# A chunk (or piece) is a slice of a document's ``content`` at ``offset``. A run is ``windows`` consecutive windows
# from ``start``. A segment is a run plus its bytes; null content marks a segment already known to be a duplicate.
_CHUNK_KEY = [*_DOCUMENT_KEY, "offset"]
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "start": pa.int64(),
        "windows": pa.int64(),
    }
)
_BUCKET_SCHEMA = pa.schema({"bucket": pa.int64(), "loops": pa.bool_()})
_PIECE_RUN_SCHEMA = pa.schema([*_RUN_SCHEMA, *_BUCKET_SCHEMA, ("offset", pa.int64())])
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RUN_SCHEMA,
        *_BUCKET_SCHEMA,
        ("is_crowded", pa.bool_()),
        ("content", pa.binary()),
    ]
)

_BATCH_BYTES = 4 * 2**20
_SUFFIX_ARRAY_BYTES = 2**18


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    segments_per_bucket: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages, returning ``(doc_id, n_bytes, removed, content)`` for every input row.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also starts earlier in the input: in a
    document with a smaller id, or earlier in the same one. Matches never span documents. ``removed`` lists the merged
    byte ranges ``(start, end)``. The remaining ``content`` is binary because a range may split a character. The result
    is exact and independent of ``segments_per_bucket``, which limits the bucket size one suffix array must handle.

    Null text is treated as empty. Duplicate rows count as one document and each receives its result. Different texts
    with the same id are ordered by hash. Rows with a null id are not compared and are returned unchanged. Long texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    spark = docs.sparkSession
    contents = select_id_and_text(docs, id_col, text_col).select(
        "doc_id",
        F.hash("text").alias("version"),
        col("text").cast("binary").alias("content"),
    )
    chunks = contents.dropna(subset="doc_id").withColumn("offset", lit(0).cast("long"))
    with releasing_shuffles(spark), scratch_folder(spark, "segments") as folder:
        repeats = save_table(
            _find_repeated_runs(chunks, min_bytes, segments_per_bucket, folder)
        )
    byte_range = struct(
        "start", (col("start") + col("windows") + min_bytes - 1).alias("end")
    )
    ranges = repeats.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(byte_range)).alias("ranges")
    )
    return contents.join(ranges, _DOCUMENT_KEY, "left").mapInArrow(
        _remove_ranges,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, content binary",
    )


def _find_repeated_runs(
    chunks: DataFrame, window: int, segments_per_bucket: int, folder: str
) -> DataFrame:
    """Return the runs of windows that also occur earlier in the corpus."""
    segment_dfs, duplicate_dfs = [], []
    has_content = col("content").isNotNull()
    is_skewed = col("is_crowded")
    for gram in gram_lengths(window):
        chunks_with_runs = chunks.join(
            _find_runs_in_shared_buckets(chunks, window, gram, segments_per_bucket),
            _CHUNK_KEY,
        )
        segments, metrics = save_with_metrics(
            chunks_with_runs.mapInArrow(
                partial(_extract_segments, window=window),
                from_arrow_schema(_SEGMENT_SCHEMA),
            ),
            partial(save_table, folder=f"{folder}/{gram}"),
            crowded=count_if(is_skewed),
        )
        segment_dfs.append(segments.where(has_content & ~is_skewed))
        duplicate_dfs.append(segments.where(~has_content).select(_RUN_SCHEMA.names))
        if not metrics["crowded"]:
            break
        skewed = segments.where(has_content & is_skewed)
        earliest = save_table(
            top_per_group(skewed, ["content"], list(map(col, _POSITION_KEY)), 1),
            f"{folder}/{gram}-rest",
        )
        duplicate_dfs.append(
            skewed.select(_RUN_SCHEMA.names).join(earliest, _POSITION_KEY, "left_anti")
        )
        chunks = earliest.select(
            *_DOCUMENT_KEY, "content", col("start").alias("offset")
        )
    by_bucket = (
        reduce(DataFrame.union, segment_dfs)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    repeats = by_bucket.mapInArrow(
        partial(_find_repeats, window=window), from_arrow_schema(_RUN_SCHEMA)
    )
    return reduce(DataFrame.union, duplicate_dfs, repeats)


def _find_runs_in_shared_buckets(
    chunks: DataFrame, window: int, gram: int, segments_per_bucket: int
) -> DataFrame:
    """For each chunk, collect the runs whose minimizer occurs more than once across all chunks."""
    with scratch_folder(chunks.sparkSession, "minimizers") as folder:
        runs = chunks.mapInArrow(
            partial(_list_runs, window=window, gram=gram),
            from_arrow_schema(_PIECE_RUN_SCHEMA),
        )
        runs = save_table(runs, f"{folder}/runs")
        bucket_sizes = runs.groupBy("bucket").agg(
            (count("*") + count_if("loops")).alias("size")
        )
        shared_runs = skew_join(runs, bucket_sizes.where(col("size") > 1), ["bucket"])
        run = struct(
            "start",
            "windows",
            "bucket",
            "loops",
            (col("size") > segments_per_bucket).alias("is_crowded"),
        )
        return save_table(
            shared_runs.groupBy(*_CHUNK_KEY).agg(collect_set(run).alias("runs"))
        )


def _list_runs(batches: Batches, window: int, gram: int) -> Batches:
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES):
        runs = [
            find_minimizer_runs(content, window, gram)
            for content in batch["content"].to_pylist()
        ]
        *doc_key_cols, offsets = (
            batch.select(_CHUNK_KEY)
            .take(np.repeat(np.arange(len(batch)), list(map(len, runs))))
            .columns
        )
        buckets, starts, window_counts, loops = np.concatenate(runs).T
        columns = [
            *doc_key_cols,
            starts + to_numpy(offsets),
            window_counts,
            buckets,
            loops > 0,
            offsets,
        ]
        yield pa.record_batch(columns, schema=_PIECE_RUN_SCHEMA)


def _extract_segments(batches: Batches, window: int) -> Batches:
    """Extract each run's segment. Duplicates within a batch get null content to avoid writing and shuffling it."""
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES):
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        row_indices = _owners(batch["runs"])
        contents, starts = (
            batch["content"].to_pylist(),
            to_numpy(runs["start"]) - to_numpy(batch["offset"])[row_indices],
        )
        bounds = np.transpose(
            [row_indices, starts, starts + to_numpy(runs["windows"]) + window - 1]
        ).tolist()
        slices = [contents[row][start:end] for row, start, end in bounds]
        segments = pa.record_batch(
            [
                *batch.select(_DOCUMENT_KEY).take(row_indices).columns,
                *runs.columns,
                slices,
            ],
            schema=_SEGMENT_SCHEMA,
        )
        unique_segments, duplicates = _split_duplicate_segments(segments)
        yield unique_segments
        yield duplicates.drop_columns("content").append_column(
            "content", pa.nulls(len(duplicates), pa.binary())
        )


def _owners(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), to_numpy(lists.value_lengths().fill_null(0))
    )


def _find_repeats(batches: Batches, window: int) -> Batches:
    """Find repeats in segments sorted by bucket. Duplicates and segments that cannot repeat skip the suffix sort."""
    for batch in rebatch_by_key(batches, "bucket"):
        segments, duplicates = _split_duplicate_segments(batch)
        yield duplicates.select(_RUN_SCHEMA.names)
        is_bucket_start = run_start_mask(to_numpy(segments["bucket"]))
        may_repeat = ~(is_bucket_start & np.roll(is_bucket_start, -1)) | to_numpy(
            segments["loops"]
        )
        for block in _group_buckets_into_blocks(segments.filter(may_repeat)):
            yield _find_repeats_in_block(
                block.sort_by([(name, "ascending") for name in _POSITION_KEY]), window
            )


def _split_duplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest segment per distinct content, in order of first appearance, and the later duplicates."""
    content_ids = to_numpy(segments["content"].dictionary_encode().indices)
    keys = [content_ids, *(to_numpy(segments[name]) for name in _POSITION_KEY)]
    order = np.lexsort(keys[::-1])
    order = order[run_start_mask(*(key[order] for key in keys))]
    is_first = run_start_mask(content_ids[order])
    return segments.take(order[is_first]), segments.take(order[~is_first])


def _group_buckets_into_blocks(segments: pa.RecordBatch) -> Batches:
    is_bucket_start = run_start_mask(to_numpy(segments["bucket"]))
    byte_offsets = lengths_to_offsets(to_numpy(pc.binary_length(segments["content"])))[
        :-1
    ]
    return split_batch_at(
        segments,
        run_start_mask(
            np.maximum.accumulate(byte_offsets * is_bucket_start) // _SUFFIX_ARRAY_BYTES
        ),
    )


def _find_repeats_in_block(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find repeated runs in one block. Segments must be sorted so that block order matches corpus order."""
    suffix_array = SuffixArray(segments["content"])
    positions = suffix_array.later_repeats(window)
    offsets = lengths_to_offsets(suffix_array.lengths)
    run_starts = np.flatnonzero(run_start_mask(positions - np.arange(len(positions))))
    row_indices = np.searchsorted(offsets, positions[run_starts], side="right") - 1
    starts = (
        to_numpy(segments["start"])[row_indices]
        + positions[run_starts]
        - offsets[row_indices]
    )
    window_counts = np.diff(run_starts, append=len(positions))
    return pa.record_batch(
        [
            *segments.select(_DOCUMENT_KEY).take(row_indices).columns,
            starts,
            window_counts,
        ],
        schema=_RUN_SCHEMA,
    )


def _remove_ranges(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES):
        removed = _merge_ranges(batch["ranges"])
        deduplicated = map(
            b"".join,
            map(
                _iter_bytes_outside_ranges,
                batch["content"].to_pylist(),
                removed.to_pylist(),
            ),
        )
        sizes = pc.binary_length(batch["content"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": removed,
                "content": list(deduplicated),
            }
        )


def _merge_ranges(ranges: pa.ListArray) -> pa.ListArray:
    """Merge adjacent or overlapping ranges in each row's sorted list. Null becomes an empty list."""
    row_indices = _owners(ranges)
    flat_ranges = ranges.flatten()
    # Shift each row into its own value range so that one cumulative maximum handles all rows.
    shift = row_indices << 32
    starts = to_numpy(flat_ranges.field("start")) + shift
    max_ends = np.maximum.accumulate(to_numpy(flat_ranges.field("end")) + shift)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    is_range_end = np.roll(is_range_start, -1)
    merged = pa.StructArray.from_arrays(
        [(starts - shift)[is_range_start], (max_ends - shift)[is_range_end]],
        ["start", "end"],
    )
    return to_list_array(
        merged, np.bincount(row_indices[is_range_start], minlength=len(ranges))
    )


def _iter_bytes_outside_ranges(
    content: bytes, ranges: list[dict[str, int]]
) -> Iterator[bytes]:
    position = 0
    for byte_range in ranges:
        yield content[position : byte_range["start"]]
        position = byte_range["end"]
    yield content[position:]
