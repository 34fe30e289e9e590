"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

A planning stage reads only each package's ZIP directory and indexes, and groups its records into byte ranges.
The ranges are repartitioned across the cluster, so many tasks can read a large package in parallel.
"""

from __future__ import annotations

import gzip
import re
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from dockmark.llm.batches import Batches, run_start_mask
from dockmark.llm.warc import GZIP_MAGIC, RECORD_SCHEMA, parse_index_line, parse_record
from dockmark.llm.zip_directory import DEFLATED, STORED, Member, list_members
from dockmark.operators.relational import skew_join, get_shuffle_partitions
from dockmark.shipping import register_module_by_value
from dockmark.sources.files import escape_glob
from dockmark.sources.task_files import open_folder
from dockmark.workspace import save_table

register_module_by_value(__name__)

_INDEX_NAME = re.compile(r"indexes/.+\.cdxj?(\.gz)?")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` file under ``folder``, for collections without a manifest."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder)).select("path")


def read_archives(archives_df: DataFrame, *, range_bytes: int = 4 * 2**20) -> DataFrame:
    """Read every indexed record from the packages in the ``path`` column, using ``warc.RECORD_SCHEMA``.

    Revisit records have empty payloads; use :func:`resolve_revisits` to look up the originals. Null paths are
    skipped, and duplicate paths are read once per occurrence. To avoid silent data loss, the job fails and
    reports the path if a package is corrupt, has no index or applies ZIP compression to its WARC files.
    """
    paths_df = archives_df.select("path").dropna()
    num_partitions = get_shuffle_partitions(archives_df)
    ranges_df = paths_df.repartition(num_partitions, "path").mapInArrow(
        partial(_plan_ranges, range_bytes=range_bytes),
        "path string, starts array<long>, ends array<long>",
    )
    return ranges_df.repartition(num_partitions, "path", col("starts")[0]).mapInArrow(
        _read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` for every record.

    Size and SHA-256 are computed from the actual payload. Revisits use the payload of the original response,
    with its page ID in ``refers_to``. All three are null if that response is missing from the input.
    """
    payload_cols = [
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    metadata_df = save_table(
        records_df.select(
            "page_id",
            "url",
            "record_type",
            "record_id",
            "refers_to_record",
            *payload_cols,
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses_df = metadata_df.where(~is_revisit)
    original = F.min(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("original")
    originals_df = responses_df.groupBy(col("record_id").alias("refers_to_record")).agg(
        original
    )
    revisits_df = metadata_df.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_df = skew_join(
        revisits_df, originals_df, ["refers_to_record"], "left"
    ).select("*", "original.*")
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    return (
        responses_df.withColumn("refers_to", lit(None).cast("long"))
        .select(columns)
        .union(resolved_df.select(columns))
    )


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    folder, _, name = path.rpartition("/")
    with open_folder(folder).storage.open_input_file(name) as package:
        try:
            yield package
        except (ValueError, LookupError, zlib.error) as error:
            raise ValueError(f"Can't read {path}: {error}") from error


def _plan_ranges(batches: Batches, range_bytes: int) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_package(path) as package:
            offsets = _read_record_offsets(package)
        for chunk in np.split(
            offsets, np.flatnonzero(run_start_mask(offsets[:, 0] // range_bytes))
        )[1:]:
            yield pa.record_batch(
                {"path": [path], "starts": [chunk[:, 0]], "ends": [chunk[:, 1]]}
            )


def _read_record_offsets(package: pa.NativeFile) -> np.ndarray:
    """Return the sorted, distinct ``(start, end)`` byte offsets of all indexed records within the package."""
    members = list(list_members(package.read_at, package.size()))
    warcs = {
        member.name.removeprefix("archive/"): member
        for member in members
        if member.name.startswith("archive/")
    }
    indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
    if not indexes:
        raise ValueError("The package has no index")
    record_offsets = array("q")
    for name, offset, length in (
        entry for index in indexes for entry in _read_index_entries(package, index)
    ):
        warc = warcs[name]
        if warc.method != STORED or not 0 <= offset <= offset + length <= warc.size:
            raise ValueError(
                f"{name} isn't stored as it is, or is shorter than the index says"
            )
        record_offsets.extend((warc.offset + offset, warc.offset + offset + length))
    return np.unique(np.frombuffer(record_offsets, np.int64).reshape(-1, 2), axis=0)


def _read_index_entries(
    package: pa.NativeFile, index: Member
) -> Iterator[tuple[str, int, int]]:
    data = package.read_at(index.size, index.offset)
    if index.method == DEFLATED:
        data = zlib.decompress(data, -zlib.MAX_WBITS)
    lines = gzip.open(BytesIO(data)) if data.startswith(GZIP_MAGIC) else BytesIO(data)
    return (
        parse_index_line(line)
        for line in lines
        if line.strip() and not line.startswith(b"!")
    )


def _read_ranges(batches: Batches) -> Batches:
    for path, starts, ends in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with _open_package(path) as package:
            base_offset = starts[0]
            data = package.read_at(max(ends) - base_offset, base_offset)
            records = [
                parse_record(data[start - base_offset : end - base_offset])
                for start, end in zip(starts, ends)
            ]
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
