"""Write pages as WARC records in ZIP packages (WACZ), deduplicating payloads."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial
from io import BufferedWriter
from itertools import chain
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    regexp_replace,
    sha2,
    when,
)

from dockmark.llm.batches import Batches, rebatch_by_bytes
from dockmark.llm.corpus import column, text_or_empty
from dockmark.llm.warc import format_index_line, format_record
from dockmark.operators.relational import skew_join
from dockmark.shipping import register_module_by_value
from dockmark.sources import files
from dockmark.sources.task_files import open_folder
from dockmark.workspace import save_table

register_module_by_value(__name__)

MANIFEST = "manifest"

_WARC_NAME = "data.warc.gz"
_BUFFER_BYTES = 2**20

# Cap the record count because each package's index is sorted in memory.
_RECORDS_PER_PACKAGE = 200_000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    package_bytes: int = 2**30,
    compression_level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row into a new ``folder`` and return the manifest ``(path, records)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as
    a response and the rest as revisits of it. Each task attempt uses unique file names, and only successful
    attempts are recorded in the manifest at ``folder/manifest``. Read only the packages listed there.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Duplicate rows
    produce identical records. A row with a null ID is always a response and is never referenced by a revisit.
    Pages larger than ``package_bytes`` are not split, other columns are ignored, and empty input produces
    no packages.
    """
    folder = files.qualify_path(pages.sparkSession, folder)
    files.make_folder(pages.sparkSession, folder)
    payloads_df = pages.select(
        column(id_col).cast("long").alias("page_id"),
        coalesce(nullif(text_or_empty(url_col), lit("")), lit("about:blank")).alias(
            "url"
        ),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    is_revisit = col("original").isNotNull()
    records_df = payloads_df.join(
        _find_revisits(payloads_df, min_revisit_bytes), ["page_id", "digest"], "left"
    ).select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _make_record_id("page_id").alias("record_id"),
        when(is_revisit, _make_record_id("original")).alias("refers_to_record"),
        concat(lit("sha256:"), "digest").alias("stated_digest"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    write_partition = partial(
        _write_packages,
        folder=folder,
        package_bytes=package_bytes,
        level=compression_level,
    )
    return save_table(
        records_df.mapInArrow(write_partition, "path string, records long"),
        f"{folder}/{MANIFEST}",
    )


def _find_revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, digest, original)`` for pages that duplicate the payload of a page with a smaller ID.

    Payloads are compared by digest, so they are never shuffled.
    """
    digests_df = save_table(
        payloads_df.where(length("payload") >= min_bytes).select("page_id", "digest")
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    matched_df = skew_join(
        digests_df, originals_df.where(col("pages") > 1).drop("pages"), ["digest"]
    )
    return matched_df.where(col("page_id") > col("original")).distinct()


def _make_record_id(id_col: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", id_col, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_packages(
    batches: Batches, folder: str, package_bytes: int, level: int
) -> Batches:
    storage = open_folder(folder).storage
    records = (
        record
        for batch in rebatch_by_bytes(batches, "payload", _BUFFER_BYTES)
        for record in batch.to_pylist()
    )
    for first_record in records:
        name = f"{uuid.uuid4().hex}.wacz"
        with BufferedWriter(storage.open_output_stream(name), _BUFFER_BYTES) as stream:
            record_count = _write_package(
                stream, chain([first_record], records), package_bytes, level
            )
        yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [record_count]})


def _write_package(
    stream: BinaryIO, records: Iterable[dict[str, Any]], package_bytes: int, level: int
) -> int:
    """Write records until the package reaches its size or record limit, and return the number written."""
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with zipfile.ZipFile(
        stream, "w", zipfile.ZIP_DEFLATED, compresslevel=level
    ) as package:
        # Store the WARC file without ZIP compression so its records can be read directly by offset.
        with package.open(
            zipfile.ZipInfo(f"archive/{_WARC_NAME}"), "w", force_zip64=True
        ) as warc:
            for record in records:
                data = format_record(record, level)
                index_lines.append(
                    format_index_line(record, _WARC_NAME, size, len(data))
                )
                digest.update(data)
                size += warc.write(data)
                if size >= package_bytes or len(index_lines) == _RECORDS_PER_PACKAGE:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index)
        resources = [
            _build_resource_entry(f"archive/{_WARC_NAME}", size, digest.hexdigest()),
            _build_resource_entry(
                "indexes/index.cdxj", len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _build_resource_entry(path: str, size: int, sha256: str) -> dict[str, Any]:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }
