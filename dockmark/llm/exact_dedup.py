"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Spark's shuffle is the first level of partitioning. A partition that doesn't fit in the task's hash table
is recursively partitioned into spill files, with a different hash seed at each level. Equality is always
checked by comparing the full text.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from dockmark.llm.batches import Batches, to_numpy, rebatch_by_bytes
from dockmark.llm.corpus import select_id_and_text
from dockmark.operators.relational import skew_join
from dockmark.shipping import register_module_by_value
from dockmark.sources.task_files import open_folder
from dockmark.workspace import save_table, scratch_folder

register_module_by_value(__name__)

# ``rows`` counts the equal rows a record represents. It is 0 when content is null: another record carries the text.
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "rows": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
    }
)

_NUM_SPILL_FILES = 16
_BYTES_PER_ENTRY = 160

# Capped because buffered texts are rehashed with every batch. Other texts are just shuffled once per batch.
_MAX_BUFFERED_TEXTS = 256


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignore_ascii_case: bool = False,
    table_bytes: int = 64 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find exact duplicates and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    The largest id in each duplicate group is kept. ``text_sha256`` is computed after any case folding.
    ``table_bytes`` limits the text in a task's hash table; a larger text gets a table of its own.

    Null text is treated as empty. Duplicate rows are all counted, and exactly one row per group is kept.
    Null ids have the lowest priority. Other columns are ignored, and empty input returns no rows.

    A map-side combine emits a frequent text only once per task, so a large duplicate group doesn't cause skew.
    """
    contents = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    combine = partial(
        combine_copies, ignore_ascii_case=ignore_ascii_case, table_bytes=table_bytes
    )
    records = contents.mapInArrow(combine, from_arrow_schema(_RECORD_SCHEMA))
    shuffled = records.repartition(
        "digest", when(col("content").isNull(), col("doc_id"))
    )
    with scratch_folder(docs.sparkSession, "spill") as folder:
        deduplicate = partial(
            _deduplicate_partition, spill_folder=folder, table_bytes=table_bytes
        )
        results = save_table(
            shuffled.mapInArrow(deduplicate, from_arrow_schema(_RESULT_SCHEMA))
        )

    is_resolved = col("group_size").isNotNull()
    duplicate_groups = results.where(col("kept") & (col("group_size") > 1)).select(
        "digest", "keep_id", "group_size"
    )
    joined = skew_join(
        results.where(~is_resolved).drop("keep_id", "group_size"),
        duplicate_groups,
        ["digest"],
    )
    all_results = results.where(is_resolved).unionByName(joined)
    return all_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


@dataclass
class _DuplicateGroup:
    content: bytes
    keep_id: int | None = None
    rows: int = 0
    has_keeper: bool = False

    @cached_property
    def digest(self) -> bytes:
        return hashlib.sha256(self.content).digest()

    def add(self, doc_id: int | None, rows: int) -> _DuplicateGroup:
        self.rows += rows
        if doc_id is not None and (self.keep_id is None or doc_id > self.keep_id):
            self.keep_id = doc_id
        return self

    def keeps(self, doc_id: int | None) -> bool:
        """Return True only on the first call where ``doc_id`` equals ``keep_id``."""
        is_kept = doc_id == self.keep_id and not self.has_keeper
        self.has_keeper |= is_kept
        return is_kept


class ContentHashTable:
    """Open-addressing hash table of duplicate groups, with linear probing and a maximum load factor of 0.5."""

    def __init__(self) -> None:
        self._slots: list[_DuplicateGroup | None] = [None] * 64
        self.entries = 0
        self.bytes = 0

    def group_of(self, content: bytes) -> _DuplicateGroup:
        """Return the group that exactly matches ``content``, inserting one if none exists."""
        slot = self._find(content)
        group = self._slots[slot]
        if group is None:
            group = self._slots[slot] = _DuplicateGroup(content)
            self.entries += 1
            self.bytes += len(content) + _BYTES_PER_ENTRY
            if 2 * self.entries > len(self._slots):
                self._grow()
        return group

    def _find(self, content: bytes) -> int:
        slot = xxh3_64_intdigest(content) % len(self._slots)
        while (group := self._slots[slot]) is not None and group.content != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        old_slots, self._slots = self._slots, [None] * (4 * len(self._slots))
        for group in filter(None, old_slots):
            self._slots[self._find(group.content)] = group


def combine_copies(
    batches: Batches, ignore_ascii_case: bool, table_bytes: int
) -> Batches:
    """Combine ``(doc_id, content)`` rows map-side, keeping each text only on the record with the largest id.

    The most frequent texts are buffered and merged with the next batch, so the task emits them only once.
    """
    buffered = pa.RecordBatch.from_pylist([], _RECORD_SCHEMA)
    for batch in rebatch_by_bytes(batches, "content", table_bytes // 4):
        contents = batch["content"].to_pylist()
        records = _to_record_batch(
            ids=buffered["doc_id"].to_pylist() + batch["doc_id"].to_pylist(),
            contents=chain(
                buffered["content"].to_pylist(),
                map(bytes.lower, contents) if ignore_ascii_case else contents,
            ),
            counts=chain(buffered["rows"].to_pylist(), repeat(1)),
        )
        should_buffer = _select_most_frequent(records, table_bytes // 4)
        buffered = records.filter(should_buffer)
        yield records.filter(~should_buffer)
    yield buffered


def _to_record_batch(
    ids: list[int | None], contents: Iterable[bytes], counts: Iterable[int]
) -> pa.RecordBatch:
    table = ContentHashTable()
    groups = [
        table.group_of(content).add(doc_id, rows)
        for doc_id, content, rows in zip(ids, contents, counts)
    ]
    payloads = [
        (group.content, group.rows) if group.keeps(doc_id) else (None, 0)
        for doc_id, group in zip(ids, groups)
    ]
    return pa.record_batch(
        [ids, [group.digest for group in groups], *zip(*payloads)],
        schema=_RECORD_SCHEMA,
    )


def _select_most_frequent(records: pa.RecordBatch, max_bytes: int) -> np.ndarray:
    """Return a mask of the most frequent records that fit in ``max_bytes`` and represent at least two rows each."""
    row_counts = to_numpy(records["rows"])
    sizes = to_numpy(pc.binary_length(records["content"]).fill_null(0))
    order = np.argsort(-row_counts, kind="stable")
    within_limit = np.empty(len(records), bool)
    within_limit[order] = np.cumsum(sizes[order] + _BYTES_PER_ENTRY) <= max_bytes
    within_limit[order[_MAX_BUFFERED_TEXTS:]] = False
    return within_limit & (row_counts > 1)


def _deduplicate_partition(
    batches: Batches, spill_folder: str, table_bytes: int
) -> Batches:
    """Deduplicate a partition in memory, or through spill files if it exceeds ``table_bytes``."""
    batches = iter(batches)
    buffered = []
    buffered_bytes = 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes + _BYTES_PER_ENTRY * len(batch)
        if buffered_bytes > table_bytes:
            break
    else:
        yield from _build_result_batches(buffered, _build_table(buffered, table_bytes))
        return
    storage = open_folder(spill_folder).storage
    attempt_dir = uuid.uuid4().hex
    storage.create_dir(attempt_dir)
    try:
        drained = (buffered.pop() for _ in range(len(buffered)))
        yield from _deduplicate_with_spill(
            chain(drained, batches), storage, f"{attempt_dir}/bucket", 1, table_bytes
        )
    finally:
        storage.delete_dir(attempt_dir)


def _deduplicate_with_spill(
    batches: Batches, storage: fs.FileSystem, prefix: str, level: int, table_bytes: int
) -> Batches:
    for path in _spill(batches, storage, prefix, level):
        table = _build_table(_read_spilled(storage, path), table_bytes)
        if table is None:
            yield from _deduplicate_with_spill(
                _read_spilled(storage, path), storage, path, level + 1, table_bytes
            )
        else:
            yield from _build_result_batches(_read_spilled(storage, path), table)
        storage.delete_file(path)


def _spill(
    batches: Batches, storage: fs.FileSystem, prefix: str, level: int
) -> list[str]:
    """Hash-partition records into spill files, using ``level`` as the seed, and return the paths written."""
    writers = {}
    with ExitStack() as stack:
        for batch in batches:
            hashes = (
                xxh3_64_intdigest(content or b"", level)
                for content in batch["content"].to_pylist()
            )
            buckets = np.fromiter(hashes, np.uint64) % _NUM_SPILL_FILES
            for bucket in np.unique(buckets):
                path = f"{prefix}-{bucket}"
                if path not in writers:
                    stream = stack.enter_context(storage.open_output_stream(path))
                    writers[path] = stack.enter_context(
                        pa.ipc.new_stream(stream, batch.schema)
                    )
                writers[path].write_batch(batch.filter(buckets == bucket))
    return list(writers)


def _read_spilled(storage: fs.FileSystem, path: str) -> Batches:
    with storage.open_input_stream(path) as stream:
        yield from pa.ipc.open_stream(stream)


def _build_table(
    batches: Iterable[pa.RecordBatch], table_bytes: int
) -> ContentHashTable | None:
    """Build a hash table of duplicate groups, or return None if multiple distinct texts exceed ``table_bytes``."""
    table = ContentHashTable()
    for batch in batches:
        for doc_id, content, rows in zip(
            *(batch[name].to_pylist() for name in ("doc_id", "content", "rows"))
        ):
            if content is not None:
                table.group_of(content).add(doc_id, rows)
            if table.bytes > table_bytes and table.entries > 1:
                return None
    return table


def _build_result_batches(
    batches: Iterable[pa.RecordBatch], table: ContentHashTable
) -> Batches:
    def resolve_record(doc_id: int | None, content: bytes | None) -> tuple:
        if content is None:
            return None, None, False
        group = table.group_of(content)
        return group.keep_id, group.rows, group.keeps(doc_id)

    for batch in filter(len, batches):
        results = map(
            resolve_record, batch["doc_id"].to_pylist(), batch["content"].to_pylist()
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["digest"], *zip(*results)], schema=_RESULT_SCHEMA
        )
