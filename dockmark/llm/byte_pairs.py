"""Byte-level BPE encoding and decoding with tiktoken."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col

from dockmark.llm.batches import Batches, to_list_array, to_numpy, rebatch_by_bytes
from dockmark.llm.corpus import column, select_id_and_text
from dockmark.llm.vocabulary import get_default_path, read_ranks
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the vocabulary was trained with. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that always end a SPLIT_PATTERN match, regardless of context: non-whitespace before
# whitespace, a letter before a digit or punctuation, and a CJK ideograph before CJK punctuation.
_CHUNK_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[A-Za-z](?=[!-@])|[一-龥](?=[、。，])")

_BATCH_BYTES = 2**20


class BytePairCodec:
    """Encodes text to token ids and decodes it back, without special tokens.

    The rank file is read on the driver and broadcast, so executors don't need a copy.
    Rows are processed independently without a shuffle: null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | Path | None = None,
        chunk_chars: int = 2**15,
    ):
        ranks = spark.sparkContext.broadcast(
            read_ranks(rank_file or get_default_path(DEFAULT_VOCABULARY))
        )
        self._encode = partial(_encode_batches, ranks=ranks, chunk_chars=chunk_chars)
        self._decode = partial(_decode_batches, ranks=ranks)

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Tokenize each document and return ``(doc_id, token_ids)``.

        Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Text longer
        than ``chunk_chars`` is encoded in chunks, split at boundaries that don't affect tokenization.
        """
        return _select_binary_content(docs, id_col, text_col).mapInArrow(
            self._encode, "doc_id long, token_ids array<int>"
        )

    def decode(
        self, tokens: DataFrame, id_col: str = "doc_id", tokens_col: str = "token_ids"
    ) -> DataFrame:
        """Decode token ids and return ``(doc_id, decoded)``.

        ``decoded`` is binary because a token sequence may end mid-character. A null array is treated
        as empty and null token ids are skipped. An out-of-vocabulary id raises an error.
        """
        token_ids = array_compact(
            coalesce(column(tokens_col), array()).cast("array<int>")
        )
        df = tokens.select(
            column(id_col).cast("long").alias("doc_id"), token_ids.alias("token_ids")
        )
        decode = self._decode
        return df.mapInArrow(
            lambda batches: (
                batch.drop_columns("token_ids") for batch in decode(batches)
            ),
            "doc_id long, decoded binary",
        )

    def round_trip(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Run :meth:`encode` then :meth:`decode` in one Python worker and return ``(doc_id, token_ids, decoded)``."""
        encode, decode = self._encode, self._decode
        return _select_binary_content(docs, id_col, text_col).mapInArrow(
            lambda batches: decode(encode(batches)),
            "doc_id long, token_ids array<int>, decoded binary",
        )


def _encode_batches(
    batches: Batches, ranks: Broadcast[dict[bytes, int]], chunk_chars: int
) -> Batches:
    encoder = _Encoder(ranks.value, chunk_chars)
    for batch in rebatch_by_bytes(batches, "content", _BATCH_BYTES):
        encoded = [
            encoder.encode(content.decode(errors="replace"))
            for content in batch["content"].to_pylist()
        ]
        token_ids = to_list_array(
            np.concatenate(encoded).astype(np.int32),
            np.fromiter(map(len, encoded), np.int64),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _decode_batches(batches: Batches, ranks: Broadcast[dict[bytes, int]]) -> Batches:
    token_by_rank = {rank: token for token, rank in ranks.value.items()}
    vocabulary = pa.array(
        map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
    )
    for batch in batches:
        tokens = vocabulary.take(batch["token_ids"].flatten())
        if tokens.null_count:
            raise IndexError("A token id isn't in the vocabulary")
        tokens_by_row = to_list_array(
            tokens, to_numpy(batch["token_ids"].value_lengths())
        )
        yield batch.append_column("decoded", pc.binary_join(tokens_by_row, b""))


def _select_binary_content(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return select_id_and_text(docs, id_col, text_col).select(
        "doc_id", col("text").cast("binary").alias("content")
    )


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first guaranteed token boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                ids
                for chunk in split_into_chunks(text, self._chunk_chars)
                for ids in self._parts(chunk)
            ]
        )

    def _parts(self, chunk: str) -> Iterator[np.ndarray]:
        if len(chunk) <= 2 * self._chunk_chars:
            yield self._splitting.encode_to_numpy(chunk, disallowed_special=())
        else:
            # A long run without a chunk boundary can overflow the stack of tiktoken's regex engine.
            for match in regex.finditer(SPLIT_PATTERN, chunk):
                yield self._unsplit.encode_to_numpy(match[0], disallowed_special=())
