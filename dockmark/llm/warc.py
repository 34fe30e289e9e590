"""Serialize and parse individual WARC records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from io import BytesIO
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Maps column names to WARC headers. WARC-Page-ID is an extension specific to this library.
_HEADERS = {
    "page_id": "WARC-Page-ID",
    "url": "WARC-Target-URI",
    "captured_at": "WARC-Date",
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to_record": "WARC-Refers-To",
    "stated_digest": "WARC-Payload-Digest",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS


def format_record(record: dict[str, Any], compression_level: int) -> bytes:
    """Serialize a response or revisit record matching ``RECORD_SCHEMA`` as a standalone gzip member."""
    block = _HTTP_HEAD + record["payload"]
    headers = {header: record[name] for name, header in _HEADERS.items()} | {
        "WARC-Target-URI": _escape_url(record["url"]),
        "WARC-Profile": (
            _REVISIT_PROFILE if record["record_type"] == "revisit" else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        GZIP_WINDOW,
    )


def format_index_line(
    record: dict[str, Any], filename: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ line: reversed-host URL key, timestamp and location in the WARC file."""
    url = _escape_url(record["url"])
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    mime = "warc/revisit" if record["record_type"] == "revisit" else "text/html"
    entry = {"url": url, "mime": mime, "status": 200, "digest": record["stated_digest"]}
    entry |= {"filename": filename, "offset": offset, "length": length}
    timestamp = re.sub(r"\D", "", record["captured_at"])
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(entry)}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse the file name, offset and length from a CDXJ line."""
    entry = json.loads(line.split(b" ", 2)[2])
    return entry["filename"], int(entry["offset"]), int(entry["length"])


def parse_record(data: bytes) -> dict[str, Any]:
    """Parse an optionally gzipped record into ``RECORD_SCHEMA`` fields. For HTTP messages, the payload is the body."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW)
    headers, rest = _split_message(data)
    length = int(headers.get("content-length", -1))
    if not data.startswith(b"WARC/") or not 0 <= length <= len(rest):
        raise ValueError("This isn't a whole WARC record")
    payload = rest[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_message(payload)
        if http_headers.get("transfer-encoding", "").lower() == "chunked":
            payload = b"".join(_iter_http_chunks(BytesIO(payload)))
    record = {name: headers.get(header.lower()) for name, header in _HEADERS.items()}
    is_numeric_id = re.fullmatch(r"-?[0-9]{1,19}", record["page_id"] or "")
    return record | {
        "page_id": int(record["page_id"]) if is_numeric_id else None,
        "payload": payload,
    }


def _escape_url(url: str) -> str:
    """Percent-encode a URL so that spaces and line breaks can't terminate its index field or header."""
    return quote(url, safe=punctuation)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _iter_http_chunks(body: BytesIO) -> Iterator[bytes]:
    while size := int(body.readline().partition(b";")[0].strip() or b"0", 16):
        yield body.read(size)
        body.readline()
