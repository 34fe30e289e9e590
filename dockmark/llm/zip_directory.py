"""List the members of a ZIP archive using range reads (PKWARE APPNOTE, sections 4.3 and 4.5.3)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from struct import Struct
from typing import NamedTuple

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

# Takes a length and an offset, like ``read_at`` of an Arrow file.
RangeReader = Callable[[int, int], bytes]

STORED, DEFLATED = 0, 8

# Signature and struct format of each ZIP record type; ``x`` skips unused fields.
_END_RECORD = b"PK\x05\x06", "<4s8xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<4s36xQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"

_ZIP64_FIELD = 0x0001
_SEE_ZIP64_FIELD = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """An archive member whose data, compressed with ``method``, occupies ``size`` bytes at ``offset``."""

    name: str
    method: int
    offset: int
    size: int


def list_members(read_range: RangeReader, file_size: int) -> Iterator[Member]:
    """Yield members in central directory order. Raise ``ValueError`` if the archive is corrupt or encrypted."""
    directory = read_range(*_locate_directory(read_range, file_size))
    position = 0
    while position < len(directory):
        entry = _parse(_DIRECTORY_ENTRY, directory, position)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_end = position + _record_size(_DIRECTORY_ENTRY) + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"The member {name} is encrypted")
        _, size, header_offset = _resolve_zip64_values(
            (uncompressed_size, size, header_offset),
            directory[name_end : name_end + extra_size],
        )
        # The name and extra field lengths in the local header may differ from those in the central directory.
        local_sizes = _parse(
            _LOCAL_HEADER, read_range(_record_size(_LOCAL_HEADER), header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _record_size(_LOCAL_HEADER) + sum(local_sizes),
            size,
        )
        position = name_end + extra_size + comment_size


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return Struct(record_spec[1]).size


def _parse(
    record_spec: tuple[bytes, str], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not data.startswith(signature, position) or position + _record_size(
        record_spec
    ) > len(data):
        raise ValueError(f"A ZIP record {signature!r} is missing or cut off")
    return Struct(layout).unpack_from(data, position)[1:]


def _locate_directory(read_range: RangeReader, file_size: int) -> tuple[int, ...]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    tail_size = min(
        file_size,
        _record_size(_ZIP64_LOCATOR) + _record_size(_END_RECORD) + _MAX_COMMENT_BYTES,
    )
    tail = read_range(tail_size, file_size - tail_size)
    end_record_offset = _find_end_record(tail)
    locator_offset = end_record_offset - _record_size(_ZIP64_LOCATOR)
    if locator_offset < 0 or not tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        return _parse(_END_RECORD, tail, end_record_offset)[:2]
    return _parse(
        _ZIP64_END_RECORD,
        read_range(
            _record_size(_ZIP64_END_RECORD),
            *_parse(_ZIP64_LOCATOR, tail, locator_offset),
        ),
    )


def _find_end_record(tail: bytes) -> int:
    """Find the end record whose comment ends at EOF, since the comment itself may also contain the signature."""
    position = len(tail)
    while (position := tail.rfind(_END_RECORD[0], 0, position)) >= 0:
        comment_size = len(tail) - position - _record_size(_END_RECORD)
        if comment_size >= 0 and _parse(_END_RECORD, tail, position)[2] == comment_size:
            return position
    raise ValueError("This isn't a ZIP file, or it is cut off")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> Iterator[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only overflowed values."""
    while extra and int.from_bytes(extra[:2], "little") != _ZIP64_FIELD:
        extra = extra[4 + int.from_bytes(extra[2:4], "little") :]
    zip64_data = extra[4 : 4 + int.from_bytes(extra[2:4], "little")]
    for value in values:
        if value == _SEE_ZIP64_FIELD and zip64_data:
            value = int.from_bytes(zip64_data[:8], "little")
            zip64_data = zip64_data[8:]
        yield value
