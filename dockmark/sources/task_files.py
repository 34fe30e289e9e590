"""File access from Python tasks on executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. Tasks that need
these files access the same storage through Arrow's file systems.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class Folder:
    """A folder on any file system that Arrow supports. All paths are relative to it."""

    storage: fs.FileSystem

    def children(self, path: str) -> list[fs.FileInfo]:
        """List the files and folders directly under ``path``."""
        return self.storage.get_file_info(fs.FileSelector(path))

    def file_at(self, path: str) -> list[fs.FileInfo]:
        """Return the file info for ``path`` as a single-element list, or an empty list if it is not a file."""
        return [info for info in self.storage.get_file_info([path]) if info.is_file]

    def parts_in(self, path: str) -> list[fs.FileInfo]:
        """List the part files under ``path``, ordered by part number."""
        parts = (
            child
            for child in self.children(path)
            if child.base_name.startswith("part-")
        )
        return sorted(parts, key=lambda part: (len(part.path), part.path))

    def read_lines(self, path: str, start: int, end: int) -> Iterator[str]:
        """Yield the lines of a UTF-8 file that begin within the byte range ``[start, end)``."""
        with io.BufferedReader(
            self.storage.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
            while offset < end and (line := stream.readline()):
                offset += len(line)
                yield line.removesuffix(b"\n").decode(errors="replace")

    def read_text(self, path: str) -> str:
        """Read an entire UTF-8 file, replacing invalid bytes with U+FFFD."""
        with self.storage.open_input_stream(path, compression=None) as stream:
            return stream.readall().decode(errors="replace")


def open_folder(qualified_path: str) -> Folder:
    """Open a folder from its fully qualified Hadoop path, such as ``file:/notes`` or ``s3a://bucket/notes``."""
    scheme, _, path = qualified_path.partition(":")
    file_system, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
    return Folder(fs.SubTreeFileSystem(base_path, file_system))
