"""File system operations that Spark's readers and writers don't provide.

These use Hadoop's ``FileSystem`` API, so they work on any path that Spark can read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def open_file_system(
    spark: SparkSession, path: str
) -> tuple[Any, Callable[[str], Any]]:
    """Return the Hadoop ``FileSystem`` for ``path`` and the Hadoop ``Path`` constructor."""
    make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return (
        make_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ),
        make_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def partition_value(folder: str) -> str:
    """Return the decoded value from a Spark ``column=value`` partition folder name."""
    return unquote(folder.rpartition("=")[2])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its file system scheme."""
    file_system, make_path = open_file_system(spark, path)
    return file_system.makeQualified(make_path(path)).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, make_path = open_file_system(spark, path)
    return file_system.exists(make_path(path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    file_system, make_path = open_file_system(spark, path)
    file_system.mkdirs(make_path(path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller has just created."""
    file_system, make_path = open_file_system(spark, path)
    file_system.delete(make_path(path), True)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match the glob ``pattern``."""
    file_system, make_path = open_file_system(spark, folder)
    matches = (
        file_system.globStatus(make_path(f"{escape_glob(folder)}/{pattern}")) or []
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def move_all(spark: SparkSession, targets: dict[str, str]) -> None:
    """Move each source path to its target, creating parent folders as needed. Targets must not exist."""
    if not targets:
        return
    file_system, make_path = open_file_system(spark, next(iter(targets)))
    for parent in {target.rpartition("/")[0] for target in targets.values()}:
        file_system.mkdirs(make_path(parent))
    for source, target in targets.items():
        destination = make_path(target)
        if file_system.exists(destination):
            raise FileExistsError(target)
        if not file_system.rename(make_path(source), destination):
            raise OSError(f"Could not move {source} to {target}")


def rename_single_part_file(spark: SparkSession, folder: str, name: str) -> None:
    """Rename the single part file that Spark wrote in ``folder`` to ``name``."""
    (part_file,) = find(spark, folder, "part-*")
    move_all(spark, {f"{folder}/{part_file}": f"{folder}/{name}"})


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, make_path = open_file_system(spark, path)
    stream = file_system.open(make_path(path))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    file_system, make_path = open_file_system(spark, path)
    staging_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    stream = file_system.create(make_path(staging_path), False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move_all(spark, {staging_path: path})
