"""Tests for atomic commits to versioned tables and folders."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from dockmark.sources import files
from dockmark.sources.keyed import KeyedTable
from dockmark.sources.versioned import VersionedFolder, VersionedTable
from tests.support import assert_same_rows, collect_tuples, write_files


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day string, amount int")


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partitions_are_replaced_cleared_or_kept(spark, tmp_path, rows, file_format):
    table = VersionedTable(spark, str(tmp_path / "a [b]"), "day", file_format)
    table.replace(rows(("kept", 1), ("a/b=c%", 2), ("cleared", 3), (None, 4)))
    table.replace_partitions(
        rows(("a/b=c%", 5), ("new", None)), also_clear=["cleared", None]
    )
    assert_same_rows(
        collect_tuples(table.read()), [("kept", 1), ("a/b=c%", 5), ("new", None)]
    )
    assert collect_tuples(table.read(["kept", "unknown"])) == [("kept", 1)]
    assert table.read([]).dtypes == table.read().dtypes
    assert table.partitions_by_age(1) == (["kept"], ["a/b=c%", "new"])


def test_partition_overwrite_merges_schema_with_retained_partitions(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.replace(rows(("old", 1)))
    table.replace_partitions(rows(("new", 2)).withColumnRenamed("amount", "other"))
    assert_same_rows(
        collect_tuples(table.read().select("day", "amount", "other")),
        [("old", 1, None), ("new", None, 2)],
    )


def test_rejects_columns_that_differ_only_in_case(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.replace(rows(("old", 1)))
    with pytest.raises(ValueError, match="only in case"):
        table.replace_partitions(rows(("new", 2)).withColumnRenamed("amount", "Amount"))
    assert collect_tuples(table.read()) == [("old", 1)]


def test_retire_deletes_only_versions_from_same_writer(spark, tmp_path, rows):
    first_writer, second_writer = (
        VersionedTable(spark, f"{tmp_path}/table") for _ in range(2)
    )
    first_writer.replace(rows(("a", 1)))
    second_writer.replace(rows(("a", 2)))
    second_writer.replace(rows(("a", 3)))
    second_writer.retire()
    assert [
        str(path) for path in tmp_path.glob("table/_versions/*")
    ] == second_writer.current_paths()
    assert collect_tuples(spark.read.parquet(*second_writer.current_paths())) == [
        ("a", 3)
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/table.retired").select("amount")
    ) == [(1,)]


def test_keyed_table_compacts_only_small_layers(spark, tmp_path, rows):
    table, expected = KeyedTable(spark, f"{tmp_path}/table", ["day"]), {
        str(day): 0 for day in range(100)
    }
    table.replace(rows(*expected.items()))
    for step in range(7):
        existing_df = table.read(
            lambda df, step=step: df.where(col("day").isin(str(step), "99"))
        )
        table.update(existing_df, rows(("99", step + 1)))
        table.compact()
        expected = {
            day: amount for day, amount in expected.items() if day != str(step)
        } | {"99": step + 1}
    assert_same_rows(collect_tuples(table.read()), expected.items())
    assert table.layer_rows() == [100, 6, 2, 2]


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    id_or_error = when(col("id") < 99, col("id")).otherwise(
        raise_error("lost executor")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="lost executor"):
        table.replace(
            spark.range(100, numPartitions=10).select(id_or_error.alias("id"))
        )
    assert table.read().count() == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", col("amount") + 1))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_reader_sees_commits_from_another_writer(spark, tmp_path):
    writer = VersionedFolder(spark, str(tmp_path))
    reader = VersionedFolder(spark, str(tmp_path))
    for commit_count in (0, 1, 3):
        for _ in range(commit_count):
            writer.publish(writer.draft())
        assert reader.current() == writer.current()
    (tmp_path / "_commits" / "00000001.json").unlink()
    assert VersionedFolder(spark, str(tmp_path)).current().number == 4


def test_draft_folder_is_visible_only_after_publish(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.path()

    def write_draft(file_name, text):
        draft = output.draft()
        write_files(Path(output.path(draft)), {file_name: text})
        return draft

    output.publish(write_draft("a", "1"))
    first_path = output.path()
    unpublished_draft = write_draft("a", "2")
    assert (output.path(), output.superseded_folders()) == (first_path, [])
    latest_draft = write_draft("b", "3")
    output.publish(latest_draft)
    assert (output.path(), output.superseded_folders()) == (
        output.path(latest_draft),
        [first_path, output.path(unpublished_draft)],
    )
    with pytest.raises(FileExistsError):
        output.publish(unpublished_draft)


def test_existing_commit_file_is_not_overwritten(spark, tmp_path):
    files.write_new_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"
