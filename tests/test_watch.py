"""Tests that incremental content updates match a full build and write only changed rows."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from dockmark.plans.site_build import build_site, read_site_table
from dockmark.queries.clock import RUN_TIME
from dockmark.sources.keyed import KeyedTable
from dockmark.sources.tables import SCHEMAS, read_table
from dockmark.streaming.site import SiteWatch
from dockmark.streaming.watch import BACKLINKS, FOLDERS, TAGS, ContentWatch
from tests.naive import notes as naive
from tests.support import Tables, assert_same_rows, collect_tuples


@pytest.fixture
def watching(spark, tmp_path):
    def make_watch(bodies, *rollups):
        watch = ContentWatch(spark, str(tmp_path), rollups)
        watch.initialise(
            spark.createDataFrame(list(bodies.items()), "file_path string, body string")
        )
        return watch

    return make_watch


@pytest.fixture
def event(spark):
    def make_event(seq, path, body):
        schema = "change_seq long, file_path string, change_type string, body string"
        return spark.createDataFrame(
            [(seq, path, "delete" if body is None else "add", body)], schema
        )

    return make_event


def test_state_matches_full_build_after_late_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    watch = ContentWatch(spark, str(tmp_path))
    watch.initialise(read_table(spark, odd_dir, "vault_files"))
    events_df = read_table(spark, odd_dir, "vault_changes")
    seq = col("change_seq")
    for batch_filter in (seq > 90, seq < 40, seq > 90, seq.between(30, 100)):
        watch.apply_changes(events_df.where(batch_filter))
    tables = Tables(odd_dir)
    assert_same_rows(collect_tuples(watch.files()), naive.watch_apply_changes(tables))
    assert_same_rows(collect_tuples(watch.tags()), naive.watch_refresh_tags(tables))
    assert_same_rows(
        collect_tuples(watch.folders()), naive.watch_refresh_folders(tables)
    )
    assert_same_rows(
        collect_tuples(watch.backlinks()), naive.watch_refresh_backlinks(tables)
    )


def test_links_in_unchanged_note_are_re_resolved_when_targets_change(watching, event):
    def collect_backlink_counts():
        return collect_tuples(watch.backlinks().where("backlink_count > 0"))

    watch = watching({"reader.md": "[[Guide]] and again [[Guide|here]]"}, BACKLINKS)
    watch.apply_changes(event(1, "a/Guide.md", ""))
    assert collect_backlink_counts() == [("a/Guide", 1)]
    watch.apply_changes(event(2, "b/Guide.md", ""))
    assert collect_backlink_counts() == []
    watch.apply_changes(event(3, "a/Guide.md", None))
    assert collect_backlink_counts() == [("b/Guide", 1)]


def test_rows_written_scale_with_changes_not_state_size(spark, tmp_path, watching):
    notes = {f"{i % 50}/{i}.md": f"#all #tag{i} [[{i + 1}]]" for i in range(2000)}
    watch = watching(notes, TAGS, FOLDERS, BACKLINKS)
    changes = [
        (i, f"{i % 50}/{i}.md", "change", f"#all #new [[{i + 1}]] [[0]]")
        for i in range(0, 1980, 33)
    ]
    watch.apply_changes(
        spark.createDataFrame(
            changes, ["change_seq", "file_path", "change_type", "body"]
        )
    )
    rows_written = {
        table_dir.name: KeyedTable(spark, str(table_dir), []).layer_rows()[1:]
        for table_dir in tmp_path.iterdir()
    }
    # An inline tag also counts as a link to the tag's page.
    assert rows_written == {
        "files": [60],
        "tags": [61],
        "folders": [],
        "backlinks": [63],
    }
    assert_same_rows(
        collect_tuples(watch.tags().where("note_count > 1")),
        [("all", 2000, 2000), ("new", 60, 60)],
    )


def test_watched_site_matches_full_build_of_final_files(spark, odd_dir, tmp_path):
    def make_watch():
        return SiteWatch(
            spark, f"{tmp_path}/state", f"{tmp_path}/watched", lambda: RUN_TIME
        )

    make_watch().initialise(read_table(spark, odd_dir, "vault_files"))
    for batch_filter in ("change_seq > 70", "change_seq < 90"):
        make_watch().apply_changes(
            read_table(spark, odd_dir, "vault_changes").where(batch_filter)
        )
    final_files_df = spark.createDataFrame(
        naive.files_after_changes(Tables(odd_dir)), SCHEMAS["vault_files"]
    )
    build_site(spark, final_files_df, f"{tmp_path}/fresh", RUN_TIME)
    for table_name in (
        "pages",
        "folder_listings",
        "tag_listings",
        "redirects",
        "manifest",
    ):
        assert_same_rows(
            *(
                collect_tuples(read_site_table(spark, f"{tmp_path}/{site}", table_name))
                for site in ("watched", "fresh")
            )
        )
    assert len(list(tmp_path.glob("watched/_versions/*"))) == 1


def test_rollup_is_rebuilt_after_missed_commit(spark, tmp_path, watching, event):
    def simulate_crash(*_):
        raise InterruptedError

    watch = watching({"a.md": "#old", "b.md": "#kept"}, TAGS)
    watch.apply_changes(event(1, "c.md", "#kept"))
    with pytest.raises(InterruptedError):
        ContentWatch(
            spark, str(tmp_path), [replace(TAGS, apply=simulate_crash)]
        ).apply_changes(event(2, "a.md", "#new"))
    watch.apply_changes(event(2, "a.md", "#new"))
    assert_same_rows(collect_tuples(watch.tags()), [("new", 1, 1), ("kept", 2, 2)])
