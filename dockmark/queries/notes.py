"""Queries over ``vault_files`` (a content folder), ``vault_commits`` and ``vault_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockmark.functions.plain_text import plain_text
from dockmark.operators.notes import (
    cleanup,
    linking,
    metadata,
    other_links,
    records,
    scan,
    structure,
    transclusion,
)
from dockmark.operators.site.exports import diff_manifests
from dockmark.plans.site_build import build_site, read_site_table
from dockmark.queries.clock import RUN_TIME
from dockmark.sources.archive import replay_as_stream
from dockmark.sources.tables import repartition_if_small, read_table
from dockmark.sources.versioned import VersionedTable
from dockmark.streaming import watch
from dockmark.streaming.site import SiteWatch
from dockmark.workspace import new_work_folder, save_table


def _read_vault_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vault_files")


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan.scan_notes(_read_vault_files(spark, data_dir))


def _read_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the vault files, repartitioning small inputs ahead of expensive parsing."""
    return scan.scan_files(repartition_if_small(_read_vault_files(spark, data_dir)))


def _read_notes_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.extract_metadata(
        _read_listed_files(spark, data_dir).where(scan.is_note())
    )


def _parse_link_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialise each file's slug, aliases and links so the catalog and link extraction share one parse."""
    parsed = linking.with_links(
        metadata.extract_metadata(_read_listed_files(spark, data_dir))
    )
    return save_table(
        parsed.select(
            "file_path",
            "kind",
            "slug",
            "aliases",
            "is_draft",
            "written_links",
            *extra_columns,
        )
    )


def vault_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the included files, classified as notes (with their source text) or assets."""
    return scan.scan_files(_read_vault_files(spark, data_dir)).select(
        "file_path", "kind", "source"
    )


def slug_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's slug and the number of files that collide on it."""
    return scan.build_slug_catalog(scan.scan_files(_read_vault_files(spark, data_dir)))


def note_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each note's YAML or TOML front matter into a common schema."""
    text_columns = "description", "social_image", "created", "modified", "published"
    notes = _read_notes_with_metadata(spark, data_dir)
    return notes.select(
        "file_path",
        "title",
        "tags",
        "aliases",
        "css_classes",
        *text_columns,
        "header_error",
    )


def note_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each note's created, modified and published times from front matter, commits and file metadata."""
    commits = read_table(spark, data_dir, "vault_commits")
    notes_with_dates = metadata.resolve_dates(
        _read_notes_with_metadata(spark, data_dir), commits, RUN_TIME
    )
    return notes_with_dates.select(
        "file_path", "created_at", "modified_at", "published_at", "modified_from"
    )


def publish_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which notes are published when drafts are excluded, and when an opt-in is also required."""
    return _read_notes_with_metadata(spark, data_dir).select(
        "file_path",
        "is_draft",
        "opted_in",
        metadata.is_published().alias("published"),
        metadata.is_published(require_opt_in=True).alias("published_strict"),
    )


def note_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each note to the escaped plain text used for search, summaries and reading time."""
    notes = _read_listed_files(spark, data_dir).where(scan.is_note())
    return notes.select("file_path", plain_text(col("content")).alias("plain_text"))


def heading_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each note's table of contents with unique anchors."""
    return structure.build_heading_outline(_read_notes_with_metadata(spark, data_dir))


def note_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tags from each note's front matter and body."""
    return structure.extract_tags(_read_notes_with_metadata(spark, data_dir))


def note_callouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract callouts from all notes."""
    return structure.extract_callouts(_notes(spark, data_dir))


def block_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract blocks with an ID that links and embeds can reference."""
    return structure.extract_blocks(_notes(spark, data_dir))


def tasks_and_diagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract task items and diagrams from all notes."""
    return structure.extract_tasks_and_diagrams(_notes(spark, data_dir))


def wiki_markup_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip private comments from each note and convert highlights and arrows to portable markup."""
    return cleanup.clean_wiki_markup(_notes(spark, data_dir))


def export_markup_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert template shortcodes and escaped maths in each note to standard Markdown."""
    return cleanup.clean_export_markup(_notes(spark, data_dir))


def outliner_markup_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert outliner markup in each note to standard Markdown."""
    return cleanup.clean_outliner_markup(_notes(spark, data_dir))


def note_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every wiki link, inline link and embed."""
    links = linking.extract_links(linking.with_links(_notes(spark, data_dir)))
    return links.select(
        "file_path",
        "position",
        "syntax",
        "is_embed",
        "target",
        "anchor",
        "label",
        "link_class",
    )


def media_embeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify embeds by media type, including image dimensions and alt text."""
    return linking.classify_embeds(
        linking.extract_links(linking.with_links(_notes(spark, data_dir)))
    )


def resolve_links_shortest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve internal links, allowing a unique file name to identify the target."""
    link_records = _parse_link_records(spark, data_dir)
    return linking.resolve_shortest(link_records, link_records).select(
        "file_path", "position", "target_slug", "href", "found"
    )


def resolve_links_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each internal link as both an absolute and a relative path."""
    link_records = _parse_link_records(spark, data_dir)
    resolved = linking.resolve_by_path(link_records, link_records)
    return resolved.select(
        "file_path", "position", "strategy", "target_slug", "href", "found"
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links in published notes that do not resolve to a file or alias."""
    return linking.find_broken_links(_parse_link_records(spark, data_dir))


def broken_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links in published notes whose target note exists but lacks the referenced heading or block."""
    return transclusion.find_broken_anchors(
        _parse_link_records(spark, data_dir), _notes(spark, data_dir)
    )


def unused_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published assets that no published note references."""
    return linking.find_unused_assets(_parse_link_records(spark, data_dir))


def asset_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published notes using each asset per link syntax, so assets used in raw HTML aren't deleted."""
    return other_links.compute_asset_usage(
        _parse_link_records(spark, data_dir, "content")
    )


def alias_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the redirects from aliases and permalinks to their notes and read them back."""
    table = VersionedTable(spark, new_work_folder(spark, "redirects"))
    table.replace(
        linking.build_alias_redirects(
            _read_notes_with_metadata(spark, data_dir).where(metadata.is_published())
        )
    )
    return table.read()


def transclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each embed in a published note to its target page, section or block."""
    embeds = transclusion.resolve_transclusions(
        _parse_link_records(spark, data_dir), _notes(spark, data_dir)
    )
    return embeds.select(
        "file_path", "position", "target_slug", "scope", "embedded_text"
    )


def transclusion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of whole-page embeds and detect cycles."""
    return transclusion.find_transitive_embeds(_parse_link_records(spark, data_dir))


def transclusion_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published note's full text, with embeds expanded recursively and their links rebased."""
    return transclusion.expand_transclusions(
        _parse_link_records(spark, data_dir, "content")
    )


def content_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the content index as JSON and read it back."""
    parsed = records.with_page_text(
        records.parse_records(_read_listed_files(spark, data_dir))
    )
    pages = records.build_content_index(
        save_table(parsed.select(*records.RECORD_COLUMNS, "page_text"))
    )
    table = VersionedTable(
        spark, new_work_folder(spark, "content-index"), file_format="json"
    )
    table.replace(records.select_index_entries(pages))
    return table.read()


def site_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full site and return the manifest of its output files."""
    output_dir = new_work_folder(spark, "site")
    commits = read_table(spark, data_dir, "vault_commits")
    build_site(
        spark,
        repartition_if_small(_read_vault_files(spark, data_dir)),
        output_dir,
        RUN_TIME,
        commits,
    )
    return read_site_table(spark, output_dir, "manifest")


def _run_content_watch(
    spark: SparkSession, data_dir: str, *kept: watch.Rollup
) -> watch.ContentWatch:
    watcher = watch.ContentWatch(spark, new_work_folder(spark, "watch"), kept)
    watcher.initialise(repartition_if_small(_read_vault_files(spark, data_dir)))
    replay_as_stream(
        read_table(spark, data_dir, "vault_changes"), "change_seq", watcher.start
    )
    return watcher


def watch_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream and return the parsed state of the content folder."""
    return _run_content_watch(spark, data_dir).files()


def watch_refresh_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes per tag, updated from the change stream."""
    return _run_content_watch(spark, data_dir, watch.TAGS).tags()


def watch_refresh_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages and subfolders per folder, updated from the change stream."""
    return _run_content_watch(spark, data_dir, watch.FOLDERS).folders()


def watch_refresh_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backlinks per page, updated from the change stream."""
    return _run_content_watch(spark, data_dir, watch.BACKLINKS).backlinks()


def watch_site_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site, apply the change stream and return the change status of each output file."""
    output_dir = new_work_folder(spark, "site")
    events = read_table(spark, data_dir, "vault_changes")
    commits = read_table(spark, data_dir, "vault_commits")
    watcher = SiteWatch(
        spark, new_work_folder(spark, "watch"), output_dir, lambda: RUN_TIME, commits
    )
    watcher.initialise(repartition_if_small(_read_vault_files(spark, data_dir)))
    initial_manifest = save_table(read_site_table(spark, output_dir, "manifest"))
    replay_as_stream(events, "change_seq", watcher.start)
    return diff_manifests(
        initial_manifest, read_site_table(spark, output_dir, "manifest"), events
    )
