"""Site build job: generate all tables and feeds that a renderer needs from a content folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockmark.concurrency import run_concurrently
from dockmark.operators.notes import records
from dockmark.operators.notes.gitignore import exclude_gitignored
from dockmark.operators.notes.linking import build_alias_redirects
from dockmark.operators.notes.metadata import (
    DATE_INPUTS,
    DATE_SOURCES,
    is_published,
    resolve_dates,
)
from dockmark.operators.notes.scan import IGNORED, is_note, scan_files
from dockmark.operators.site import exports, search
from dockmark.operators.site.listings import list_pages_per_tag
from dockmark.operators.site.tree import build_folder_listing
from dockmark.sources import feeds, files
from dockmark.sources.content_folder import read_content_folder
from dockmark.sources.versioned import VersionedFolder
from dockmark.workspace import save_table, scratch_folder

_DATES = ("created_at", "modified_at", "published_at")
_PAGE_COLUMNS = (
    "slug",
    "file_path",
    "title",
    "description",
    "tags",
    "links",
    "page_text",
    *_DATES,
)

# Per-file columns required to build the outputs.
SITE_RECORD_COLUMNS = (
    *records.RECORD_COLUMNS,
    "description",
    "page_text",
    *DATE_INPUTS,
)


@dataclass(frozen=True)
class SiteSettings:
    """Site publishing settings. Superseded builds are moved to ``retired_folder`` (default ``OUTPUT.retired``)."""

    base_url: str = "https://notes.example.org"
    title: str = "Notes"
    ignored: tuple[str, ...] = IGNORED
    use_gitignore: bool = False
    require_opt_in: bool = False
    link_strategy: records.LinkStrategy = "shortest"
    date_priority: tuple[str, ...] = DATE_SOURCES
    feed_length: int = 10
    search_index: bool = False
    retired_folder: str | None = None


def build_site(
    spark: SparkSession,
    content: str | DataFrame,
    output_folder: str,
    run_time: datetime,
    commits: DataFrame | None = None,
    settings: SiteSettings = SiteSettings(),
) -> str:
    """Build the site from a content folder or a DataFrame of files, and return the build folder.

    The folder contains the Parquet tables ``pages``, ``folder_listings``, ``tag_listings``, ``redirects``,
    ``manifest`` and optionally ``search_index``; ``content_index`` as JSON Lines; ``feed/index.xml``; and
    the XML files in ``sitemap``, indexed by ``sitemap.xml``. Once all outputs are written, they are
    published together and the previous build is removed from ``output_folder``.
    """
    source_files = (
        read_content_folder(spark, content) if isinstance(content, str) else content
    )
    parsed = parse_site_files(
        exclude_gitignored(source_files) if settings.use_gitignore else source_files,
        settings,
    )
    return publish_site(parsed, output_folder, run_time, commits, settings)


def parse_site_files(source_files: DataFrame, settings: SiteSettings) -> DataFrame:
    """Parse the non-ignored files into records that include ``SITE_RECORD_COLUMNS``."""
    return records.with_page_text(
        records.parse_records(
            scan_files(source_files, settings.ignored), settings.link_strategy
        )
    )


def publish_site(
    parsed: DataFrame,
    output: str | VersionedFolder,
    run_time: datetime,
    commits: DataFrame | None,
    settings: SiteSettings,
) -> str:
    """Write and publish a build from already parsed files, and return its folder. See :func:`build_site`."""
    output = (
        VersionedFolder(parsed.sparkSession, output)
        if isinstance(output, str)
        else output
    )
    draft = output.draft()
    with scratch_folder(parsed.sparkSession, "site") as scratch:
        materialized = save_table(
            parsed.select(*SITE_RECORD_COLUMNS), f"{scratch}/records"
        )
        # Resolve dates on a narrow projection so that the page text is shuffled only once.
        dated = resolve_dates(
            materialized, commits, run_time, settings.date_priority
        ).select(*records.RECORD_COLUMNS, *_DATES)
        dated = save_table(dated.drop("link_names"), f"{scratch}/dates")
        _write_outputs(materialized, dated, output.path(draft), run_time, settings)
    output.publish(draft)
    output.retire(settings.retired_folder)
    return output.path(draft)


def _write_outputs(
    parsed: DataFrame,
    dated: DataFrame,
    folder: str,
    run_time: datetime,
    settings: SiteSettings,
) -> None:
    def write_table(name: str, df: DataFrame) -> DataFrame:
        return save_table(df, f"{folder}/{name}")

    def write_sitemap_files() -> None:
        feeds.write_sitemap(
            exports.build_sitemap_entries(pages, settings.base_url, run_time),
            f"{folder}/sitemap",
        )
        url = f"{settings.base_url.rstrip('/')}/sitemap"
        feeds.write_sitemap_index(
            parsed.sparkSession, f"{folder}/sitemap", url, f"{folder}/sitemap.xml"
        )

    published = dated.where(is_published(settings.require_opt_in))
    assets = dated.where(~is_note())
    dates = records.select_published_pages(dated, settings.require_opt_in).select(
        "slug", *_DATES
    )
    content_index = records.build_content_index(parsed, settings.require_opt_in).join(
        dates, "slug"
    )
    pages, redirects = run_concurrently(
        parsed.sparkSession,
        lambda: write_table("pages", content_index.select(*_PAGE_COLUMNS)),
        lambda: write_table("redirects", build_alias_redirects(published)),
    )
    dated_redirects = redirects.join(
        dated.select("file_path", "modified_at"), "file_path"
    )
    feed = exports.build_feed_items(
        pages, settings.base_url, run_time, settings.feed_length
    )
    writers = [
        lambda: write_table("folder_listings", build_folder_listing(pages, run_time)),
        lambda: write_table("tag_listings", list_pages_per_tag(pages)),
        lambda: write_table(
            "manifest", exports.build_site_manifest(published, assets, dated_redirects)
        ),
        lambda: records.select_index_entries(pages).write.json(
            f"{folder}/content_index"
        ),
        write_sitemap_files,
        lambda: feeds.write_feed(
            feed, f"{folder}/feed", settings.title, settings.base_url
        ),
    ]
    if settings.search_index:
        writers.append(lambda: write_table("search_index", search.search_index(pages)))
    run_concurrently(parsed.sparkSession, *writers)


def read_site_table(spark: SparkSession, output_folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the current build in ``output_folder``."""
    return spark.read.parquet(
        files.escape_glob(f"{VersionedFolder(spark, output_folder).path()}/{name}")
    )


def search_site(
    spark: SparkSession, output_folder: str, requests: DataFrame
) -> DataFrame:
    """Run search requests against the current build, using its search index if present and scanning its pages otherwise."""
    folder = VersionedFolder(spark, output_folder).path()
    pages = spark.read.parquet(files.escape_glob(f"{folder}/pages"))
    index_path = f"{folder}/search_index"
    if files.exists(spark, index_path):
        return search.search(
            spark.read.parquet(files.escape_glob(index_path)), pages, requests
        )
    return search.search_without_index(pages, requests)
