"""Command-line interface: ``python -m dockmark COMMAND ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from dockmark.operators.notes.records import LinkStrategy
from dockmark.plans.site_build import SiteSettings, build_site, search_site
from dockmark.plans.station_etl import run_station_etl
from dockmark.session import build_session
from dockmark.sources.content_folder import read_content_folder
from dockmark.sources.lake import StationLake
from dockmark.sources.tables import SCHEMAS
from dockmark.sources.versioned import VersionedOutput
from dockmark.streaming.drops import follow_drop_folder
from dockmark.streaming.site import SiteWatch
from dockmark.streaming.watch import ContentWatch


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(args.local_cores), args)


def _run_station_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process all drops into bronze, quarantine, silver, gold and the report."""
    run = run_station_etl(spark, args.drops, args.storage, args.clock)
    print(f"{run.batch_id}: {run.rows_read} rows read, {run.rows_rejected} quarantined")
    print(
        "No valid rows, so no new report"
        if run.report_facts is None
        else f"Report: {run.lake.report_path()}"
    )


def _run_station_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the drops that arrived since the last call into the stored layers."""
    lake = StationLake(spark, args.storage)
    progress_folder = f"{args.storage}/progress"
    follow_drop_folder(
        args.drops, progress_folder, lake, args.every, args.files_per_batch
    )
    lake.read_live_gold().orderBy("barrio").show(truncate=False)


def _build_site(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build pages, listings, redirects, content index, sitemap and feed from a content folder."""
    settings = replace(_build_site_settings(args), use_gitignore=args.gitignore)
    commits = _commits(spark, args)
    print(
        f"Built: {build_site(spark, args.content, args.output, args.clock, commits, settings)}"
    )


def _build_site_settings(args: argparse.Namespace) -> SiteSettings:
    return SiteSettings(
        base_url=args.base_url,
        title=args.title,
        ignored=tuple(args.ignore),
        require_opt_in=args.opt_in,
        link_strategy=args.links,
        search_index=args.search_index,
        retired_folder=args.retired,
    )


def _commits(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.commits) if args.commits else None


def _watch_site(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new file events to the stored state, and to its tag, folder and backlink counts or to a built site."""
    if args.output:
        now = partial(datetime.now, UTC)
        commits = _commits(spark, args)
        watcher = SiteWatch(
            spark, args.storage, args.output, now, commits, _build_site_settings(args)
        )
    else:
        watcher = ContentWatch(
            spark, args.storage, ignored=args.ignore, link_strategy=args.links
        )
    if not watcher.is_initialised():
        watcher.initialise(read_content_folder(spark, args.content))
    events = spark.readStream.schema(SCHEMAS["vault_changes"]).json(
        args.events, mode="FAILFAST"
    )
    watcher.start(events, f"{args.storage}/progress", args.every).awaitTermination()
    print(f"{watcher.files().count()} files are tracked")


def _search_site(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search a built site for 'words', '#tag' or '#tag words'."""
    requests = spark.createDataFrame(
        list(enumerate(args.searches)), SCHEMAS["search_requests"]
    )
    for hit in sorted(search_site(spark, args.output, requests).collect()):
        print(
            f"{args.searches[hit.search_id]}\t{hit.position}\t{hit.slug}\t{hit.field}"
        )


def _print_current_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that hold the current data of a layer or a site, for other tools to read."""
    print(*VersionedOutput(spark, args.output).current_paths(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dockmark",
        description="Spark jobs for station snapshots and linked notes.",
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine with N threads",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    clock_parser = argparse.ArgumentParser(add_help=False)
    clock_parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time of the run",
    )
    trigger_parser = argparse.ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or the like",
    )
    site_parser = argparse.ArgumentParser(add_help=False)
    site_parser.add_argument(
        "--ignore",
        nargs="*",
        default=SiteSettings.ignored,
        metavar="GLOB",
        help="what to leave out",
    )
    site_parser.add_argument(
        "--links",
        choices=get_args(LinkStrategy),
        default="shortest",
        help="where links start",
    )
    site_parser.add_argument(
        "--base-url", default=SiteSettings.base_url, help="the site's public address"
    )
    site_parser.add_argument(
        "--title", default=SiteSettings.title, help="the title of the feed"
    )
    site_parser.add_argument(
        "--commits", help="a Parquet table with file_path and committed_at"
    )
    site_parser.add_argument(
        "--opt-in", action="store_true", help="publish only notes with 'publish: true'"
    )
    site_parser.add_argument(
        "--search-index",
        action="store_true",
        help="also store an index for search-site",
    )
    site_parser.add_argument(
        "--retired",
        metavar="FOLDER",
        help="where replaced builds are kept; OUTPUT.retired if unset",
    )

    def add_command(name, command, parents, *folders) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        return subparser

    add_command("run-stations", _run_station_batch, [clock_parser], "drops", "storage")
    stream = add_command(
        "stream-stations", _run_station_stream, [trigger_parser], "drops", "storage"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a backlog in batches of N files",
    )
    build = add_command(
        "build-site", _build_site, [clock_parser, site_parser], "content", "output"
    )
    build.add_argument(
        "--gitignore",
        action="store_true",
        help="leave out what the folder's .gitignore files exclude",
    )
    watch = add_command(
        "watch-site",
        _watch_site,
        [trigger_parser, site_parser],
        "content",
        "events",
        "storage",
    )
    watch.add_argument(
        "--output", help="build the site into this folder and keep it current"
    )
    add_command("current-paths", _print_current_paths, [], "output")
    add_command("search-site", _search_site, [], "output").add_argument(
        "searches", nargs="+", metavar="search"
    )
    return parser
