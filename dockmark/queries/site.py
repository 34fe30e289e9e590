"""Queries over ``site_pages`` (the page records of a published site) and the site's graph and search requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from dockmark.operators.site import exports, graph, listings, search, tree, views
from dockmark.plans.site_build import SiteSettings
from dockmark.queries.clock import RUN_TIME
from dockmark.sources import feeds
from dockmark.sources.tables import read_table
from dockmark.sources.versioned import VersionedTable
from dockmark.workspace import new_work_folder

_SITE_SETTINGS = SiteSettings()


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")


def link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's page-to-page and page-to-tag edges."""
    return graph.build_link_graph(_read_pages(spark, data_dir))


def backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that link to each page."""
    return graph.backlinks(_read_pages(spark, data_dir))


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree of every page and tag node."""
    pages = _read_pages(spark, data_dir)
    return graph.compute_node_degrees(pages, graph.build_link_graph(pages))


def graph_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and tags within the requested number of hops of each requested page."""
    pages = _read_pages(spark, data_dir)
    return views.select_view_nodes(
        pages,
        graph.build_link_graph(pages),
        read_table(spark, data_dir, "graph_requests"),
    )


def graph_neighbourhood_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in each requested page's graph view."""
    return views.select_view_edges(
        link_graph(spark, data_dir), read_table(spark, data_dir, "graph_requests")
    )


def local_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact size of each page's one-hop graph view."""
    pages = _read_pages(spark, data_dir)
    return graph.compute_local_graph_sizes(pages, graph.build_link_graph(pages))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each page's two-hop graph view."""
    pages = _read_pages(spark, data_dir)
    return graph.estimate_two_hop_reach(pages, graph.build_link_graph(pages))


def link_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the page link graph and flag the one containing the home page."""
    return graph.find_link_components(_read_pages(spark, data_dir))


def page_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short summary of each page."""
    return listings.with_summaries(_read_pages(spark, data_dir)).select(
        "slug", "summary", "from_author"
    )


def reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's word count and reading time in minutes."""
    return listings.compute_reading_stats(_read_pages(spark, data_dir))


def tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pages to every level of the tag hierarchy."""
    return listings.build_tag_rollup(_read_pages(spark, data_dir))


def top_pages_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten pages for each tag."""
    return listings.list_pages_per_tag(_read_pages(spark, data_dir), limit=10)


def tag_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all pages for each tag, in the order shown on the tag page."""
    return listings.list_pages_per_tag(_read_pages(spark, data_dir))


def recent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recently modified pages and the number of remaining pages."""
    return listings.list_recent_pages(_read_pages(spark, data_dir))


def folder_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree of folders and pages, including implicit folders."""
    return tree.build_folder_tree(_read_pages(spark, data_dir))


def folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's children in display order."""
    return tree.build_folder_listing(_read_pages(spark, data_dir), RUN_TIME)


def breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's breadcrumbs, starting from the home page."""
    return tree.build_breadcrumbs(_read_pages(spark, data_dir))


def explorer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folder tree as displayed in the navigation pane."""
    return tree.build_navigation_tree(_read_pages(spark, data_dir))


def sitemap_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the XML sitemap and read it back."""
    output_dir = new_work_folder(spark, "sitemap")
    feeds.write_sitemap(
        exports.build_sitemap_entries(
            _read_pages(spark, data_dir), _SITE_SETTINGS.base_url, RUN_TIME
        ),
        output_dir,
    )
    return feeds.read_sitemap(spark, output_dir)


def feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten most recent pages as an RSS feed and read it back."""
    output_dir = new_work_folder(spark, "feed")
    items = exports.build_feed_items(
        _read_pages(spark, data_dir),
        _SITE_SETTINGS.base_url,
        RUN_TIME,
        _SITE_SETTINGS.feed_length,
    )
    feeds.write_feed(items, output_dir, _SITE_SETTINGS.title, _SITE_SETTINGS.base_url)
    return feeds.read_feed(spark, output_dir)


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index over titles, body text and tags, and read it back."""
    table = VersionedTable(spark, new_work_folder(spark, "search-index"))
    table.replace(search.search_index(_read_pages(spark, data_dir)))
    return table.read()


def _run_searches(
    spark: SparkSession, data_dir: str, request_filter: Column
) -> DataFrame:
    pages = _read_pages(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests")
    return search.search_without_index(pages, requests.where(request_filter))


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each text search, ranking title matches first."""
    return _run_searches(spark, data_dir, ~search.is_tag_search())


def search_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each tag search (a query starting with ``#``)."""
    return _run_searches(spark, data_dir, search.is_tag_search())


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all text and tag searches against the persisted index."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.search(
        search_index_build(spark, data_dir), _read_pages(spark, data_dir), requests
    )


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most relevant snippet for each text search hit, with the query terms highlighted."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.build_search_snippets(
        search_pages(spark, data_dir), _read_pages(spark, data_dir), requests
    )
