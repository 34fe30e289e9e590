"""Build and analyse the graph of a site's pages and tags.

Pages have ``slug``, ``title``, ``tags`` and ``links``. Nodes are identified by simple slug. A page's
outgoing edges come from a single row, but a hub's incoming edges may be a large share of all
edges, so these operators avoid collecting or cross-joining a node's full set of neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from dockmark.functions import slugs
from dockmark.operators.graphs import symmetrize_edges, connected_components
from dockmark.operators.relational import skew_join
from dockmark.workspace import checkpoint


def page_node() -> Column:
    """Return the page's node ID, derived from its slug."""
    return slugs.simple_slug(col("slug"))


def build_link_graph(
    pages: DataFrame, show_tags: bool = True, remove_tags: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``(src, dst, kind)`` edges: ``link`` to existing pages and ``tag`` to tag nodes."""
    src = page_node().alias("src")
    links = pages.select(src, explode(array_distinct("links")).alias("dst"))
    valid_links = skew_join(
        links, pages.select(page_node().alias("dst")), ["dst"], "left_semi"
    )
    edges = valid_links.select("src", "dst", lit("link").alias("kind"))
    if not show_tags:
        return edges
    excluded_tags = lit([None, *remove_tags]).cast("array<string>")
    tag_nodes = transform(
        array_except("tags", excluded_tags),
        lambda tag: slugs.simple_slug(slugs.tag_slug(tag)),
    )
    return edges.union(
        pages.select(src, explode(array_distinct(tag_nodes)), lit("tag"))
    )


def build_graph_nodes(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a distinct ``node`` for every page and tag, including isolated pages."""
    tags = edges.where(col("kind") == "tag").select("dst")
    return pages.select(page_node().alias("node")).union(tags).distinct()


def backlinks(pages: DataFrame) -> DataFrame:
    """Return one row per page and backlink; a page without backlinks gets one row with null source columns."""
    inbound_links = pages.select(
        explode(array_distinct("links")).alias("node"),
        col("slug").alias("source_slug"),
        col("title").alias("source_title"),
    )
    nodes = pages.select("slug", page_node().alias("node"))
    backlink_counts = inbound_links.groupBy("node").agg(
        count("*").alias("backlink_count")
    )
    targets = nodes.join(backlink_counts, "node", "left").fillna({"backlink_count": 0})
    # Skew on the nullable side of an outer join can't be split, so inner join with a placeholder row per page.
    candidates = inbound_links.unionByName(
        nodes.select("node"), allowMissingColumns=True
    )
    return (
        skew_join(candidates, targets, ["node"])
        .where(col("source_slug").isNotNull() | (col("backlink_count") == 0))
        .select("slug", "source_slug", "source_title", "backlink_count")
    )


def compute_node_degrees(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's label, degree (a self-loop counts once) and display weight."""
    node = col("node")
    tag_prefix = f"{slugs.TAG_FOLDER}/"
    endpoints = edges.select(explode(array_distinct(array("src", "dst"))).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("degree"))
    nodes = (
        pages.select(page_node().alias("node"), "title")
        .join(degrees, "node", "full")
        .fillna({"degree": 0})
    )
    tag_label = concat(lit("#"), substr(node, lit(len(tag_prefix) + 1)))
    label = when(node.startswith(tag_prefix), tag_label).otherwise(col("title"))
    return nodes.select(
        node, label.alias("label"), "degree", (2 + sqrt("degree")).alias("weight")
    )


def compute_local_graph_sizes(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return exact node and edge counts for the subgraph induced by each page and its neighbours.

    An edge between two neighbours closes a triangle. Triangles are enumerated by orienting each
    edge from its lower-degree to its higher-degree endpoint. This bounds every out-degree by
    sqrt(2 * edges) and leaves hubs with very few outgoing edges.
    """
    min_node = least("src", "dst").alias("src")
    max_node = greatest("src", "dst").alias("dst")
    undirected_edges = checkpoint(
        edges.groupBy(min_node, max_node).agg(count("*").alias("edges"))
    )
    is_self_loop = col("src") == col("dst")
    oriented_edges = checkpoint(_orient_by_degree(undirected_edges))
    loop_increments = undirected_edges.where(is_self_loop).select(
        _size_increment("src", 0, col("edges"))
    )
    neighbour_increments = oriented_edges.select(
        explode(
            array(
                _size_increment("src.node", 1, col("edges") + col("dst.loops")),
                _size_increment("dst.node", 1, col("edges") + col("src.loops")),
            )
        )
    )
    increments = (
        loop_increments.union(neighbour_increments)
        .union(_count_triangle_edges(oriented_edges))
        .toDF("gain")
        .select("gain.*")
    )
    totals = increments.groupBy("node").agg(
        F.sum("nodes").alias("nodes"), F.sum("edges").alias("edge_count")
    )
    page_totals = (
        pages.select("slug", page_node().alias("node"))
        .join(totals, "node", "left")
        .fillna(0)
    )
    return page_totals.select(
        "slug", (col("nodes") + 1).alias("node_count"), "edge_count"
    )


def _size_increment(node_col: str, node_count: int, edge_count: Column) -> Column:
    return struct(
        col(node_col).alias("node"),
        lit(node_count).alias("nodes"),
        edge_count.alias("edges"),
    )


def _orient_by_degree(undirected_edges: DataFrame) -> DataFrame:
    """Return non-loop edges as ``src`` and ``dst`` structs of (degree, node, loops), with ``src < dst``."""
    is_self_loop = col("src") == col("dst")
    endpoints = undirected_edges.withColumn(
        "node", explode(array_distinct(array("src", "dst")))
    )
    loop_count = F.sum(when(is_self_loop, col("edges")).otherwise(0))
    node_stats = endpoints.groupBy("node").agg(
        struct(
            count_if(~is_self_loop).alias("degree"), "node", loop_count.alias("loops")
        )
    )
    enriched_edges = undirected_edges.where(~is_self_loop)
    for endpoint in ("src", "dst"):
        enriched_edges = skew_join(
            enriched_edges, node_stats.toDF(endpoint, f"{endpoint}_facts"), [endpoint]
        )
    stats_cols = "src_facts", "dst_facts"
    return enriched_edges.select(
        least(*stats_cols).alias("src"), greatest(*stats_cols).alias("dst"), "edges"
    )


def _count_triangle_edges(oriented_edges: DataFrame) -> DataFrame:
    """For each vertex of each triangle, emit the number of edges between the other two vertices."""
    adjacency = oriented_edges.groupBy(col("src.node").alias("node")).agg(
        map_from_entries(collect_list(struct("dst.node", "edges")))
    )
    base_edges = adjacency.toDF("first", "from_first").select(
        "*", explode("from_first").alias("second", "between")
    )
    triangles = skew_join(
        base_edges, adjacency.toDF("second", "from_second"), ["second"]
    ).withColumn(
        "third",
        explode(array_intersect(map_keys("from_first"), map_keys("from_second"))),
    )
    third = col("third")
    return triangles.select(
        explode(
            array(
                _size_increment("first", 0, col("from_second")[third]),
                _size_increment("second", 0, col("from_first")[third]),
                _size_increment("third", 0, col("between")),
            )
        )
    )


def estimate_two_hop_reach(
    pages: DataFrame, edges: DataFrame, log_sketch_size: int = 11
) -> DataFrame:
    """Count the nodes within one hop (exact) and two hops (estimated) of each page, including itself.

    Enumerating all two-hop paths is quadratic in a hub's degree. Instead, each node's neighbours
    are aggregated into a HyperLogLog sketch, and the sketches of adjacent nodes are merged. At the
    default size, a sketch takes at most a kilobyte and has a standard error of 2.3%.
    """
    self_loops = build_graph_nodes(pages, edges).withColumn("other", col("node"))
    neighbours = checkpoint(symmetrize_edges(edges).union(self_loops).distinct())
    sketches = neighbours.groupBy(col("node").alias("via")).agg(
        hll_sketch_agg(xxhash64("other"), log_sketch_size).alias("sketch")
    )
    reach = (
        skew_join(neighbours.withColumnRenamed("other", "via"), sketches, ["via"])
        .groupBy("node")
        .agg(
            count("*").alias("one_hop"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )
    page_reach = pages.select("slug", page_node().alias("node")).join(reach, "node")
    return page_reach.select(
        "slug", "one_hop", greatest("one_hop", "estimate").alias("two_hops")
    )


def find_link_components(pages: DataFrame) -> DataFrame:
    """Assign each page to a connected component of the link graph, labelled by its smallest slug."""
    components = connected_components(build_link_graph(pages, show_tags=False))
    members = pages.select("slug", page_node().alias("node")).join(
        components, "node", "left"
    )
    members = checkpoint(
        members.select("slug", coalesce("component", "node").alias("component"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("slug").alias("island"),
        count("*").alias("island_size"),
        bool_or(col("slug") == slugs.INDEX).alias("has_home"),
    )
    return skew_join(members, component_stats, ["component"]).drop("component")
