"""Graph views: the subgraph to render around a requested page.

Requests have ``request_id``, ``slug`` and ``max_hops``, where null means one hop and a negative
value means the whole graph. Requests that start at the same node share one traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence

from dockmark.operators.graphs import breadth_first_search
from dockmark.operators.relational import skew_join
from dockmark.operators.site.graph import build_graph_nodes, page_node
from dockmark.workspace import checkpoint


def select_view_nodes(
    pages: DataFrame, edges: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, node, hops)``, always including the start node; whole-graph views have null hops."""
    edges = checkpoint(edges)
    whole_graph_nodes = _replicate_for_whole_graph_requests(
        build_graph_nodes(pages, edges), requests
    )
    return _find_local_nodes(edges, requests).unionByName(
        whole_graph_nodes, allowMissingColumns=True
    )


def select_view_edges(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, src, dst, kind)`` for edges with both endpoints in a request's view."""
    edges = checkpoint(edges)
    view_nodes = _find_local_nodes(edges, requests).drop("hops")
    # Join on src first so the fan-out is bounded by a page's out-degree, regardless of a hub's in-degree.
    outgoing_edges = skew_join(
        edges, view_nodes.withColumnRenamed("node", "src"), ["src"]
    )
    view_edges = skew_join(
        outgoing_edges,
        view_nodes.withColumnRenamed("node", "dst"),
        ["request_id", "dst"],
        "left_semi",
    )
    return view_edges.select("request_id", *edges.columns).unionByName(
        _replicate_for_whole_graph_requests(edges, requests)
    )


def _parse_view_requests(requests: DataFrame) -> DataFrame:
    valid_requests = requests.where(col("slug").isNotNull())
    return valid_requests.select(
        "request_id",
        page_node().alias("start"),
        coalesce("max_hops", lit(1)).alias("radius"),
    )


def _find_local_nodes(edges: DataFrame, requests: DataFrame) -> DataFrame:
    local_requests = _parse_view_requests(requests).where(col("radius") >= 0)
    reachable_nodes = breadth_first_search(
        edges, local_requests.groupBy("start").agg(F.max("radius").alias("radius"))
    )
    view_nodes = skew_join(reachable_nodes, local_requests, ["start"]).where(
        col("hops") <= col("radius")
    )
    return view_nodes.select("request_id", "node", "hops")


def _replicate_for_whole_graph_requests(
    df: DataFrame, requests: DataFrame
) -> DataFrame:
    """Replicate ``df`` for each whole-graph request, using a salted join so neither side needs to be small."""
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    whole_graph_requests = _parse_view_requests(requests).where(col("radius") < 0)
    whole_graph_requests = whole_graph_requests.select(
        "request_id", explode(sequence(lit(0), lit(num_salts - 1))).alias("lane")
    )
    return (
        df.withColumn("lane", pmod(F.hash(*df.columns), lit(num_salts)))
        .join(whole_graph_requests, "lane")
        .drop("lane")
    )
