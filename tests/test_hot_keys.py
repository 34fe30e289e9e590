"""Core operators return complete results and distribute work across tasks under data skew."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    lit,
    nullif,
    pmod,
    repeat,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from dockmark.operators import graphs, relational
from dockmark.operators.site import graph
from dockmark.queries import readings, site
from dockmark.sources import tables
from tests.support import assert_same_rows, get_executed_plan, group, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 101).cast("string")
    return spark.range(40_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_skew_join_applies_when_other_side_is_aggregated(skewed, set_options):
    set_options(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    assert "skew=true" not in get_executed_plan(
        skewed.join(skewed.groupBy("key").count(), "key", "left")
    )
    result_df = relational.with_group_size(skewed, "key", "size")
    assert "skew=true" in get_executed_plan(result_df)
    assert collect_tuples(result_df.where("key = '0'").groupBy("size").count()) == [
        (20_198, 20_198)
    ]


def test_number_within_groups_matches_window_row_number(skewed, set_options):
    set_options(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(desc("value"))), F.count("*").over(window)
    )
    assert_same_rows(
        collect_tuples(relational.number_within_groups(skewed, "key", [desc("value")])),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("hot_key_rows", [5000, 10**9], ids=["thinned", "overlooked"])
def test_clustered_dedup_matches_plain_dedup(skewed, monkeypatch, hot_key_rows):
    monkeypatch.setattr(relational, "_HOT_KEY_ROWS", hot_key_rows)
    df = skewed.withColumns(
        {"day": nullif(pmod("value", 2), lit(0)), "key": nullif("key", lit("5"))}
    )
    deduped_df = relational.dedup_latest(df, ["key", "day"], ["value"], gather_by="day")
    assert ("row_number(), 1, Partial" in get_executed_plan(deduped_df)) == (
        hot_key_rows == 5000
    )
    assert_same_rows(
        collect_tuples(deduped_df),
        collect_tuples(relational.dedup_latest(df, ["key", "day"], ["value"])),
    )


def test_clustered_dedup_bounds_partition_size_as_row_count_or_width_grows(
    spark, monkeypatch
):
    task_bytes = 8 * 2**20
    monkeypatch.setattr(relational, "_TASK_BYTES", task_bytes)
    # One day has half of the rows.
    day = greatest(col("id") % 10, lit(4)).alias("day")
    for row_count, width in [(20_000, 400), (160_000, 400), (20_000, 3200)]:
        df = spark.range(row_count).select(
            "id", day, repeat(lit("x"), width).alias("text")
        )
        deduped_df = relational.dedup_latest(
            df, ["id", "day"], ["text"], gather_by="day"
        )
        rows_per_partition = [
            count
            for _, count in collect_tuples(
                deduped_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert sum(rows_per_partition) == row_count
        assert max(rows_per_partition) * width < 1.5 * task_bytes


@pytest.mark.parametrize("copies", [0, 1, 2000])
def test_clustered_dedup_handles_null_keys_duplicates_and_empty_input(spark, copies):
    latest = [(None, None, 2), (None, 1, None), ("", None, 1), ("a", 1, 0)]
    distinct_df = spark.createDataFrame(
        [*latest, (None, None, 1), ("a", 1, None)], "key string, day int, value int"
    )
    df = distinct_df.crossJoin(spark.range(copies)).drop("id")
    deduped_df = relational.dedup_latest(df, ["key", "day"], ["value"], gather_by="day")
    assert_same_rows(collect_tuples(deduped_df), latest if copies else [])


@pytest.mark.parametrize("hot_key_rows", [5000, 10**9], ids=["thinned", "overlooked"])
def test_clustered_dedup_scans_input_only_twice(
    spark, skewed, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(relational, "_HOT_KEY_ROWS", hot_key_rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    deduped_df = relational.dedup_latest(
        skewed.mapInArrow(count_rows, skewed.schema),
        ["key"],
        ["value"],
        gather_by="key",
    )
    assert_same_rows(
        collect_tuples(deduped_df), collect_tuples(skewed.groupBy("key").max("value"))
    )
    assert rows_read.value == 2 * skewed.count()


def test_hot_key_pruning_handles_nulls_and_duplicates_and_keeps_latest_rows(spark):
    row_id = col("id")
    key = when(row_id % 3 == 1, "copies").when(row_id % 3 == 2, "mostly null")
    time = when(row_id.isin(2, 5), 7).when(key.isNull(), -(row_id % 2))
    position = when(~key.eqNullSafe("copies"), array(lit(0), row_id))
    df = spark.range(150_000).select(lit(None).cast("date"), key, time, position)
    key_cols = ["day", "key"]
    order_cols = ["time", "position"]
    df = df.toDF(*key_cols, *order_cols)
    latest = [
        (None, None, 0, [0, 149_994]),
        (None, "copies", None, None),
        (None, "mostly null", 7, [0, 5]),
    ]
    assert_same_rows(
        collect_tuples(
            relational.dedup_latest(df, key_cols, order_cols, gather_by="day")
        ),
        latest,
    )
    sample_df = df.sample(relational._SAMPLE_FRACTION, seed=0)
    assert (
        relational._prune_hot_keys(df, sample_df, key_cols, order_cols).count() < 7500
    )


def test_skips_broadcast_above_size_limit(skewed):
    assert (
        relational.broadcast_if_small(skewed, relational.BROADCAST_BYTE_LIMIT + 1)
        is skewed
    )


def test_only_small_tables_are_repartitioned_before_parsing(
    spark, sample_dir, monkeypatch
):
    lines_df = tables.read_table(spark, sample_dir, "drop_lines")
    monkeypatch.setattr(tables, "_WORTH_A_TASK", 1)
    rows_per_partition = dict(
        collect_tuples(
            tables.repartition_if_small(lines_df).groupBy(spark_partition_id()).count()
        )
    )
    assert (len(rows_per_partition), sum(rows_per_partition.values())) == (
        spark.sparkContext.defaultParallelism,
        lines_df.count(),
    )
    monkeypatch.setattr(
        tables, "_ROW_GROUP_BYTES", tables.get_input_size_bytes(lines_df) - 1
    )
    assert tables.repartition_if_small(lines_df) is lines_df


def test_district_availability_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, sample_dir, set_options
):
    set_options({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(readings.district_availability(spark, sample_dir))
    assert "In(estado, [libre,ocupado])" in plan
    assert "row_number(), 1, Partial" in plan
    assert "_batch_id" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        site.search_by_tag,
        site.search_snippets,
        site.graph_neighbourhood,
        site.backlinks,
    ],
)
def test_queries_use_only_equi_joins(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_local_graph_sizes_around_hub_are_exact(spark):
    spoke_count = 30_000
    links = array(lit("0"), ((col("id") % spoke_count) + 1).cast("string"))
    pages_df = spark.range(spoke_count + 1).select(
        col("id").cast("string").alias("slug"), links.alias("links")
    )
    sizes_df = graph.compute_local_graph_sizes(
        pages_df, graph.build_link_graph(pages_df, show_tags=False)
    )
    size_counts = collect_tuples(sizes_df.groupBy("node_count", "edge_count").count())
    assert_same_rows(
        size_counts,
        [(spoke_count + 1, 2 * spoke_count + 2, 1), (4, 7, 3), (4, 6, spoke_count - 3)],
    )


def test_connected_components_merge_across_partitions_and_batches(spark, set_options):
    set_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    nodes = [str(number) for number in Random(1).sample(range(3000), 3000)]
    chain = nodes[:2000]
    star = nodes[2000:2900]
    pairs = nodes[2900:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    rows = collect_tuples(
        graphs.connected_components(
            spark.createDataFrame(edges, "src string, dst string").repartition(8)
        )
    )
    components = [
        sorted(node for node, _ in members)
        for members in group(rows, lambda row: row[1]).values()
    ]
    assert_same_rows(
        components, map(sorted, [chain, star, *zip(pairs[::2], pairs[1::2])])
    )


def test_shortest_paths_in_long_cycle(spark):
    size = 37
    edges_df = spark.createDataFrame(
        [(str(i), str((i + 1) % size)) for i in range(size)], "src string, dst string"
    )
    expected = [
        (str(i), str((i + hops) % size), hops)
        for i in range(size)
        for hops in range(1, size + 1)
    ]
    assert_same_rows(collect_tuples(graphs.find_shortest_paths(edges_df)), expected)


def test_shortest_paths_through_hub_avoid_join_explosion(spark):
    spoke_count = 1000
    out_edges_df = spark.range(spoke_count).selectExpr(
        "'hub' AS src", "string(id) AS dst"
    )
    # Path doubling would produce a billion-row join here.
    paths_df = graphs.find_shortest_paths(
        out_edges_df.union(out_edges_df.select("dst", "src"))
    )
    assert_same_rows(
        collect_tuples(paths_df.groupBy("hops").count()),
        [(1, 2 * spoke_count), (2, spoke_count**2 + 1)],
    )
