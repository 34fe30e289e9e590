"""Sketches stay within their error bounds, and models beat their baselines on held-out days."""

from __future__ import annotations

import math
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit

from dockmark.operators.site import graph
from dockmark.operators.stations import availability, models
from dockmark.queries import readings, site
from tests.naive.drops import reasons, silver
from tests.naive.site import Graph
from tests.support import Tables, assert_same_rows, group, collect_dicts, collect_tuples

MONDAY = date(2025, 3, 3)
CLEAN_SCHEMA = "id string, extraction_date date, slots_libres long"


def load_clean_rows(data_dir):
    return silver(
        row | {"line_id": row["seq"]} for row in Tables(data_dir).station_readings
    )


def group_by_station(rows):
    return group((row for row in rows if row["id"] is not None), lambda row: row["id"])


def held_out(rows):
    """Return (train, test) rows for each station with training data, holding out the last week."""
    stations = group_by_station(rows)
    test_start = max(
        row["extraction_date"] for days in stations.values() for row in days
    ) - timedelta(days=6)
    splits = (
        group(days, lambda row: row["extraction_date"] >= test_start)
        for days in stations.values()
    )
    return [(split[False], split.get(True, [])) for split in splits if False in split]


def test_distinct_station_counts_are_exact_at_low_cardinality(spark, data_dir):
    rows = [
        r
        for r in Tables(data_dir).station_readings
        if not reasons(r) and None not in (r["id"], r["barrio"])
    ]
    weeks = group(
        rows,
        lambda r: (
            r["barrio"],
            r["extraction_date"] - timedelta(r["extraction_date"].weekday()),
        ),
    )
    groups = weeks | group(rows, lambda row: (row["barrio"], None))
    expected = [
        (*key, len({row["id"] for row in group_rows}), len(group_rows))
        for key, group_rows in groups.items()
    ]
    assert_same_rows(
        collect_tuples(readings.approx_reporting_stations(spark, data_dir)), expected
    )


def test_high_cardinality_station_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    day = date_add(lit(MONDAY), (col("id") % 14).cast("int")).alias("extraction_date")
    valid_df = spark.range(140_000).select(
        col("id").cast("string"), lit("Centro").alias("barrio"), day
    )
    counts, counts_with_duplicates = (
        {
            row["week_start"]: row["stations"]
            for row in collect_dicts(availability.estimate_distinct_stations(df))
        }
        for df in (valid_df.coalesce(1), valid_df.union(valid_df).repartition(7))
    )
    assert counts == counts_with_duplicates
    assert counts == pytest.approx(
        {MONDAY: 70_000, MONDAY + timedelta(7): 70_000, None: 140_000}, rel=0.05
    )


def test_quantiles_have_a_small_rank_error(spark, data_dir):
    districts = group(load_clean_rows(data_dir), lambda row: row["barrio"])
    estimates = collect_tuples(readings.approx_slot_quantiles(spark, data_dir))
    assert {row[0] for row in estimates} == districts.keys() - {None}
    for barrio, count, *quantiles in estimates:
        values = [row["slots_libres"] for row in districts[barrio]]
        assert count == len(values)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.01) * count - 1
            )


def test_two_hop_reach_is_close_to_exact_count(spark, data_dir):
    naive_graph = Graph(Tables(data_dir).site_pages)
    estimates = {
        slug: sizes
        for slug, *sizes in collect_tuples(site.approx_two_hop_reach(spark, data_dir))
    }
    assert estimates.keys() == set(naive_graph.slugs.values())
    for node, slug in naive_graph.slugs.items():
        one_hop, two_hops = estimates[slug]
        assert one_hop == len(naive_graph.around(node, 1)) <= two_hops
        assert two_hops == pytest.approx(
            len(naive_graph.around(node, 2)), rel=0.1, abs=2
        )


def test_two_hop_reach_counts_all_nodes_reachable_through_hub(spark):
    pages_df = spark.range(20_000).selectExpr(
        "string(id) AS slug", "array('hub') AS tags", "array('') AS links"
    )
    sizes_df = (
        graph.estimate_two_hop_reach(pages_df, graph.build_link_graph(pages_df))
        .select("one_hop", "two_hops")
        .distinct()
    )
    assert all(
        row == (2, pytest.approx(20_001, rel=0.1)) for row in collect_tuples(sizes_df)
    )


def test_forecast_covers_held_out_readings(spark, data_dir):
    forecast = collect_tuples(readings.availability_forecast(spark, data_dir))
    expected = [
        (
            row["id"],
            row["extraction_date"],
            row["slots_libres"],
            fmean(day["slots_libres"] for day in train_rows),
        )
        for train_rows, test_rows in held_out(load_clean_rows(data_dir))
        for row in test_rows
    ]
    assert_same_rows((row[:4] for row in forecast), expected)
    assert all(0 <= row[4] < math.inf for row in forecast)


def test_forecast_beats_station_mean_baseline(spark, sample_dir):
    forecast = collect_dicts(readings.availability_forecast(spark, sample_dir))
    model_mae, baseline_mae = (
        fmean(abs(row[name] - row["actual"]) for row in forecast)
        for name in ("predicted", "baseline")
    )
    assert model_mae < 0.75 * baseline_mae


def test_forecast_does_not_leak_same_day_or_future_data(spark):
    shift_start = MONDAY + timedelta(25)

    def predict_with_shift(shift):
        base_rows = [
            (str(station), MONDAY + timedelta(i), (i * station) % 11)
            for station in range(6)
            for i in range(28)
        ]
        rows = [
            (station, day, slots + shift * (day >= shift_start))
            for station, day, slots in base_rows
        ]
        forecast_df = models.forecast_free_docks(
            spark.createDataFrame(rows, CLEAN_SCHEMA)
        )
        return collect_tuples(
            forecast_df.where(col("extraction_date") <= shift_start).drop("actual")
        )

    assert_same_rows(predict_with_shift(10**15), predict_with_shift(0))


def test_fault_risk_covers_held_out_days(spark, data_dir):
    days = group(
        Tables(data_dir).station_readings,
        lambda row: (row["id"], row["extraction_date"]),
    )
    rows = [
        {"id": key[0], "extraction_date": key[1], "bad": all(map(reasons, day_rows))}
        for key, day_rows in days.items()
    ]
    risks = collect_tuples(readings.station_fault_risk(spark, data_dir))
    assert_same_rows(
        (row[:3] for row in risks),
        (tuple(row.values()) for _, test_rows in held_out(rows) for row in test_rows),
    )
    assert all(0 <= row[3] <= 1 for row in risks)


def test_fault_risk_auc_exceeds_threshold(spark, sample_dir):
    rows_by_label = group(
        collect_dicts(readings.station_fault_risk(spark, sample_dir)),
        lambda row: row["is_bad"],
    )
    bad_scores, good_scores = (
        np.array([row["risk"] for row in rows_by_label[is_bad]])
        for is_bad in (True, False)
    )
    assert (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2 > 0.7


def test_models_handle_degenerate_input(spark):
    constant_df = spark.createDataFrame(
        [("1", MONDAY + timedelta(i), 4) for i in range(10)], CLEAN_SCHEMA
    )
    assert [
        row["predicted"]
        for row in collect_dicts(models.forecast_free_docks(constant_df))
    ] == pytest.approx([4] * 7)
    assert {
        row["risk"]
        for row in collect_dicts(
            models.predict_fault_risk(constant_df.withColumn("is_bad", lit(False)))
        )
    } == {0}
    assert [
        row["cluster"]
        for row in collect_dicts(models.cluster_weekly_patterns(constant_df))
    ] == [0]
    assert models.cluster_weekly_patterns(constant_df.limit(0)).count() == 0


def test_weekly_profiles_are_normalised_weekday_means(spark, data_dir):
    expected = []
    for station, rows in group_by_station(load_clean_rows(data_dir)).items():
        weekdays = sorted(
            group(rows, lambda row: row["extraction_date"].weekday()).items()
        )
        means = [
            fmean(row["slots_libres"] for row in weekday_rows)
            for _, weekday_rows in weekdays
        ]
        if len(means) == 7 and sum(means):
            expected.append((station, [mean / sum(means) for mean in means]))
    assert_same_rows(
        collect_tuples(readings.station_week_clusters(spark, data_dir).drop("cluster")),
        expected,
    )


def test_within_cluster_variance_is_low(spark, sample_dir):
    stations = collect_dicts(readings.station_week_clusters(spark, sample_dir))
    profiles, clusters = (
        np.array([row[name] for row in stations]) for name in ("profile", "cluster")
    )
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
