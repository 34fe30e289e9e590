"""Every exact query matches its SQL or naive reference implementation on sample and edge-case tables."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from dockmark.queries import drops, notes, observations, readings, site, web_pages
from dockmark.queries.sql import load_statements
from tests.naive import drops as naive_drops
from tests.naive import notes as naive_notes
from tests.naive import site as naive_site
from tests.naive import web_pages as naive_web_pages
from tests.support import Tables, assert_same_rows


def get_module_functions(*modules):
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = get_module_functions(drops, readings, observations, notes, site, web_pages)
NAIVE_QUERIES = get_module_functions(
    naive_drops, naive_notes, naive_site, naive_web_pages
)
SQL_STATEMENTS = load_statements()
QUERIES_WITH_NAIVE_VERSION = sorted(QUERIES.keys() & NAIVE_QUERIES.keys())
NONDETERMINISTIC_COLUMNS = {"drop_ingest": "_batch_id", "run_metrics": "id_batch"}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a future per query. Queries run concurrently because on small tables they mostly wait on Spark jobs.

    Plans must not contain Cartesian products, nested loop joins or row-at-a-time Python UDFs.
    """

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        table = df.toArrow()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return table

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in [*SQL_STATEMENTS, *QUERIES_WITH_NAIVE_VERSION]
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(results, data_dir, name):
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(table_path)).create_view(table_path.stem)
    expected = conn.sql(SQL_STATEMENTS[name])
    actual = results[name].result()
    assert actual.column_names == expected.columns
    assert actual.num_rows
    assert_same_rows(
        (tuple(row.values()) for row in actual.to_pylist()), expected.fetchall()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_NAIVE_VERSION)
def test_query_matches_naive_version(results, data_dir, name):
    rows = results[name].result().to_pylist()
    assert rows
    if name in NONDETERMINISTIC_COLUMNS:
        (batch_id,) = {row.pop(NONDETERMINISTIC_COLUMNS[name]) for row in rows}
        assert re.fullmatch("batch_20250401060000_[0-9a-f]{8}", batch_id)
    assert_same_rows(
        (tuple(row.values()) for row in rows), NAIVE_QUERIES[name](Tables(data_dir))
    )


def test_only_estimates_and_models_lack_reference_implementation():
    assert QUERIES.keys() - NAIVE_QUERIES.keys() - SQL_STATEMENTS.keys() == {
        "approx_reporting_stations",
        "approx_slot_quantiles",
        "approx_two_hop_reach",
        "availability_forecast",
        "station_fault_risk",
        "station_week_clusters",
    }
