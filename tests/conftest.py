from __future__ import annotations

import os
from pathlib import Path

import pytest

from dockmark.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and DST exposes code that assumes a UTC session.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    # Stop tasks from importing the package from the working directory, to mimic executors without it installed.
    settings["spark.executorEnv.PYTHONSAFEPATH"] = "1"
    # On tables this small the JVM's optimising compiler costs more time than it saves.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    # Retry failed tasks, as on a cluster.
    session = build_session(
        4,
        settings
        | {"spark.driver.extraJavaOptions": jvm_options, "spark.master": "local[4,2]"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 to run the tests on the sample tables"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_options(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
