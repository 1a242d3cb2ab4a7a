"""Shared fixtures: a local SparkSession and the input data directories for the jobs."""

import os
from pathlib import Path

import pytest

from fleetlens.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.data import write_tables
from tests.plans import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny queries, so keep memory pages and the SQL UI history small.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small dataset in which nearly every row is an edge case, and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def data_folder(spark, tmp_path):
    """Return a function that writes tables (lists of dicts) and returns their directory. Repeated calls append."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def in_a_store(spark, tmp_path_factory):
    """Return a function that maps a temporary path to a Hadoop-only ViewFS URI, simulating HDFS or an object store."""
    root = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./data", root.as_uri()
    )
    return lambda path: f"viewfs://store/data/{Path(path).relative_to(root)}"


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    dataframe_class, plans = type(spark.range(0)), []
    get_writer = dataframe_class.write.fget

    def record_plan_and_get_writer(df):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(dataframe_class, "write", property(record_plan_and_get_writer))
    return plans


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
