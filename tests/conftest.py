"""Shared Spark session and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from punctua import build_session
from tests.building import write_warehouse
from tests.comparing import rows_of
from tests.hostile import write_hostile_warehouse

# These settings only reduce the overhead of the thousands of tiny stages that the tests run.
TEST_SPARK_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **TEST_SPARK_CONFIG,
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.driver.memory": "6g",
            # A time zone with DST exposes unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    return write_hostile_warehouse(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("empty"), [], users=[], patterns=[], routes=[]
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a warehouse built from the given facts and tables, and return sorted rows."""

    def run_job(job, facts, **tables):
        return rows_of(job(spark, write_warehouse(tmp_path, facts, **tables)))

    return run_job


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
