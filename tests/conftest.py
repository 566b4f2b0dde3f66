"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from eventloom.session import build_session
from tests.awkward import MAPPING, write_edge_case_tables
from tests.builders import write_tables
from tests.comparing import JobResultCache
from tests.model.world import World


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "8g",
            # On tables this small, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the realistic sample dataset."""
    return World(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a small dataset of edge cases that still conform to the table schemas."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return World(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a dataset in which every table except the mapping is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, event_map=MAPPING)
    return World(data_dir)


@pytest.fixture(scope="session", autouse=True)
def runs(request, spark, awkward, sample, empty, tmp_path_factory):
    """Yield job result caches keyed by dataset name.

    Query planning dominates runtime on small tables, so the jobs named in the selected tests'
    parameters are started up front and run concurrently, with a separate session per dataset.
    """
    pool = ThreadPoolExecutor(6)
    datasets = {"awkward": awkward, "sample": sample, "empty": empty}
    caches = {
        name: JobResultCache(
            spark.newSession(), world, tmp_path_factory.mktemp("output"), pool
        )
        for name, world in datasets.items()
    }
    for test in request.session.items:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if params.keys() >= {"tables", "job"}:
            caches[params["tables"]].start(params["job"])
    yield caches
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def sample_runs(runs):
    return runs["sample"]


@pytest.fixture
def awkward_runs(runs):
    return runs["awkward"]


@pytest.fixture
def patch_library(runs, monkeypatch):
    """Return `monkeypatch` after all background jobs finish, so patches cannot affect them."""
    for cache in runs.values():
        cache.finish()
    return monkeypatch


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
