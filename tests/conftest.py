"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from billflow.queries import get_named_queries
from billflow.session import build_session, settings
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            # DST starts at midnight here, exposing any time zone conversion of wall-clock times.
            "spark.sql.session.timeZone": "America/Santiago",
            # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Keep shuffle files isolated and uncompressed so tests can search them for numbers.
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.shuffle.compress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_runs(request, spark, data_dir):
    """Run the selected tests' named queries concurrently to save time; return futures by name."""
    names = {
        mark.args[0]
        for test in request.session.items
        for mark in test.iter_markers("query")
    }

    def run_query(name):
        return get_named_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name) for name in sorted(names, reverse=True)
        }


@pytest.fixture
def result(request, query_runs):
    """Return the Arrow result of the query named in the test's `query` marker."""
    return query_runs[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to plan small inputs like large ones."""
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with both the small-input and the large-input query plan."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
