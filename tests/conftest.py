"""The shared Spark session and test settings."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose expressions that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Create a data directory of edge cases: ties, boundary values and malformed rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(params=["small", "large"])
def either_scale(request, spark):
    """Run a test with the default settings, then with those that force large-table code paths."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield
