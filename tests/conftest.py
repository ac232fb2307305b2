"""Shared local Spark session and fixtures that force large-data code paths on small inputs."""

import os

import pytest

from linkloom.plans import loops
from linkloom.plans.skew import MIN_HOT_ROWS_SETTING
from linkloom.session import build_session, scoped_settings
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the sample tables at the smallest scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small edge-case tables with dirty and skewed data, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and lower the hot key threshold to 12 rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_HOT_ROWS_SETTING: "12",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the number of links scanned per step, reusing each index for four steps."""
    scan_sizes = []
    link_counts = {}
    original_receive = loops.LinkIndex.receive

    def record_scan(index, *args):
        if index not in link_counts:
            link_counts[index] = index.links.count()
        scan_sizes.append(link_counts[index])
        return original_receive(index, *args)

    monkeypatch.setattr(loops.LinkIndex, "receive", record_scan)
    with scoped_settings(spark, {loops.STEPS_PER_INDEX_SETTING: "4"}):
        yield scan_sizes
