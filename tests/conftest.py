"""Shared fixtures: the Spark session and the two datasets used to test most jobs."""

import os
import sys
from pathlib import Path

import pytest

from tenderlake.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from tenderlake.session import build_session
from tenderlake.sources.layout import BUCKET_SETTING
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import Dataset, settings

# Force small tables through the code paths for large, skewed data, in a non-UTC time zone.
STRESS_SETTINGS = {
    HOT_KEY_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# The tests run thousands of jobs too short to benefit from the optimizing JIT compiler, and Hadoop
# spawns a process for every file they write.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC -XX:MetaspaceSize=600m",
    "-Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else "",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tenderlake-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            # Checksum files would double the number of small files that the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the sample dataset at the scale factor set by TEST_SCALE."""
    return Dataset(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a small synthetic dataset with nulls, ties, duplicates, corrupt data and hot keys."""
    seed = int(os.environ.get("TEST_SEED", "1"))
    return Dataset.write(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed)
    )


@pytest.fixture
def harsh(spark):
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture
def no_broadcasts(spark, harsh):
    """Apply the stress settings with a zero size threshold, so no table is broadcast."""
    with settings(spark, {BROADCAST_SETTING: "0"}):
        yield


@pytest.fixture
def small_buckets(spark):
    """Lower the bucket size so tables of a few hundred rows are bucketed like large ones."""
    with settings(spark, {BUCKET_SETTING: "5000"}):
        yield


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    """Parametrize over both datasets, applying the stress settings to the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("harsh")
    return request.getfixturevalue(request.param)
