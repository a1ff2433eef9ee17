"""Shared Spark session and source data fixtures."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from chartcue.session import build_session
from chartcue.sources.scratch import scratch_folder
from tests.support.hospital import Hospital
from tests.support.tangled import make_edge_case_hospital


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose zone-dependent arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Above this limit Spark evicts skipped stages, which `measured_work` looks up.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory):
    return make_edge_case_hospital(seed=7).write(tmp_path_factory.mktemp("tangled"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Hospital().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def scratch_files(spark):
    """Return a function that lists the contents of the session's scratch directory."""
    scratch_root = Path(urlparse(scratch_folder(spark, "probe")).path).parent
    return lambda: set(scratch_root.iterdir())


@pytest.fixture
def settings(spark):
    """Override the session config for one test. A value of None unsets the key."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))
