"""Shared fixtures for the Spark session and test warehouse directories."""

import os
from pathlib import Path

import pytest

from clickloom.session import build_session
from clickloom.sources.exports import load_model
from tests.warehouse import build_warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "clickloom-tests",
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample warehouse with realistic traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Build a small warehouse in which nearly every row is an edge case."""
    return build_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def deployed(spark, awkward_dir):
    """Load the latest model export from the edge-case warehouse."""
    return load_model(spark, awkward_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override the session config for one test and restore it afterwards."""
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


@pytest.fixture
def at_scale(configure):
    """Disable broadcasts and partition coalescing to exercise the large-data code paths."""
    configure(
        {
            "spark.clickloom.broadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
