"""Shared fixtures for the Spark session and test input directories."""

import os
from pathlib import Path

import pytest

from tests import samples
from tests.helpers import write_inputs
from tradeloom.session import build_session
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import PartitionLayout, Outputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Without its native library, Hadoop spawns a process for every local file it writes.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def worked_folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("worked"), samples.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def untidy_folder(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("untidy"), samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def worked(spark, worked_folder):
    return Inputs(spark, worked_folder)


@pytest.fixture(scope="session")
def untidy(spark, untidy_folder):
    return Inputs(spark, untidy_folder)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path / "out", PartitionLayout.BY_YEAR)


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
