"""Shared fixtures for the Spark session and example data."""

import os
from pathlib import Path

import pytest

from hireloom import build_session
from hireloom.sources.scratch import scratch_scope
from tests.support import Deployment


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Skip checksum files, which account for a third of the write time for tiny tables.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def example_data():
    """Return a function that resolves an example dataset name, such as `sf0.01`, to its path."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )

    def get_dataset_path(name):
        dataset_dir = Path(os.environ["TEST_DATA_DIR"]) / name
        if name == "odd" and not dataset_dir.is_dir():
            pytest.skip("This copy of the example data has no tables with odd rows")
        return str(dataset_dir)

    return get_dataset_path


@pytest.fixture
def deployment(spark, tmp_path):
    """Create a test warehouse with initially empty input tables."""
    return Deployment(spark, tmp_path)
