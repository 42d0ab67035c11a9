import os
from pathlib import Path
from uuid import uuid4

import pytest

from eventfold.session import local_session
from eventfold.storage import Warehouse
from tests.awkward import write_edge_case_dataset

# Thousands of tiny jobs gain nothing from the optimising JIT, and spawn many `chmod` processes.
QUICK_START_JVM = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms3g",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST, to expose any time zone dependence."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": " ".join(QUICK_START_JVM),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(test_data, tmp_path_factory):
    """Return data folders by name: the generated datasets and a small edge-case dataset."""
    edge_case_folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(edge_case_folder, configuration=test_data / "sf0.001")
    folders_by_scale = {
        name: str(test_data / name) for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {"awkward": str(edge_case_folder), **folders_by_scale}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house", f"test_{uuid4().hex[:8]}")


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_options = {}

    def set_options(options):
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
