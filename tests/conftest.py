import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("sluice-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sluice-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_data_dir():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_data_dir():
    return os.path.join(_data_root(), "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
