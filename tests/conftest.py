import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="churnscope-test-")


@pytest.fixture(scope="session")
def spark(work_dir):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{work_dir}/checkpoints")
        .config("spark.churnscope.output.dir", f"{work_dir}/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
