import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("building_survey", "subscription_blocks", "billed_volume", "billed_value")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("aqueduct-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="aqueduct-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    candidates = [f"{data_dir}/odd", path]
    for c in candidates:
        if os.path.exists(f"{c}/building_survey.parquet"):
            return c
    pytest.skip("no odd tables next to the test data")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="aqueduct-run-")
