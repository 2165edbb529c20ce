import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import write_edge_case_dataset, write_dataset
from tests.support import settings
from vitrine.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    SESSION_SETTINGS,
    WHOLE_FILE_BYTES,
)
from vitrine.storage.scratch import CHECKPOINT_SETTING
from vitrine.storage.warehouse import scratch_warehouse

# These thresholds force small test inputs through the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES.key: -1,
    ROWS_PER_TASK.key: 9,
    WHOLE_FILE_BYTES.key: 200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        # As on a cluster, tasks cannot import the package from the working directory.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "as_if_large" else {}):
        yield


@pytest.fixture
def warehouse(spark):
    with scratch_warehouse(spark) as empty_warehouse:
        yield empty_warehouse
