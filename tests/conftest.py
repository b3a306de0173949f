import os
import tempfile

import pytest

from roadpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("roadpulse-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.driver.memory": "6g", "spark.ui.showConsoleProgress": "false",
                             "spark.sql.autoBroadcastJoinThreshold": "10MB"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")
