import os
import tempfile

import pytest

from sensorflow.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("sensorflow-tests", master="local[4]", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="sensorflow-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_ROOT}/odd"


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="sensorflow-case-")
