import tempfile

import pytest

from leakledger.session import build_session
from stored_tables import data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="leakledger-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leakledger-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="leakledger-test-")
