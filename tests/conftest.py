import os
import tempfile

import pytest

from roomflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="roomflow-tests", shuffle_partitions=8)
    ckpt = tempfile.mkdtemp(prefix="roomflow-test-ckpt-")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
