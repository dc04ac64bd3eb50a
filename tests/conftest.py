import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from patrolstream.session import build_session
    scratch = tempfile.mkdtemp(prefix="patrolstream-tests-")
    session = build_session("local[8]", 8, "patrolstream-tests", checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
