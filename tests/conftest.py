import os
import tempfile

import pytest

from shopflow.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={"spark.sql.shuffle.partitions": "8",
                                             "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
