import os

import pytest

from casetrace.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="casetrace-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
