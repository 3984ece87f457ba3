import os
import tempfile

import pytest

from panelhouse.session import build_session

# Folder holding sf0.001, sf0.01 and sf0.1; required, no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": f"{work}/checkpoints",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
