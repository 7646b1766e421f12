import os
import tempfile
import time

import pytest

from wikipulse.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wikipulse-test-")
    session = build_session("wikipulse-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/shared",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="wikipulse-scratch-")


def dataset(name: str) -> str:
    """A dataset folder under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_ROOT, name)
