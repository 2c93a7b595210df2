import os
import sys
import tempfile
import time

import pytest

from casematch.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="casematch-test-ck-")
    s = build_session("local[8]", app_name="casematch-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ck, "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="casematch-test-")
