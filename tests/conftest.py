import datetime as dt
import os
import tempfile

import pytest

from barflow.session import local_session

# The folder holding sf0.001, sf0.01, sf0.1 and the small odd copy.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="barflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="barflow-test-", dir="/tmp")


def series_rows(name, closes, start=dt.date(2020, 1, 1)):
    """(ticker, date, close) rows on consecutive days."""
    return [(name, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
