"""Fixtures shared by all tests."""

import os

import pytest

from botsift.operators.skew import GROUP_ROWS_SETTING
from botsift.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Days and hours must be UTC in any session time zone, so test with an unusual offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    """Return the path to a sample dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def hot_groups(spark):
    """Lower the skew threshold so that any group of more than three rows is treated as skewed."""
    spark.conf.set(GROUP_ROWS_SETTING, "3")
    yield
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(params=["ordinary groups", "hot groups"])
def any_group_size(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "hot groups":
        request.getfixturevalue("hot_groups")
