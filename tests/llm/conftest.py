"""Fixtures for the corpus operators."""

import pytest

from botsift.llm.frames import BROADCAST_BYTES_SETTING


@pytest.fixture
def nothing_fits(spark, hot_groups):
    """Force large-input plans by disabling broadcasts and treating small groups as hot keys."""
    spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_plan(request):
    """Run a test with both the broadcast (small input) and shuffle (large input) plans."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")
