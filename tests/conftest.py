from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskweave import build_session
from riskweave.operators.skew import MIN_SKEW_ROWS_SETTING
from tests import awkward


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Query planning dominates the runtime on tiny tables; these two settings reduce its overhead.
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to catch time-zone-dependent arithmetic.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("riskweave tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the bank dataset with about 10,000 mandates."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the bank dataset with about 1,000 mandates."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small synthetic tables with dirty data, ties, late-arriving rows and skewed keys."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture
def split_small_groups(spark):
    """Lower the skew threshold so that small tables exercise the skew-handling code paths."""
    spark.conf.set(MIN_SKEW_ROWS_SETTING, "4")
    yield
    spark.conf.unset(MIN_SKEW_ROWS_SETTING)


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request):
    """Run a test both with and without ``split_small_groups``."""
    if request.param == "split groups":
        request.getfixturevalue("split_small_groups")
