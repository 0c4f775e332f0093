"""Tests that results are invariant to input row order, file partitioning and duplicate rows."""

import random

import pytest

from riskweave.cli import find_jobs
from riskweave.sources.schemas import ACCOUNT_LINKS, BANK_FEEDS, DECISIONS
from tests import awkward
from tests.support import assert_rows_equal

JOBS = find_jobs()


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory) -> str:
    """Write each edge-case table to five files in random order, with one row duplicated to a third of the total."""
    folder = tmp_path_factory.mktemp("scrambled")
    rng = random.Random(8)
    for feed in (*BANK_FEEDS, ACCOUNT_LINKS, DECISIONS):
        rows = awkward.tables()[feed.table]
        rows = rows + [rows[7]] * (len(rows) // 2)
        rng.shuffle(rows)
        for file_index in range(5):
            awkward.append_file(folder, feed, rows[file_index::5])
    return str(folder)


@pytest.mark.parametrize(
    "name", ["isolation_forest_fit", "hybrid_alerts", "stream_feedback_join"]
)
def test_results_are_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_dir, scrambled_dir, name
):
    assert_rows_equal(JOBS[name](spark, scrambled_dir), JOBS[name](spark, awkward_dir))
