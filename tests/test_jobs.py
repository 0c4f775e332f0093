"""Tests common to all jobs: empty input, individual steps, physical plans, and the CLI."""

import csv
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskweave import cli
from riskweave.plans import tables
from riskweave.sources.storage import get_shared_folder
from riskweave.sources.workspace import Workspace
from tests import awkward

JOBS = cli.find_jobs()
STEPS = {name for name, job in JOBS.items() if ".steps." in job.__module__}
# Expected row counts for reports that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    **dict.fromkeys(["ingest", "data_quality_report", "approx_quality_report"], 93),
    **dict.fromkeys(
        ["threshold_sweep", "workload_estimate", "labelled_threshold_precision"], 19
    ),
    "privacy_validation_summary": 45,
    "rule_limit_sweep": 15,
    "suppressor_impact": 10,
    "shadow_summary": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


def physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_scoring_shuffles_once_for_deduplication_and_once_for_account_features(
    spark, small_dir
):
    plan = physical_plan(JOBS["net_risk_score"](spark, small_dir))
    assert re.findall(r"Exchange \w+\((\w+)#", plan) == ["account_id", "transactionid"]
    assert plan.count("Exchange") == 2


def test_plan_partially_deduplicates_before_shuffle_and_prunes_columns(
    spark, small_dir
):
    plan = physical_plan(JOBS["recurring_amounts"](spark, small_dir))
    assert (
        re.search("WindowGroupLimit.*Partial", plan)
        and "dbtr_nm" not in plan
        and "usr_id" not in plan
    )


def test_skew_handling_materializes_only_narrow_projection_of_skewed_accounts(
    spark, awkward_dir, split_small_groups
):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    features_df = tables.get_feature_table(Workspace(spark, awkward_dir))
    scans = re.findall(
        r"FileScan parquet \[[^\]]*credttm[^\]]*\]", physical_plan(features_df)
    )
    assert len([scan for scan in scans if "cardno" in scan]) == 2
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*(?:credttm|_micros)#",
                physical_plan(features_df),
            )
        )
        <= 4
    )
    rows = features_df.collect()
    assert re.search(r"ReusedExchange \[tblid", physical_plan(features_df))
    materialized = [
        pq.read_table(folder) for folder in set(shared_dir.iterdir()) - existing_paths
    ]
    assert materialized and all(
        table.num_columns < 8 and table.num_rows < len(rows) / 2
        for table in materialized
    )


def test_cli_runs_job_and_exports_csv(spark, small_dir, tmp_path):
    cli.main(
        [
            "threshold_sweep",
            small_dir,
            f"{tmp_path}/out",
            "--set",
            "grid.highs=[5]",
            "--csv",
            f"{tmp_path}/csv",
        ]
    )
    rows = [
        row
        for part in tmp_path.glob("csv/*/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert sorted(row["medium_threshold"] for row in rows) == ["2", "3", "4"]
