"""Tests that approximate reports stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from riskweave.operators.profiles import frequent_devices_and_ips
from riskweave.plans.ingestion import approx_quality_report
from riskweave.plans.profiles import approx_busiest_devices_and_ips
from riskweave.plans.reports import approx_feature_percentiles
from tests.support import collect_rows, run_duckdb_statement


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(report_df, true_counts: dict) -> None:
    estimates = {
        (row["kind"], row["value"]): row["approx_logins"]
        for row in collect_rows(report_df)
    }
    totals = Counter()
    for (kind, _), count in true_counts.items():
        totals[kind] += count
    assert {
        key for key, count in true_counts.items() if count >= totals[key[0]] / 500
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            abs(estimate - true_counts[key])
            <= totals[key[0]] / 1000
            <= true_counts[key]
        )


def test_approx_distinct_counts_are_within_error_bounds(spark, input_dir):
    exact = {
        (row["dataset"], row["column"]): row
        for row in run_duckdb_statement("union_quality_reports", input_dir)
    }
    report = collect_rows(approx_quality_report(spark, input_dir))
    assert len(report) == len(exact) == 93
    for row in report:
        expected = exact[row["dataset"], row["column"]]
        assert row["approx_unique_count"] == pytest.approx(
            expected["unique_count"], rel=0.05
        )
        assert (row["null_percent"], row["dtype"]) == (
            pytest.approx(expected["null_percent"]),
            expected["dtype"],
        )


def test_device_and_ip_heavy_hitters_are_within_error_bounds(spark, input_dir):
    exact = {
        (row["kind"], row["value"]): row["logins"]
        for row in run_duckdb_statement("device_and_ip_usage", input_dir)
    }
    assert_heavy_hitters(approx_busiest_devices_and_ips(spark, input_dir), exact)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    device_expr = "case when id % 500 = 0 then 'frequent' when id % 1001 = 1 then 'too rare' else string(id) end"
    logins_df = spark.range(300_000).selectExpr(f"{device_expr} as lst_lgin_dev_id")
    assert_heavy_hitters(
        frequent_devices_and_ips(logins_df),
        Counter(("device", row["lst_lgin_dev_id"]) for row in collect_rows(logins_df)),
    )
