"""Tests for features, scoring and tuning on small datasets with known results. All identifiers are synthetic."""

import math

import pytest

from riskweave import Limits, Thresholds
from riskweave.operators import profiles, scoring, tuning
from riskweave.operators.features import BASE_FEATURES
from riskweave.plans.tuning import (
    production_alerts,
    shadow_run,
    shadow_summary,
    threshold_sweep,
    tune_thresholds,
    workload_estimate,
)
from tests.awkward import mandate, tables, write_tables
from tests.support import collect_rows


def column(df, name: str) -> list:
    return [row[name] for row in collect_rows(df.orderBy("tblid"))]


def write_input(folder, transactions: list[tuple], **extra_tables) -> str:
    return write_tables(
        folder,
        {
            "mandates": [mandate(n, *row[:3]) for n, row in enumerate(transactions)],
            **extra_tables,
        },
    )


@pytest.fixture(scope="module")
def quiet_week(tmp_path_factory) -> str:
    """Write eight transactions whose only risk signal is rapid repeat activity."""
    transactions = [
        ("A1", "2025-07-23 17:42:42", 5660),
        ("A1", "2025-07-23 17:52:31", 5660),
        ("A1", "2025-07-23 17:56:18", 5660),
        ("A2", "2025-07-07 13:20:46", 5100),
        ("A2", "2025-07-07 13:23:42", 5100),
        ("A3", "2025-07-02 18:22:29", 13500),
        ("A4", "2025-07-20 13:06:30", 2092),
        ("A5", "2025-07-23 15:21:24", 66199),
    ]
    device_ip_pairs = zip(
        ["d1", "d1", None, None, None, None, "d2", "d3"],
        ["ip1"] * 4 + ["ip2", None, "ip3", "ip4"],
    )
    logins = [
        {"usr_id": f"U{n}", "lst_lgin_dev_id": d, "lst_lgin_ip": ip}
        for n, (d, ip) in enumerate(device_ip_pairs, start=1)
    ]
    return write_input(tmp_path_factory.mktemp("quiet"), transactions, logins=logins)


def test_device_consistency_subtracts_up_to_two_points_and_missing_features_default_to_zero(
    spark,
):
    features_df = spark.createDataFrame(
        [(n, 1, n) for n in (3, 4, 5, 6)],
        ["tblid", "high_value_flag", "device_consistency_score"],
    )
    features_df = features_df.withColumn(
        "strong_auth_flag", profiles.strong_auth_flag(Limits())
    )
    assert column(scoring.score(features_df), "risk_score") == [3, 2, 2, 1]


def test_no_alerts_yields_no_threshold_config_and_fails_production_run(spark, tmp_path):
    job_args = (
        spark,
        write_input(tmp_path, [("A", "2025-01-01", 1)]),
        str(tmp_path / "out"),
    )
    assert tune_thresholds(*job_args).isEmpty()
    with pytest.raises(ValueError, match="No pair of trial thresholds"):
        production_alerts(*job_args)
    assert not {"thresholds", "production_alerts"} & {
        path.name for path in (tmp_path / "out").iterdir()
    }


def test_production_accepts_manual_config_and_rejects_missing_or_incomplete_config(
    spark, quiet_week, tmp_path
):
    config = tmp_path / "config.json"
    with pytest.raises(FileNotFoundError, match="no threshold configuration"):
        production_alerts(spark, quiet_week, config_path=str(config))
    config.write_text('{"high_threshold": 3}')
    with pytest.raises(ValueError, match="INCOMPLETE"):
        production_alerts(spark, quiet_week, config_path=str(config))
    config.write_text('{\n  "high_threshold": 3,\n  "medium_threshold": 1\n}')
    assert (
        production_alerts(spark, quiet_week, config_path=str(config))
        .filter("risk_level = 'HIGH'")
        .count()
        == 3
    )


def test_tuning_prefers_fewer_alerts_at_equal_noise(spark):
    sweep_df = spark.createDataFrame(
        [(5, 2, 10, 2, 0, 0.2), (9, 5, 10, 0, 1, 0.1), (9, 8, 10, 0, 0, 0.0)],
        [
            *tuning.THRESHOLD_COLUMNS,
            "total_txn",
            "high_alerts",
            "medium_alerts",
            "alert_rate",
        ],
    )
    assert tuning.select_best_thresholds(tuning.workload_estimate(sweep_df)).first()[
        :2
    ] == (9, 5)


def test_thresholds_must_be_ordered():
    with pytest.raises(ValueError, match="below the high one"):
        Thresholds(high=3, medium=3)
