"""Tests that each standalone step matches the corresponding stage of the full job."""

import hashlib
import json
from collections import Counter

import pytest

from riskweave.cli import find_jobs
from riskweave.operators.privacy import SENSITIVE_COLUMNS
from tests import awkward
from tests.support import (
    assert_rows_equal,
    select_columns,
    collect_rows,
    run_duckdb_statement,
)

JOBS = find_jobs()


@pytest.fixture
def run(spark, awkward_dir):
    return lambda name: JOBS[name](spark, awkward_dir)


def test_drop_incomplete_removes_only_incomplete_rows(run, awkward_dir):
    typed_rows = run_duckdb_statement("typed_mandates", awkward_dir)
    actual_df = run("drop_incomplete")
    complete_rows = [
        row
        for row in typed_rows
        if None not in (row["account_id"], row["credttm"], row["colltnamt"])
    ]
    assert len(complete_rows) < len(typed_rows)
    assert_rows_equal(actual_df, select_columns(complete_rows, *actual_df.columns))


def test_amount_parsing_flags_malformed_rows_and_raises_in_strict_mode(
    spark, run, awkward_dir
):
    amount_lookup = {
        row["raw_value"]: row
        for row in run_duckdb_statement("screened_amounts", awkward_dir)
    }
    amount_lookup[None], expected = {"amount": None, "is_junk": False}, []
    for row in awkward.tables()["mandates"]:
        parsed = {
            name: amount_lookup[row.get(name)] for name in ("colltnamt", "maxamt")
        }
        amounts = {name: value["amount"] for name, value in parsed.items()}
        expected.append(
            {
                "tblid": row["tblid"],
                **amounts,
                "has_junk": any(value["is_junk"] for value in parsed.values()),
            }
        )
    assert_rows_equal(run("parse_amount_strict"), expected)
    with pytest.raises(
        ValueError,
        match=f"junk amounts in {sum(row['has_junk'] for row in expected)} rows",
    ):
        JOBS["parse_amount_strict"](spark, awkward_dir, strict=True)


def test_privacy_steps_normalize_pseudonymize_and_fill_missing_values(run):
    def build_expected(column: str, transform) -> Counter:
        stripped = (
            (row["tblid"], (row.get(column) or "").strip())
            for row in awkward.tables()["mandates"]
        )
        return Counter(
            (tblid, transform(text) if text else None) for tblid, text in stripped
        )

    assert Counter(run("normalize_status").collect()) == build_expected(
        "mnd_status", str.upper
    )
    hashes = build_expected(
        "dbtr_accno", lambda account: hashlib.sha256(account.encode()).hexdigest()
    )
    assert Counter(run("pseudonymize_account").collect()) == hashes
    assert Counter(
        run("fill_sentinels").select("lst_lgin_dev_id", "lst_lgin_ip").collect()
    ) == Counter(
        (
            row.get("lst_lgin_dev_id") or "unknown_device",
            row.get("lst_lgin_ip") or "unknown_ip",
        )
        for row in awkward.tables()["logins"]
    )


def test_export_is_sorted_by_account_timestamp_and_id(run):
    keys = run("sort_table").select("account_id", "credttm", "tblid").collect()
    assert len(keys) > 100 and keys == sorted(keys)


def test_threshold_write_and_read_return_no_rows_when_no_pair_qualifies(
    spark, tmp_path
):
    input_dir = awkward.write_tables(
        tmp_path, {"mandates": [awkward.mandate(1, "A", "2025-01-01", 1)]}
    )
    for name in ("write_thresholds", "read_thresholds"):
        assert JOBS[name](spark, input_dir, f"{tmp_path}/out").collect() == []


def test_raw_data_cleaning_steps(run):
    assert not set(SENSITIVE_COLUMNS) & set(run("drop_sensitive").columns)
    assert run("dedupe_rows").count() == len(
        {tuple(row.values()) for row in awkward.tables()["deposits"]}
    )
    assert run("sanitize_numeric").filter("fd_amount is null or roi is null").isEmpty()


def test_listing_ingestion_steps(run):
    assert ("fd_amount", " FD Amount ", 2) in run("normalize_columns").collect()
    assert dict(run("resolve_account_column").collect())[1] == "account_id"
    assert (5, "account_id,fd_amount", "MISSING_COLUMNS") in run(
        "require_columns"
    ).collect()
    assert {"500", "500.00"} <= {
        row["fd_amount"] for row in collect_rows(run("read_below_header"))
    }


def test_clean_mandate_profiling_steps(run, awkward_dir):
    expected = [
        row
        for row in run_duckdb_statement("union_quality_reports", awkward_dir)
        if row.pop("dataset") == "mandate"
    ]
    assert_rows_equal(run("profile_columns").drop("row_count"), expected)
    assert Counter(
        row["dataset"] for row in collect_rows(run("validation_summary"))
    ) == {"login": 2, "mandate": 46, "fd": 2}


def test_scoring_steps(run):
    assert all(
        row[-1] == 3 * (row[1] + row[2] + row[4]) + 2 * (row[3] + row[5])
        for row in run("base_risk_score").collect()
    )
    assert all(
        int(row[0].removeprefix("ALERT_")) == int(row[2])
        for row in run("fallback_transaction_id").collect()
    )
    assert {
        tblid: int(score < 0) for tblid, score in run("anomaly_score").collect()
    } == dict(run("anomaly_flag").collect())
