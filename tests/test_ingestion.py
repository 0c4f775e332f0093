"""Test the validation, outputs and privacy guarantees of the ingestion jobs."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskweave.operators import cleaning, features
from riskweave.operators.columns import normalize_columns
from riskweave.plans import ingestion, privacy
from riskweave.plans.full_run import full_analysis_run
from tests import awkward
from tests.support import assert_rows_equal, collect_rows, run_duckdb_statement


def read_parquet_rows(directory: Path) -> list[dict]:
    return [
        row
        for part in sorted(directory.glob("*.parquet"))
        for row in pq.read_table(part).to_pylist()
    ]


@pytest.mark.parametrize(
    "clean, columns, missing",
    [
        (cleaning.clean_mandates, ["payer", "credttm"], "account_id, colltnamt"),
        (cleaning.clean_logins, ["member", "stat"], "usr_id"),
        (cleaning.clean_deposits, ["Linked Fino Account", "principal"], "fd_amount"),
    ],
)
def test_error_lists_missing_columns(spark, clean, columns, missing):
    with pytest.raises(ValueError, match=f"required columns: {missing}$"):
        clean(spark.createDataFrame([("a", "b")], columns))


def test_rejects_column_names_that_collide_after_normalization(spark):
    with pytest.raises(ValueError, match="usr_id"):
        normalize_columns(spark.createDataFrame([("a", "b")], ["Usr Id", "usr_id"]))


def test_dedup_keeps_first_valid_row_in_file_order_without_row_ids(spark):
    rows = [
        ("T", "hash", "clear", "2025-01-01", amount) for amount in ("junk", "2", "3")
    ]
    raw_df = spark.createDataFrame(
        rows,
        ["TransactionId", " Account Hash ", "dbtr_accno", "CREDTTM", "Colltnamt(₹)"],
    )
    assert cleaning.clean_mandates(raw_df).select(
        "account_id", "colltnamt"
    ).collect() == [("hash", 2.0)]


def test_input_and_output_row_counts_reconcile(spark, awkward_dir):
    rejected_count = sum(
        row["rejected_rows"]
        for row in collect_rows(ingestion.rejected_mandates(spark, awkward_dir))
    )
    assert rejected_count + ingestion.ingest_mandates(
        spark, awkward_dir
    ).count() == len(awkward.tables()["mandates"])


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaners = {
        "mandates": cleaning.clean_mandates,
        "logins": cleaning.clean_logins,
        "deposits": cleaning.clean_deposits,
    }
    for table, clean in cleaners.items():
        cleaned_df = clean(spark.read.parquet(f"{awkward_dir}/{table}.parquet"))
        assert_rows_equal(clean(cleaned_df), cleaned_df)


def test_outputs_are_sorted_and_overwritten_on_rerun(
    spark, small_dir, awkward_dir, tmp_path
):
    ingestion.ingest(spark, small_dir, str(tmp_path))
    report_df = ingestion.ingest(spark, awkward_dir, str(tmp_path))
    assert report_df.select("generated_at").dropna().distinct().count() == 1
    assert_rows_equal(
        report_df.drop("generated_at"),
        run_duckdb_statement("union_quality_reports", awkward_dir),
    )
    sort_columns = {
        "mandates": ["account_id", "credttm"],
        "logins": ["usr_id"],
        "deposits": ["account_id"],
    }
    for table, columns in sort_columns.items():
        keys = [
            [(row[name] is None, row[name]) for name in columns]
            for row in read_parquet_rows(tmp_path / f"clean_{table}")
        ]
        assert keys and keys == sorted(keys)


def test_does_not_overwrite_directory_with_unrelated_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "clean_logins").mkdir()
    (tmp_path / "clean_logins" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        ingestion.ingest_logins(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "clean_logins" / "notes.txt").exists()


def test_features_use_hash_as_account_id_and_allow_missing_logins_and_deposits(
    spark, awkward_dir
):
    histories = features.AccountHistories.of_stored(
        privacy.privacy_clean_mandates(spark, awkward_dir)
    )
    features_df = features.base_features(
        histories, spark.range(1), spark.range(1).toDF("fd_amount")
    )
    assert features_df.filter("fd_count = 0 and total_logins = 0").count() == len(
        run_duckdb_statement("alerts_pseudonymized", awkward_dir)
    )
    with pytest.raises(
        ValueError, match="required columns: account_id, credttm, colltnamt"
    ):
        features.AccountHistories.of_stored(spark.range(1))


def test_export_writes_sorted_standard_csv(spark, awkward_dir, tmp_path):
    ingestion.csv_export_round_trip(spark, awkward_dir, str(tmp_path))
    exported = []
    for part in sorted((tmp_path / "clean_mandates_csv").glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            exported += [
                (int(row["tblid"]), row["dbtr_nm"]) for row in csv.DictReader(file)
            ]
    expected = sorted(
        run_duckdb_statement("ingest_mandates", awkward_dir),
        key=lambda row: (row["account_id"], row["credttm"], row["tblid"]),
    )
    assert exported == [(row["tblid"], row["dbtr_nm"] or "") for row in expected]


def test_privacy_outputs_contain_no_secrets_or_account_numbers(
    spark, awkward_dir, tmp_path
):
    privacy.privacy_validation_summary(spark, awkward_dir, str(tmp_path))
    privacy.alerts_pseudonymized(spark, awkward_dir, str(tmp_path))
    outputs = {
        directory.name: read_parquet_rows(directory) for directory in tmp_path.iterdir()
    }
    assert len(outputs) == 7 and all(outputs.values())
    assert "made-up-secret" not in str(outputs) and "POOL" not in str(outputs)


@pytest.mark.parametrize(
    "job",
    [
        privacy.privacy_clean_mandates,
        privacy.privacy_clean_deposits,
        privacy.privacy_validation_summary,
    ],
)
def test_strict_cleaning_fails_on_malformed_amounts_before_writing(
    spark, awkward_dir, tmp_path, job
):
    with pytest.raises(ValueError, match="junk amounts"):
        job(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
