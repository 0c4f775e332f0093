"""Jobs that ingest the bank's raw exports into clean tables and report on data quality."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import cleaning, quality
from riskweave.operators.cleaning import TRANSACTION_COLUMNS, sort_table
from riskweave.operators.columns import select_existing
from riskweave.plans import tables
from riskweave.session import run_concurrently
from riskweave.sources.csv_files import read_csv, write_csv
from riskweave.sources.schemas import DEPOSITS, LOGINS, MANDATES
from riskweave.sources.workspace import Workspace

# Free-text columns that are most likely to be corrupted on export.
FREE_TEXT_COLUMNS = ("maxamt", "dbtr_nm", "catdesc", "schm_nm", "mnd_status")


def ingest_mandates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, cast and deduplicate the debit mandates, and save them sorted by account and time."""
    workspace = Workspace(spark, input_dir, output_dir)
    clean_df = cleaning.clean_mandates(workspace.raw(MANDATES), whole=True)
    return workspace.save(
        tables.CLEAN_MANDATES, sort_table(clean_df, ["account_id", "credttm"])
    )


def ingest_logins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the login records, and save them sorted by user."""
    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.save(
        tables.CLEAN_LOGINS,
        sort_table(cleaning.clean_logins(workspace.raw(LOGINS)), ["usr_id"]),
    )


def ingest_deposits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, cast and deduplicate the fixed deposits, and save them sorted by account."""
    workspace = Workspace(spark, input_dir, output_dir)
    clean_df = cleaning.clean_deposits(workspace.raw(DEPOSITS))
    return workspace.save(tables.CLEAN_DEPOSITS, sort_table(clean_df, ["account_id"]))


def ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all three clean tables and their data quality report, and return the report."""
    job_args = spark, input_dir, Workspace(spark, input_dir, output_dir).output_dir
    run_concurrently(
        spark,
        *[
            partial(job, *job_args)
            for job in (ingest_mandates, ingest_logins, ingest_deposits)
        ],
    )
    return data_quality_report(*job_args)


def rejected_mandates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw mandate that ingestion drops, with the reason, so that input and output reconcile."""
    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.build(
        "rejected_mandates", lambda: cleaning.rejected_mandates(workspace.raw(MANDATES))
    )


def csv_export_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean mandates as sorted CSV, read them back, and return the key and free-text columns."""
    return select_existing(
        export_mandates(Workspace(spark, input_dir, output_dir)),
        [*TRANSACTION_COLUMNS, *FREE_TEXT_COLUMNS],
    )


def data_quality_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    at: datetime | None = None,
) -> DataFrame:
    """Profile every column of the three clean tables: null rate, exact distinct count and data type."""
    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.save(
        tables.QUALITY_REPORT,
        quality.quality_report(tables.get_clean_datasets(workspace), at),
    )


def approx_quality_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the three clean tables, using approximate distinct counts to reduce cost."""
    return quality.approx_quality_report(
        tables.get_clean_datasets(Workspace(spark, input_dir, output_dir))
    )


def monthly_quality_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the clean mandates by month to detect when a feed stopped populating a column."""
    return quality.monthly_drift(
        tables.mandates(Workspace(spark, input_dir, output_dir))
    )


def export_mandates(workspace: Workspace) -> DataFrame:
    """Write the clean mandates as sorted CSV, and return the data read back from the files."""
    clean_df = tables.mandates(workspace)
    export_dir = workspace.path("clean_mandates_csv")
    write_csv(clean_df, export_dir, order=["account_id", "credttm", "tblid"])
    return read_csv(workspace.spark, export_dir, dict(clean_df.dtypes))
