"""Jobs that process branch deposit listings, delivered as spreadsheet rows with a banner above the header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import sheets
from riskweave.session import run_concurrently
from riskweave.sources.schemas import REPORT_ROWS
from riskweave.sources.storage import materialize
from riskweave.sources.workspace import Workspace

KEY = "report_id"


def detect_header(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the header row of each listing, and count the rows below it."""
    return sheets.detect_header(
        Workspace(spark, input_dir, output_dir).raw(REPORT_ROWS), KEY
    )


def normalize_report_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each listing's raw headers to canonical column names, and flag its account column."""
    report_rows = Workspace(spark, input_dir, output_dir).raw(REPORT_ROWS)
    return sheets.get_header_columns(sheets.get_deposit_headers(report_rows, KEY), KEY)


def infer_report_column_types(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each listing's column types from all its values, to reveal schema mismatches before loading."""
    report_rows = Workspace(spark, input_dir, output_dir).raw(REPORT_ROWS)
    return sheets.infer_column_types(
        report_rows, materialize(sheets.get_deposit_headers(report_rows, KEY)), KEY
    )


def ingest_deposit_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all valid listings into one clean deposit table, and record invalid ones with their rejection reason."""
    workspace = Workspace(spark, input_dir, output_dir)
    report_rows = workspace.raw(REPORT_ROWS)
    headers = materialize(sheets.get_deposit_headers(report_rows, KEY))
    rejected = headers.filter("status != 'OK'").selectExpr(
        KEY, "status as reason", "missing_columns"
    )
    deposits, _ = run_concurrently(
        spark,
        lambda: workspace.save(
            "listed_deposits", sheets.load_deposit_listings(report_rows, headers, KEY)
        ),
        lambda: workspace.save("rejected_listings", rejected),
    )
    return deposits.select(
        KEY,
        "row_no",
        "fd_a_c_no_in_ssfb",
        "account_id",
        "linked_fino_a_c_cif",
        "fd_amount",
    )
