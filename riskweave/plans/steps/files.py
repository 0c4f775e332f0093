"""Steps that read and write listings, CSV files and threshold configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from riskweave.operators import sheets, tuning
from riskweave.plans import tables
from riskweave.plans.ingestion import export_mandates
from riskweave.plans.listings import KEY, normalize_report_columns
from riskweave.plans.tuning import best_threshold
from riskweave.sources import threshold_files
from riskweave.sources.schemas import DEPOSITS, REPORT_ROWS
from riskweave.sources.workspace import Workspace


def normalize_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the listings that use each raw variant of each normalized column name."""
    header_cells = normalize_report_columns(spark, input_dir, output_dir)
    return header_cells.groupBy("column_name", "raw_name").agg(
        count_distinct(KEY).alias("listings")
    )


def resolve_account_column(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the name of each listing's account number column."""
    workspace = Workspace(spark, input_dir, output_dir)
    df = workspace.raw(REPORT_ROWS)
    return sheets.get_deposit_headers(df, KEY).select(KEY, "account_column")


def require_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each listing's missing required columns and whether it can be loaded."""
    workspace = Workspace(spark, input_dir, output_dir)
    df = workspace.raw(REPORT_ROWS)
    return sheets.get_deposit_headers(df, KEY).select(KEY, "missing_columns", "status")


def read_below_header(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the data rows of valid listings as strings, before type casting or deduplication."""
    workspace = Workspace(spark, input_dir, output_dir)
    df = workspace.raw(REPORT_ROWS)
    return sheets.read_below_header(
        df, sheets.get_deposit_headers(df, KEY), KEY, DEPOSITS
    )


def write_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean mandates as CSV and return control totals for downstream reconciliation."""
    return export_mandates(Workspace(spark, input_dir, output_dir)).agg(
        count("*").alias("records"),
        F.sum("colltnamt").alias("total_amount"),
        F.min("credttm").alias("first_txn_time"),
        F.max("credttm").alias("last_txn_time"),
    )


def read_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean mandates as CSV and read all columns back with their original types."""
    return export_mandates(Workspace(spark, input_dir, output_dir))


def write_thresholds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the best thresholds as JSON and return the saved text, or no rows if no threshold pair raises an alert."""
    workspace = Workspace(spark, input_dir, output_dir)
    if best_threshold(spark, input_dir, workspace.output_dir).isEmpty():
        return spark.createDataFrame([], "config_json string")
    return spark.read.text(workspace.path(tables.THRESHOLDS)).toDF("config_json")


def read_thresholds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the best thresholds as JSON and read them back with the production loader.

    Return no rows if no threshold pair raises an alert.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    threshold_rows = []
    if not best_threshold(spark, input_dir, workspace.output_dir).isEmpty():
        thresholds = threshold_files.read_thresholds(
            spark, workspace.path(tables.THRESHOLDS)
        )
        threshold_rows.append((thresholds.high, thresholds.medium))
    return spark.createDataFrame(
        threshold_rows, ", ".join(f"{name} int" for name in tuning.THRESHOLD_COLUMNS)
    )
