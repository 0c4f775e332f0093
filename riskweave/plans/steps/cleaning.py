"""Steps of the standard and privacy cleaning pipelines for the bank's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweave.functions import parsing
from riskweave.functions.numeric import sanitized
from riskweave.operators import cleaning, columns, privacy, quality
from riskweave.plans import tables
from riskweave.sources.schemas import DEPOSITS, LOGIN_TIME_COLUMNS, LOGINS, MANDATES
from riskweave.sources.workspace import Workspace


def normalize_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim the account and user IDs of the raw mandates."""
    df = cleaning.normalize_ids(
        _load_raw_mandates(Workspace(spark, input_dir, output_dir)),
        ["account_id", "usr_id"],
    )
    return columns.select_existing(df, ["tblid", "account_id", "usr_id"])


def parse_timestamps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the original and parsed timestamp of each raw mandate."""
    df = _load_raw_mandates(Workspace(spark, input_dir, output_dir))
    return df.select(
        "tblid",
        col("credttm").alias("written"),
        parsing.parse_time("credttm").alias("credttm"),
    )


def parse_amount(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the original and parsed amount of each raw mandate."""
    df = _load_raw_mandates(Workspace(spark, input_dir, output_dir)).select(
        "tblid", col("colltnamt").alias("written")
    )
    return df.withColumn("colltnamt", parsing.parse_amount("written"))


def parse_amount_strict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the raw mandate amounts and flag rows with malformed values. With ``strict``, fail if any are found."""
    df = _load_raw_mandates(Workspace(spark, input_dir, output_dir))
    amount_columns = columns.existing_columns(df, privacy.MANDATE_AMOUNTS)
    if strict:
        privacy.validate_amounts(df, amount_columns).require_no_junk(MANDATES.table)
    parsed_amounts = [parsing.parse_amount(name).alias(name) for name in amount_columns]
    return df.select(
        "tblid", *parsed_amounts, privacy.has_junk(amount_columns).alias("has_junk")
    )


def coerce_numeric(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the original principal of each raw deposit and its parsed numeric value."""
    df = columns.bind_columns(
        Workspace(spark, input_dir, output_dir).raw(DEPOSITS), DEPOSITS
    )
    return df.select(
        col("fd_amount").alias("written"),
        parsing.parse_number("fd_amount").alias("fd_amount"),
    )


def combine_date_time(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine each raw login's date and time columns into a timestamp."""
    df = columns.normalize_columns(Workspace(spark, input_dir, output_dir).raw(LOGINS))
    return df.select(
        "usr_id",
        *LOGIN_TIME_COLUMNS,
        parsing.combine_date_time(*LOGIN_TIME_COLUMNS).alias("login_timestamp"),
    )


def drop_incomplete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop raw mandates that are missing an account, timestamp or amount, without deduplicating."""
    typed_df = cleaning.cast_mandates(
        _load_raw_mandates(Workspace(spark, input_dir, output_dir))
    )
    return columns.select_existing(
        cleaning.drop_incomplete(typed_df), cleaning.TRANSACTION_COLUMNS
    )


def fill_sentinels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing devices and IP addresses in the raw logins with sentinel values marking them as unknown."""
    return privacy.fill_sentinels(
        columns.normalize_columns(Workspace(spark, input_dir, output_dir).raw(LOGINS))
    )


def normalize_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the status of each raw mandate."""
    workspace = Workspace(spark, input_dir, output_dir)
    return privacy.normalize_status(_load_raw_mandates(workspace)).select(
        "tblid", "mnd_status"
    )


def drop_sensitive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sensitive card and identity columns from the raw mandates."""
    return privacy.drop_sensitive(
        _load_raw_mandates(Workspace(spark, input_dir, output_dir))
    )


def pseudonymize_account(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash the account number of every raw mandate."""
    workspace = Workspace(spark, input_dir, output_dir)
    return privacy.pseudonymize_account(_load_raw_mandates(workspace), MANDATES).select(
        "tblid", "account_hash"
    )


def sanitize_numeric(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace null or non-finite principals and interest rates in the clean deposits with 0."""
    df = tables.deposits(Workspace(spark, input_dir, output_dir))
    return df.withColumns(
        {name: sanitized(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def select_present(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the scoring input columns from the clean mandates, skipping any missing from the export."""
    workspace = Workspace(spark, input_dir, output_dir)
    return columns.select_existing(
        tables.mandates(workspace), [*cleaning.TRANSACTION_COLUMNS, "usr_id"]
    )


def dedupe_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove exact duplicate rows from the raw deposits, with no other cleaning."""
    return Workspace(spark, input_dir, output_dir).raw(DEPOSITS).distinct()


def dedupe_by_key(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ID of the raw row retained for each transaction after deduplication."""
    return tables.mandates(Workspace(spark, input_dir, output_dir)).select(
        "transactionid", "tblid"
    )


def sort_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the clean mandates in export order, sorted by account and timestamp."""
    return cleaning.sort_table(
        tables.mandates(Workspace(spark, input_dir, output_dir)),
        ["account_id", "credttm"],
    )


def profile_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the columns of the clean mandates."""
    return quality.profile_columns(
        tables.mandates(Workspace(spark, input_dir, output_dir))
    )


def union_quality_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the column profiles of the three clean tables, omitting the run timestamp."""
    return quality.quality_report(
        tables.get_clean_datasets(Workspace(spark, input_dir, output_dir))
    ).drop("generated_at")


def validation_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row and column counts for the three clean tables, plus null counts for the mandates."""
    workspace = Workspace(spark, input_dir, output_dir)
    return quality.validation_summary(
        tables.get_clean_datasets(workspace), [MANDATES.dataset]
    )


def _load_raw_mandates(workspace: Workspace) -> DataFrame:
    return cleaning.bind_mandates(workspace.raw(MANDATES))
