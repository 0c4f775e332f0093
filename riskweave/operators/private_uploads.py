"""Redact and clean uploaded workbooks. All output tables are safe to persist; the raw workbook cells are not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from riskweave.functions.parsing import combine_date_time, parse_time
from riskweave.functions.text import pseudonym, strip
from riskweave.operators import privacy, sheets, uploads
from riskweave.operators.privacy import ValidationResult
from riskweave.operators.profiles import CHANNELS
from riskweave.operators.uploads import LINEAGE_COLUMNS
from riskweave.sources.schemas import (
    DEPOSITS,
    LOGIN_TIME_COLUMNS,
    LOGINS,
    MANDATES,
    TIMESTAMP_TYPE,
    Feed,
)

_SENSITIVE = (
    *privacy.SENSITIVE_COLUMNS,
    *MANDATES.account_names,
    *DEPOSITS.account_names,
)


def validate(rows: DataFrame) -> DataFrame:
    """Run ``uploads.validate`` and redact the first row of rejected files, which may be data rather than a header."""
    return uploads.validate(rows).select(
        *uploads.VALIDATION_COLUMNS, expr("if(status = 'OK', fields, null) as fields")
    )


def redact_records(rows: DataFrame, validation: DataFrame, feed: Feed) -> DataFrame:
    """Extract a feed's records as strings, drop sensitive columns, and hash accounts that are not already hashed."""
    passthrough_columns = ["account_column", *(["has_ids"] if feed == MANDATES else [])]
    records = privacy.drop_sensitive(
        uploads.records(rows, validation, feed, passthrough_columns, _SENSITIVE)
    )
    if feed.account_names:
        is_hashed = (col("account_column") == "account_hash") & strip(
            "account_id"
        ).rlike(r"^[0-9a-f]{64}\z")
        account_hash = when(is_hashed, strip("account_id")).otherwise(
            pseudonym("account_id")
        )
        records = records.withColumn("account_hash", account_hash)
    return records.drop("account_id", "account_column")


def clean_mandates(records: DataFrame) -> ValidationResult:
    """Parse mandates, keeping the first record per transaction. A timestamp and amount are required; an account is not."""
    parsed, quarantine = privacy.validate_amounts(records, privacy.MANDATE_AMOUNTS)
    typed = privacy.normalize_status(parsed).withColumn(
        "credttm", parse_time("credttm")
    )
    deduplicated = uploads.deduplicate_transactions(
        typed, complete=["credttm", "colltnamt"]
    )
    return ValidationResult(
        sheets.cast_to_declared_types(deduplicated, MANDATES).drop("has_ids"),
        quarantine.drop("has_ids"),
    )


def clean_logins(records: DataFrame) -> DataFrame:
    """Add login timestamps, fill missing devices and IPs with sentinels, and deduplicate, keeping the first record."""
    date_columns = {
        name: parse_time(name)
        for name, data_type in LOGINS.other_types.items()
        if data_type == TIMESTAMP_TYPE
    }
    parsed = privacy.fill_sentinels(records).withColumns(date_columns)
    timestamped = parsed.withColumn(
        "login_timestamp", combine_date_time(*LOGIN_TIME_COLUMNS)
    )
    return sheets.cast_to_declared_types(
        sheets.deduplicate_records(timestamped, LINEAGE_COLUMNS), LOGINS
    )


def clean_deposits(records: DataFrame) -> ValidationResult:
    """Strictly parse deposit amounts and deduplicate, keeping the first record."""
    parsed, quarantine = privacy.validate_amounts(records, privacy.DEPOSIT_AMOUNTS)
    deduplicated = sheets.deduplicate_records(
        parsed.withColumn("fd_closure_date", parse_time("fd_closure_date")),
        LINEAGE_COLUMNS,
    )
    return ValidationResult(
        sheets.cast_to_declared_types(deduplicated, DEPOSITS), quarantine
    )


def loaded_records(tables: dict[Feed, DataFrame]) -> DataFrame:
    """Union the three clean tables into a common schema, filling missing columns with null."""
    payment_columns = [
        "transactionid",
        "credttm as event_time",
        "colltnamt as amount",
        "mnd_status",
    ]
    columns_by_feed = {
        MANDATES: ["account_hash", "usr_id", *payment_columns],
        DEPOSITS: [
            "account_hash",
            "fd_closure_date as event_time",
            "fd_amount as amount",
        ],
        LOGINS: [
            "usr_id",
            "login_timestamp as event_time",
            *[channel.column for channel in CHANNELS],
        ],
    }
    projections = [
        tables[feed].selectExpr(
            *LINEAGE_COLUMNS, f"'{feed.dataset}' as dataset", *columns
        )
        for feed, columns in columns_by_feed.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projections
    )
