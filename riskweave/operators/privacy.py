"""Prepare data for sharing: drop sensitive card and identity columns, hash account numbers and validate amounts.

Malformed amounts are never coerced to null here. Either the row is quarantined or the run fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper, when

from riskweave.functions.parsing import (
    combine_date_time,
    is_junk_amount,
    parse_amount,
    parse_time,
)
from riskweave.functions.text import pseudonym, strip
from riskweave.operators.cleaning import (
    bind_mandates,
    clean_links,
    first_of_each_transaction,
    whole_first_of_each_transaction,
)
from riskweave.operators.columns import (
    bind_columns,
    normalize_columns,
    existing_columns,
)
from riskweave.operators.profiles import CHANNELS
from riskweave.sources.schemas import DEPOSITS, LOGIN_TIME_COLUMNS, MANDATES, Feed

# Cardholder data and personal identifiers.
SENSITIVE_COLUMNS = ("cvv", "pin", "cardno", "aadhaarno", "expiry")
# Monetary columns, including every alias used in source exports.
MANDATE_AMOUNTS = ("colltnamt", "maxamt")
DEPOSIT_AMOUNTS = ("fd_amount", "lgr_bal", "ledger_balance", "mab")
CLOSURE_DATES = ("fd_closure_date", "closure_date")


class ValidationResult(NamedTuple):
    """Clean and quarantined rows, both without sensitive columns. Quarantined amounts remain raw strings."""

    clean: DataFrame
    quarantine: DataFrame

    def require_no_junk(self, table_name: str) -> None:
        """Raise ``ValueError`` if any rows were quarantined."""
        count = self.quarantine.count()
        if count:
            raise ValueError(
                f"Table {table_name} has junk amounts in {count} rows; strict_amount_violations lists them"
            )


def drop_sensitive(rows: DataFrame) -> DataFrame:
    """Drop any sensitive columns that are present."""
    return rows.drop(*SENSITIVE_COLUMNS)


def pseudonymize_account(rows: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``account_id``, and any other column that could hold the account number, with ``account_hash``."""
    hashed = rows.withColumn("_hash", pseudonym("account_id"))
    return hashed.drop(*feed.account_names).withColumnRenamed("_hash", "account_hash")


def normalize_status(mandates: DataFrame) -> DataFrame:
    """Trim and uppercase the mandate status."""
    return mandates.withColumns(
        {
            name: upper(strip(name))
            for name in existing_columns(mandates, ["mnd_status"])
        }
    )


def fill_sentinels(logins: DataFrame) -> DataFrame:
    """Replace null or empty device IDs and IP addresses with their "unknown" sentinel values."""
    filled = {
        channel.column: when(col(channel.column) != "", col(channel.column)).otherwise(
            channel.unknown
        )
        for channel in CHANNELS
        if channel.column in logins.columns
    }
    return logins.withColumns(filled)


def has_junk(amount_columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any amount column is malformed."""
    return reduce(or_, map(is_junk_amount, amount_columns))


def validate_amounts(
    rows: DataFrame, amount_columns: Sequence[str]
) -> ValidationResult:
    """Parse the amount columns and quarantine rows with any malformed amount."""
    amount_columns = existing_columns(rows, amount_columns)
    is_malformed = has_junk(amount_columns)
    return ValidationResult(
        rows.filter(~is_malformed).withColumns(
            {name: parse_amount(name) for name in amount_columns}
        ),
        rows.filter(is_malformed),
    )


def pseudonymize_mandates(
    raw: DataFrame, optimize_wide_rows: bool = False
) -> ValidationResult:
    """Pseudonymize mandates and deduplicate by transaction. A timestamp and amount are required; an account is not.

    ``optimize_wide_rows`` returns the same rows but shuffles less data when all columns are used. It materializes
    non-Parquet input, but only after sensitive columns are dropped and accounts are hashed.
    """
    redacted = pseudonymize_account(drop_sensitive(bind_mandates(raw)), MANDATES)
    parsed, quarantine = validate_amounts(redacted, MANDATE_AMOUNTS)
    typed = normalize_status(parsed).withColumn("credttm", parse_time("credttm"))
    deduplicate = (
        whole_first_of_each_transaction
        if optimize_wide_rows
        else first_of_each_transaction
    )
    return ValidationResult(
        deduplicate(typed, complete=["credttm", "colltnamt"]), quarantine
    )


def private_logins(raw: DataFrame) -> DataFrame:
    """Deduplicate logins, add the first-login timestamp, and fill missing devices and IP addresses with sentinels."""
    rows = fill_sentinels(normalize_columns(raw))
    if set(LOGIN_TIME_COLUMNS) <= set(rows.columns):
        rows = rows.withColumn(
            "login_timestamp", combine_date_time(*LOGIN_TIME_COLUMNS)
        )
    return rows.distinct()


def pseudonymize_deposits(raw: DataFrame) -> ValidationResult:
    """Pseudonymize, parse and deduplicate deposits, using the same account hashes as mandates."""
    parsed, quarantine = validate_amounts(
        pseudonymize_account(bind_columns(raw, DEPOSITS), DEPOSITS), DEPOSIT_AMOUNTS
    )
    typed = parsed.withColumns(
        {name: parse_time(name) for name in existing_columns(parsed, CLOSURE_DATES)}
    )
    return ValidationResult(typed.distinct(), quarantine)


def pseudonymize_links(raw: DataFrame) -> DataFrame:
    """Return the distinct (usr_id, account_hash) pairs."""
    return clean_links(raw).select(
        "usr_id", pseudonym("account_id").alias("account_hash")
    )


def amount_violations(raw_mandates: DataFrame, raw_deposits: DataFrame) -> DataFrame:
    """Count malformed amounts by dataset, column and raw value."""

    def unpivot_amounts(
        raw: DataFrame, feed: Feed, amount_columns: Sequence[str]
    ) -> DataFrame:
        rows = normalize_columns(raw)
        amount_strings = rows.select(
            *[
                col(name).cast("string")
                for name in existing_columns(rows, amount_columns)
            ]
        )
        return amount_strings.unpivot([], None, "column_name", "raw_value").withColumn(
            "dataset", lit(feed.dataset)
        )

    raw_amounts = unpivot_amounts(raw_mandates, MANDATES, MANDATE_AMOUNTS).union(
        unpivot_amounts(raw_deposits, DEPOSITS, DEPOSIT_AMOUNTS)
    )
    malformed = raw_amounts.filter(is_junk_amount("raw_value"))
    return malformed.groupBy("dataset", "column_name", "raw_value").agg(
        F.count("*").alias("occurrences")
    )
