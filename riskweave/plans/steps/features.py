"""Steps for individual features. Each step returns the row ID and feature values of every clean transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.config import Limits
from riskweave.operators import features, profiles
from riskweave.plans import tables
from riskweave.sources.schemas import MANDATES
from riskweave.sources.workspace import Workspace


def calendar_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the hour, the weekday and the weekend flag."""
    df = tables.mandates(Workspace(spark, input_dir, output_dir)).select(
        "tblid", "credttm"
    )
    return df.withColumns(features.calendar_features())


def high_value_flag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag high-value transactions."""
    flag = features.regulatory_flags(Limits())["high_value_flag"].alias(
        "high_value_flag"
    )
    return tables.mandates(Workspace(spark, input_dir, output_dir)).select(
        "tblid", "colltnamt", flag
    )


def velocity_24h(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the account's transactions over a trailing 24-hour window."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "credttm", "txn_count_24h"
    )


def velocity_7d(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the account's transactions over a trailing 7-day window."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "credttm", "txn_count_7d"
    )


def prior_velocity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 24-hour and 7-day transaction counts as of the account's previous transaction."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir),
        "txn_count_24h_prev",
        "txn_count_7d_prev",
    )


def account_mean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mean amount over the account's full history."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "user_mean_amt"
    )


def account_stddev(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sample standard deviation of amounts over the account's full history."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "user_std_amt"
    )


def amount_deviation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Subtract the account's mean from the amount."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "colltnamt", "amount_deviation"
    )


def amount_zscore(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each amount's z-score within its account."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "colltnamt", "amount_zscore"
    )


def amount_ratio(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Divide the amount by the account's mean, defaulting to 1 if the mean is not positive."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "colltnamt", "amount_ratio"
    )


def previous_txn_time(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the timestamp of the account's previous transaction."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "credttm", "prev_txn_time"
    )


def minutes_since_previous(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the minutes elapsed since the account's previous transaction."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "time_diff_minutes"
    )


def days_since_previous(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the full 24-hour periods since the account's previous transaction."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "days_since_last_txn"
    )


def rapid_repeat_flag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag transactions that occur within minutes of the account's previous transaction."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir),
        "time_diff_minutes",
        "rapid_repeat_flag",
    )


def dormant_flag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag transactions that follow a long period of account inactivity."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "days_since_last_txn", "dormant_flag"
    )


def cold_start_user(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag each account's first transaction, which has no prior history."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "cold_start_user"
    )


def recurring_amount_flag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag recurring payment amounts for each account."""
    return _select_account_features(
        Workspace(spark, input_dir, output_dir), "colltnamt", "recurring_amount_flag"
    )


def attach_deposits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the sum, mean and count of the account's deposits."""
    workspace = Workspace(spark, input_dir, output_dir)
    histories = tables.get_account_histories(workspace, ["tblid", *MANDATES.required])
    return histories.run(
        [features.make_deposit_features_step(tables.deposits(workspace))]
    )


def attach_login_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the user's device and login counts to each transaction."""
    workspace = Workspace(spark, input_dir, output_dir)
    histories = tables.get_account_histories(
        workspace, tables.TRANSACTION_AND_USER_COLUMNS
    )
    df = histories.with_user_numbers(
        histories.rows, profiles.login_profile(tables.logins(workspace))
    )
    return df.select("tblid", "device_count", "total_logins")


def attach_consistency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the global device and IP address consistency scores and the derived strong authentication flag."""
    workspace = Workspace(spark, input_dir, output_dir)
    df = tables.mandates(workspace).select("tblid")
    return features.with_consistency(df, tables.table_wide_scores(workspace), Limits())


def strong_auth_flag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag transactions as strongly authenticated based on the device consistency score."""
    return attach_consistency(spark, input_dir, output_dir).drop("ip_consistency_score")


def _select_account_features(workspace: Workspace, *feature_names: str) -> DataFrame:
    return tables.get_feature_table(workspace, only=feature_names).select(
        "tblid", "account_id", *feature_names
    )
