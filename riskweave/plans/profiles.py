"""Jobs that build activity profiles for users, devices, IP addresses and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.config import Limits
from riskweave.operators import profiles
from riskweave.plans import tables
from riskweave.sources.workspace import Workspace


def login_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's logins and distinct devices."""
    return profiles.login_profile(
        tables.logins(Workspace(spark, input_dir, output_dir))
    )


def user_device_usage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count logins per user and device."""
    return profiles.user_device_usage(
        tables.logins(Workspace(spark, input_dir, output_dir))
    )


def user_consistency_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compute device and IP address consistency scores for each user."""
    return profiles.user_consistency(
        tables.logins(Workspace(spark, input_dir, output_dir)), limits
    )


def device_and_ip_usage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count logins and users per device and IP address, flagging those that determine the global consistency scores."""
    return profiles.device_and_ip_usage(
        tables.logins(Workspace(spark, input_dir, output_dir))
    )


def approx_busiest_devices_and_ips(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find devices and IP addresses with a large share of logins (heavy hitters) without counting every value."""
    return profiles.frequent_devices_and_ips(
        tables.logins(Workspace(spark, input_dir, output_dir))
    )


def deposit_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate fixed deposits by account."""
    return profiles.deposit_summary(
        tables.deposits(Workspace(spark, input_dir, output_dir))
    )


def recurring_amounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = Limits(),
) -> DataFrame:
    """Find recurring payment amounts for each account."""
    return profiles.recurring_amounts(
        tables.mandates(Workspace(spark, input_dir, output_dir)), limits
    )
