"""Steps that build the login profiles and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.text import serial_id
from riskweave.operators import identity, profiles
from riskweave.operators.skew import salted_many_to_many_join
from riskweave.plans import tables
from riskweave.plans.identity import identifier_coverage
from riskweave.plans.profiles import login_profile, user_consistency_scores
from riskweave.sources.storage import materialize
from riskweave.sources.workspace import Workspace


def user_device_count(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's distinct known devices."""
    return login_profile(spark, input_dir, output_dir).select("usr_id", "device_count")


def user_login_count(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's logins."""
    return login_profile(spark, input_dir, output_dir).select("usr_id", "total_logins")


def user_ip_consistency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's logins from their most frequently used IP address."""
    return user_consistency_scores(spark, input_dir, output_dir).select(
        "usr_id", profiles.IP_ADDRESS.score
    )


def device_consistency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count logins from the most frequently used device across all users."""
    workspace = Workspace(spark, input_dir, output_dir)
    return profiles.table_wide_consistency(tables.logins(workspace)).select(
        profiles.DEVICE.score
    )


def ip_consistency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count logins from the most frequently used IP address across all users."""
    workspace = Workspace(spark, input_dir, output_dir)
    return profiles.table_wide_consistency(tables.logins(workspace)).select(
        profiles.IP_ADDRESS.score
    )


def distinct_identifiers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the distinct account IDs, user IDs and customer numbers."""
    return identifier_coverage(spark, input_dir, output_dir).select(
        "kind", "identifier"
    )


def canonical_customer_id(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each account to its canonical customer ID."""
    return tables.customers(Workspace(spark, input_dir, output_dir)).select(
        "account_id", "canonical_customer_id"
    )


def login_ordinal(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive a canonical customer ID from each login user's ordinal position."""
    users = identity.numbered_users(
        tables.logins(Workspace(spark, input_dir, output_dir))
    )
    return users.select(
        "usr_id",
        serial_id(identity.CUSTOMER_PREFIX, "number").alias("canonical_customer_id"),
    )


def link_login_identity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each account to the login user at the same ordinal position, if there is one."""
    workspace = Workspace(spark, input_dir, output_dir)
    users = identity.numbered_users(tables.logins(workspace))
    linked_df = identity.link_users_by_position(tables.customers(workspace), users)
    return linked_df.select("canonical_customer_id", "account_id", "usr_id")


def link_deposit_identity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join each account to the customer numbers on its deposits."""
    customer_numbers = materialize(
        identity.customer_numbers(
            tables.deposits(Workspace(spark, input_dir, output_dir))
        )
    )
    return salted_many_to_many_join(
        canonical_customer_id(spark, input_dir, output_dir),
        customer_numbers,
        ["account_id"],
        "left",
    )
