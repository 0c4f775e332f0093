"""Profiles of users, devices, IP addresses and accounts, aggregated from logins, deposits and payments.

Spark applies partial aggregation before each shuffle here, so skewed keys need no special handling.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from riskweave.config import Limits
from riskweave.functions.numeric import flag, zero_if_null


class LoginChannel(NamedTuple):
    """An attribute that identifies the source of a login, such as its device or IP address."""

    kind: str
    column: str
    unknown: str

    @property
    def score(self) -> str:
        """The name of this channel's consistency score column."""
        return f"{self.kind}_consistency_score"

    def known(self, logins: DataFrame) -> Column:
        """Return the channel value, or null if it is missing, empty or the unknown sentinel, or the column is absent."""
        value = (col(self.column) if self.column in logins.columns else lit(None)).cast(
            "string"
        )
        return when(~value.isin("", self.unknown), value)


DEVICE = LoginChannel("device", "lst_lgin_dev_id", "unknown_device")
IP_ADDRESS = LoginChannel("ip", "lst_lgin_ip", "unknown_ip")
CHANNELS = (DEVICE, IP_ADDRESS)
# The only columns of the clean logins table that profiles and consistency scores read.
LOGIN_COLUMNS = ("usr_id", *(channel.column for channel in CHANNELS))


def unpivot_login_channels(logins: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each login into two (kind, value) rows, for its device and IP address. Unknown values become null."""
    channel_structs = [
        struct(lit(channel.kind).alias("kind"), channel.known(logins).alias("value"))
        for channel in CHANNELS
    ]
    return logins.select(*id_columns, inline(array(*channel_structs)))


def login_profile(logins: DataFrame) -> DataFrame:
    """Count distinct known devices and total logins per user."""
    return (
        _drop_missing_users(logins)
        .groupBy("usr_id")
        .agg(
            count_distinct(DEVICE.known(logins)).alias("device_count"),
            count("*").alias("total_logins"),
        )
    )


def user_device_usage(logins: DataFrame) -> DataFrame:
    """Count logins per user and known device."""
    user_devices = logins.select(
        "usr_id", DEVICE.known(logins).alias(DEVICE.column)
    ).dropna()
    return user_devices.groupBy("usr_id", DEVICE.column).agg(
        count("*").alias("device_count")
    )


def user_usage(logins: DataFrame) -> DataFrame:
    """Count logins per (usr_id, kind, value), grouping each channel's unknown values under null."""
    return (
        unpivot_login_channels(_drop_missing_users(logins), "usr_id")
        .groupBy("usr_id", "kind", "value")
        .agg(count("*").alias("logins"))
    )


def top_usage(count_column: str = "logins") -> list[Column]:
    """Build one aggregate per channel over (kind, value, count) rows: the highest count of any known value, or 0."""
    is_known = isnotnull("value")
    return [
        zero_if_null(
            F.max(when(is_known & (col("kind") == channel.kind), col(count_column)))
        ).alias(channel.score)
        for channel in CHANNELS
    ]


def strong_auth_flag(limits: Limits) -> Column:
    """Flag frequent use of a device as a proxy for strong authentication, which the login data does not record."""
    return flag(col(DEVICE.score) > limits.strong_auth_logins)


def user_consistency(logins: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Compute each user's consistency scores: the login counts of their most used device and IP address."""
    scores = user_usage(logins).groupBy("usr_id").agg(*top_usage())
    return scores.withColumn("strong_auth_flag", strong_auth_flag(limits))


def table_wide_consistency(logins: DataFrame) -> DataFrame:
    """Return one row with the login counts of the most used device and IP address across all users."""
    return (
        unpivot_login_channels(logins)
        .dropna()
        .groupBy("kind", "value")
        .count()
        .agg(*top_usage("count"))
    )


def device_and_ip_usage(logins: DataFrame) -> DataFrame:
    """Count logins and distinct users per known device and IP address, and flag the most used in each channel."""
    known_values = unpivot_login_channels(logins, "usr_id").filter(isnotnull("value"))
    usage = known_values.groupBy("kind", "value").agg(
        count("*").alias("logins"), count_distinct("usr_id").alias("users")
    )
    max_logins_by_kind = usage.groupBy("kind").agg(F.max("logins").alias("most"))
    joined = usage.join(broadcast(max_logins_by_kind), "kind")
    return joined.withColumn("is_busiest", col("logins") == col("most")).drop("most")


def frequent_devices_and_ips(
    logins: DataFrame, min_support: float = 1 / 500
) -> DataFrame:
    """Find devices and IP addresses that account for at least ``min_support`` of their channel's logins.

    Uses a frequent-items sketch with an error below 25% of ``min_support`` and reports items estimated at 75% of it
    or more. There are therefore no false negatives above ``min_support`` and no false positives below half of it.
    """
    top_k = int(2 / min_support)
    max_items_tracked = int(12 / min_support)
    sketches = (
        unpivot_login_channels(logins)
        .dropna()
        .groupBy("kind")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    frequent_items = sketches.select("kind", "total", inline("top")).filter(
        col("count") >= col("total") * (0.75 * min_support)
    )
    return frequent_items.select(
        "kind", col("item").alias("value"), col("count").alias("approx_logins")
    )


def deposit_summary(deposits: DataFrame) -> DataFrame:
    """Compute the sum, mean and count of deposit amounts per account."""
    return (
        deposits.filter(isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            zero_if_null(F.sum("fd_amount")).alias("total_fd_amount"),
            avg("fd_amount").alias("avg_fd_amount"),
            count("fd_amount").alias("fd_count"),
        )
    )


def recurring_amounts(mandates: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return the exact amounts that each account has paid more than ``limits.recurring_count`` times."""
    counts = mandates.groupBy("account_id", "colltnamt").agg(
        count("*").alias("amount_freq")
    )
    return counts.filter(col("amount_freq") > limits.recurring_count)


def _drop_missing_users(logins: DataFrame) -> DataFrame:
    return logins.filter(col("usr_id") != "")
