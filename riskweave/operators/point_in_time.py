"""Point-in-time features that prevent data from after a transaction from leaking into backtests.

A range join of transactions to earlier logins would be quadratic for high-volume users. Instead, logins and
transactions are unioned into one timeline per user, and running aggregates carry the login state forward to each
transaction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    min_by,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from riskweave.config import Limits
from riskweave.functions.clock import DAY, micros
from riskweave.functions.numeric import flag, zero_if_null, sanitized
from riskweave.functions.parsing import combine_date_time
from riskweave.operators import features, profiles
from riskweave.operators.profiles import CHANNELS, DEVICE
from riskweave.operators.sequences import GroupWindows, over_sequences
from riskweave.sources.schemas import LOGIN_TIME_COLUMNS
from riskweave.sources.storage import materialize


def moment_terms(shifted_amount: Column) -> dict[str, Column]:
    """Return the terms that must be summed before calling ``zscore``.

    Amounts are shifted by subtracting the account's first amount. This keeps the sums numerically stable for large,
    low-variance amounts, and exactly 0 for constant ones.
    """
    return {
        "_count": lit(1),
        "_sum": shifted_amount,
        "_squares": shifted_amount * shifted_amount,
    }


def zscore(shifted_amount: Column) -> Column:
    """Compute an amount's z-score from the summed ``moment_terms``, or 0 if all amounts are equal."""
    mean = col("_sum") / col("_count")
    variance = try_divide(col("_squares") - col("_sum") * mean, col("_count") - 1)
    return sanitized(when(variance > 0, (shifted_amount - mean) / sqrt(variance)))


def amounts_so_far(
    rows: DataFrame, accounts: GroupWindows, limits: Limits
) -> DataFrame:
    """Feature step: add the amount z-score and recurrence flag over the account's rows up to the current one."""
    rows = accounts.totals(
        rows, {"_origin": min_by("colltnamt", struct(*accounts.order))}
    )
    shifted_amount = col("colltnamt") - col("_origin")
    terms = moment_terms(shifted_amount)
    rows = accounts.running(rows, sums=terms).withColumn(
        "amount_zscore", zscore(shifted_amount)
    )
    rows = accounts.running(rows, sums={"_repeats": lit(1)}, within=["colltnamt"])
    recurring_flag = flag(col("_repeats") > limits.recurring_count)
    return rows.withColumn("recurring_amount_flag", recurring_flag).drop(
        "_origin", "_repeats", *terms
    )


def login_snapshots(logins: DataFrame) -> DataFrame:
    """Build one snapshot per user and login timestamp, with cumulative login counts for its devices and IP addresses.

    ``last_device`` is the smallest known device ID at that timestamp, and ``device_logins`` is its cumulative count.
    The two scores are the highest cumulative counts among the devices and IP addresses used at that timestamp.
    """
    timestamped = logins.withColumn("time", combine_date_time(*LOGIN_TIME_COLUMNS))
    unpivoted = profiles.unpivot_login_channels(
        timestamped.dropna(subset=["usr_id", "time"]), "usr_id", "time"
    )
    # Known values are never empty, so an empty string is a safe sentinel for unknown values in the key.
    login_counts = materialize(
        unpivoted.fillna({"value": ""})
        .groupBy("usr_id", "kind", "value", "time")
        .count()
    )
    cumulative_counts = over_sequences(
        login_counts,
        ["usr_id", "kind", "value"],
        ["time"],
        lambda rows, windows: windows.running(rows, sums={"uses": col("count")}),
    ).withColumn("value", nullif("value", lit("")))
    is_device = col("kind") == DEVICE.kind
    device = struct(
        col("value").alias("last_device"), col("uses").alias("device_logins")
    )
    return cumulative_counts.groupBy("usr_id", "time").agg(
        F.sum(when(is_device, col("count"))).alias("logins"),
        F.min(when(is_device & isnotnull("value"), device)).alias("device"),
        *profiles.top_usage("uses"),
    )


def with_login_context(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the user's latest login, its device and the trailing 24-hour login count as of each transaction."""

    def add_login_features(rows: DataFrame, users: GroupWindows) -> DataFrame:
        rows = users.running(
            rows, maxima={"_latest": when(isnotnull("time"), struct("time", "device"))}
        )
        return users.trailing(rows, {"logins_24h": DAY}, weight=zero_if_null("logins"))

    return _apply_over_user_timelines(
        transactions,
        snapshots.select("usr_id", "time", "logins", "device"),
        add_login_features,
    ).select(
        *transactions.columns,
        col("_latest.time").alias("last_login_time"),
        "_latest.device.last_device",
        zero_if_null("_latest.device.device_logins").alias("device_logins"),
        zero_if_null("logins_24h").alias("logins_24h"),
    )


def with_running_consistency(
    transactions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add the user's device and IP consistency scores as of each transaction."""
    scores = {channel.score: col(channel.score) for channel in CHANNELS}
    rows = _apply_over_user_timelines(
        transactions,
        snapshots.select("usr_id", "time", *scores),
        lambda rows, users: users.running(rows, maxima=scores),
    )
    return rows.select(
        *transactions.columns, *[zero_if_null(name).alias(name) for name in scores]
    )


def rule_features(
    transactions: DataFrame, snapshots: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Add the features used by rules and suppressors as of each transaction's event time."""
    enriched = materialize(with_running_consistency(transactions, snapshots))
    rows = features.AccountHistories(enriched).run(
        [features.recent_activity, amounts_so_far], limits
    )
    return features.with_gap_features(rows, limits).withColumn(
        "strong_auth_flag", profiles.strong_auth_flag(limits)
    )


def _apply_over_user_timelines(
    transactions: DataFrame,
    snapshots: DataFrame,
    transform: Callable[[DataFrame, GroupWindows], DataFrame],
) -> DataFrame:
    """Apply ``transform`` over each user's timeline and return the transaction rows.

    The added columns are null for transactions without a user.
    """
    has_user = isnotnull("usr_id")
    # Logins sort before transactions with the same timestamp.
    payment_events = transactions.filter(has_user).withColumns(
        {"_micros": micros("credttm"), "_is_payment": lit(1)}
    )
    login_events = snapshots.withColumns(
        {"_micros": micros("time"), "_is_payment": lit(0), "tblid": lit(0)}
    )
    timeline = payment_events.unionByName(login_events, allowMissingColumns=True)
    enriched = over_sequences(
        timeline, ["usr_id"], ["_micros", "_is_payment", "tblid"], transform
    )
    return enriched.filter("_is_payment = 1").unionByName(
        transactions.filter(~has_user), allowMissingColumns=True
    )
