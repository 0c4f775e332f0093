"""Behavioural features for each transaction, derived from account history, deposits and user logins.

Each account's transactions are ordered by time, then by row number. All steps over this ordering share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    expr,
    get,
    greatest,
    hour,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from riskweave.config import Limits
from riskweave.functions.clock import DAY, MINUTE, WEEK, micros
from riskweave.functions.numeric import flag, zero_if_null, sanitized
from riskweave.operators import profiles
from riskweave.operators.columns import (
    existing_columns,
    require_columns,
    resolve_account_column,
    with_text_columns,
)
from riskweave.operators.parcels import (
    ROW_LOCATOR,
    join_on_row_locator,
    with_row_locator,
)
from riskweave.operators.sequences import GroupWindows, over_sequences
from riskweave.operators.skew import find_skewed_keys, salted_lookup_join
from riskweave.session import run_concurrently
from riskweave.sources.schemas import MANDATES

# Candidate account column names across both clean table formats, in order of preference.
ACCOUNT_NAMES = (
    "account_id",
    "account_hash",
    "dbtr_accno",
    "linked_fino_account",
    "account_no",
)
VELOCITY_SPANS = {"txn_count_24h": DAY, "txn_count_7d": WEEK}

BASE_FEATURES = """
    transaction_hour day_of_week is_weekend txn_count_24h txn_count_7d
    user_mean_amt user_std_amt amount_deviation amount_zscore amount_ratio
    high_value_flag time_diff_minutes rapid_repeat_flag days_since_last_txn dormant_flag
    total_fd_amount avg_fd_amount fd_count device_count total_logins
""".split()
HISTORY_FEATURES = """
    prev_txn_time txn_count_24h_prev txn_count_7d_prev cold_start_user
    device_consistency_score ip_consistency_score recurring_amount_flag strong_auth_flag
""".split()
# Base features that require a join on the user, and those that require the deposits table.
USER_FEATURES = ("device_count", "total_logins")
DEPOSIT_FEATURES = ("total_fd_amount", "avg_fd_amount", "fd_count")

Step = Callable[[DataFrame, GroupWindows, Limits], DataFrame]


@dataclass(frozen=True)
class AccountHistories:
    """Clean transactions with the metadata needed to process them as per-account histories.

    Attributes:
        rows: The transactions. They should be materialized, as they are scanned for skewed keys unless those are given.
        keys: The columns that identify an account.
        tie: The tie-breaker column for transactions with the same timestamp.
        known_busy_accounts: Precomputed skewed account keys, if available.
        known_busy_users: Precomputed skewed ``usr_id`` keys, if available.
        wide: The materialized table with all columns, if ``rows`` holds only a subset plus the row locator.
    """

    rows: DataFrame
    keys: tuple[str, ...] = ("account_id",)
    tie: str = "tblid"
    known_busy_accounts: Sequence[int] | None = None
    known_busy_users: Sequence[int] | None = None
    wide: DataFrame | None = None

    @classmethod
    def of_stored(cls, mandates: DataFrame) -> AccountHistories:
        """Build histories from materialized clean mandates in either format, dropping rows with null required fields."""
        rows = require_columns(
            resolve_account_column(mandates, ACCOUNT_NAMES),
            MANDATES.required,
            MANDATES.table,
        )
        return cls(rows.dropna(subset=list(MANDATES.required)))

    @classmethod
    def of_derived(cls, rows: DataFrame, source: DataFrame) -> AccountHistories:
        """Build histories from transactions that are lazily deduplicated from ``source``.

        The same keys are skewed in the source, so they can be detected without materializing ``rows``.
        """
        skewed_accounts, skewed_users = run_concurrently(
            rows.sparkSession,
            lambda: find_skewed_keys(source, ["account_id"]),
            lambda: (
                find_skewed_keys(source, ["usr_id"]) if "usr_id" in rows.columns else []
            ),
        )
        return cls(
            rows, known_busy_accounts=skewed_accounts, known_busy_users=skewed_users
        )

    def run(self, steps: Sequence[Step], limits: Limits = Limits()) -> DataFrame:
        """Apply the feature steps to each account's transactions in time order."""

        def apply_steps(rows: DataFrame, accounts: GroupWindows) -> DataFrame:
            for step in steps:
                rows = step(rows, accounts, limits)
            return rows

        timestamped = self.rows.withColumn("_micros", micros("credttm"))
        order_by = ["_micros", self.tie]
        features = over_sequences(
            timestamped,
            self.keys,
            order_by,
            apply_steps,
            self.known_busy_accounts,
            existing_columns(timestamped, ["_input"]),
        )
        return features.drop("_micros")

    def with_user_numbers(
        self, features: DataFrame, user_metrics: DataFrame
    ) -> DataFrame:
        """Join per-user metrics onto features derived from these rows, defaulting missing values to 0."""
        metric_dtypes = user_metrics.drop("usr_id").dtypes
        if "usr_id" not in features.columns:
            return features.withColumns(
                {name: lit(0).cast(dtype) for name, dtype in metric_dtypes}
            )
        skewed_users = (
            find_skewed_keys(self.rows, ["usr_id"])
            if self.known_busy_users is None
            else self.known_busy_users
        )
        joined = salted_lookup_join(
            features, user_metrics, ["usr_id"], busy=skewed_users
        )
        return joined.withColumns(
            {name: zero_if_null(name) for name, _ in metric_dtypes}
        )

    def whole(self) -> AccountHistories:
        """Add a row locator to materialized rows, so unused columns can bypass the steps and be joined back later."""
        located = with_row_locator(self.rows)
        return replace(self, rows=located, wide=located)

    def packed(self, *extra_columns: str) -> AccountHistories:
        """Project to the columns that the steps read, plus what is needed to restore the rest.

        Uses the row locator if ``wide`` is set, otherwise an ``_input`` struct that windows copy as a single value.
        """
        step_columns = existing_columns(
            self.rows, [*self.keys, self.tie, "credttm", "colltnamt", *extra_columns]
        )
        passthrough = (
            [struct("*").alias("_input")] if self.wide is None else ROW_LOCATOR
        )
        return replace(self, rows=self.rows.select(*step_columns, *passthrough))

    def unpacked(self, features: DataFrame, added_columns: Sequence[str]) -> DataFrame:
        """Restore the original columns alongside the ``added_columns`` derived from the ``packed`` rows."""
        if self.wide is None:
            return features.select("_input.*", *added_columns)
        return join_on_row_locator(
            self.wide, features.select(*ROW_LOCATOR, *added_columns)
        )


def amount_statistics(
    rows: DataFrame, accounts: GroupWindows, limits: Limits
) -> DataFrame:
    """Compare each amount with statistics over the account's full history, including later transactions."""
    amount = col("colltnamt")
    aggregates = {
        "_mean": avg(amount),
        "_std": stddev_samp(amount),
        "_min": F.min(amount),
        "_max": F.max(amount),
    }
    # Floating-point error in the mean must not produce a nonzero deviation when all amounts are equal.
    has_variance = col("_min") < col("_max")
    statistics = {
        "user_mean_amt": sanitized(when(has_variance, col("_mean")).otherwise(amount)),
        "user_std_amt": sanitized(when(has_variance, col("_std"))),
    }
    return (
        accounts.totals(rows, aggregates)
        .withColumns(statistics)
        .withColumns(amount_deviation_features())
        .drop(*aggregates)
    )


def amount_deviation_features() -> dict[str, Column]:
    """Return the amount's deviation, z-score and ratio based on ``user_mean_amt`` and ``user_std_amt``."""
    amount = col("colltnamt")
    mean = col("user_mean_amt")
    stddev = col("user_std_amt")
    return {
        "amount_deviation": sanitized(amount - mean),
        "amount_zscore": sanitized(try_divide(amount - mean, stddev)),
        "amount_ratio": sanitized(when(mean > 0, amount / mean).otherwise(1.0)),
    }


def recurrence(rows: DataFrame, accounts: GroupWindows, limits: Limits) -> DataFrame:
    """Flag every occurrence of an amount that the account pays more than ``limits.recurring_count`` times."""
    name = "recurring_amount_flag"
    return accounts.count_equal(rows, "colltnamt", name).withColumn(
        name, flag(col(name) > limits.recurring_count)
    )


def velocity(rows: DataFrame, accounts: GroupWindows, limits: Limits) -> DataFrame:
    """Add rolling 24-hour and 7-day transaction counts per account, including the current row."""
    return accounts.trailing(rows, VELOCITY_SPANS, weight=lit(1))


def prior_activity(
    rows: DataFrame, accounts: GroupWindows, limits: Limits
) -> DataFrame:
    """Add the previous transaction's timestamp and counts, regardless of its age. Must run after ``velocity``."""
    lagged_counts = {f"{name}_prev": col(name) for name in VELOCITY_SPANS}
    rows = accounts.previous(rows, {"prev_txn_time": col("credttm"), **lagged_counts})
    filled = {name: zero_if_null(name) for name in lagged_counts}
    return rows.withColumns(
        {**filled, "cold_start_user": flag(greatest(*filled.values()) == 0)}
    )


def recent_activity(
    rows: DataFrame, accounts: GroupWindows, limits: Limits
) -> DataFrame:
    """Evaluate the velocity rule directly. Cheaper than ``velocity`` when the counts are not needed."""
    rows = accounts.preceding(
        rows, col("credttm"), limits.velocity_count + 1, "_latest"
    )
    return rows.withColumns(recency_features("_latest", limits)).drop("_latest")


def recency_features(times_column: str, limits: Limits) -> dict[str, Column]:
    """Derive ``prev_txn_time`` and ``rule_velocity`` from an array of preceding timestamps, most recent first.

    The 24-hour window ending at the previous transaction has more than n rows iff it includes the n-th before that one.
    """
    is_within_24h = expr(
        f"get({times_column}, {limits.velocity_count}) > get({times_column}, 0) - interval 24 hours"
    )
    return {"prev_txn_time": get(times_column, 0), "rule_velocity": flag(is_within_24h)}


def make_deposit_features_step(deposits: DataFrame) -> Step:
    """Build a step that adds the sum, mean and count of each account's deposits, defaulting to 0."""
    summary = profiles.deposit_summary(
        with_text_columns(resolve_account_column(deposits, ACCOUNT_NAMES), "account_id")
    )
    filled = {
        name: sanitized(col(name)) for name in ("total_fd_amount", "avg_fd_amount")
    }
    filled["fd_count"] = zero_if_null("fd_count")
    return lambda rows, accounts, limits: accounts.attach(rows, summary).withColumns(
        filled
    )


def calendar_features() -> dict[str, Column]:
    """Return the hour, day of week (Monday = 0) and weekend flag."""
    weekday = F.weekday(col("credttm").cast("date"))
    return {
        "transaction_hour": hour("credttm"),
        "day_of_week": weekday,
        "is_weekend": flag(weekday >= 5),
    }


def time_gap_features() -> dict[str, Column]:
    """Return the minutes and whole 24-hour days since ``prev_txn_time``, or 0 for an account's first transaction."""
    gap_micros = zero_if_null(micros("credttm") - micros("prev_txn_time"))
    return {
        "time_diff_minutes": gap_micros / MINUTE,
        "days_since_last_txn": call_function("div", gap_micros, lit(DAY)),
    }


def gap_flags(limits: Limits) -> dict[str, Column]:
    """Return the rapid-repeat and dormancy flags, based on ``time_gap_features``."""
    has_previous = isnotnull("prev_txn_time")
    return {
        "rapid_repeat_flag": flag(
            has_previous & (col("time_diff_minutes") < limits.rapid_repeat_minutes)
        ),
        "dormant_flag": flag(
            has_previous & (col("days_since_last_txn") > limits.dormant_days)
        ),
    }


def regulatory_flags(limits: Limits) -> dict[str, Column]:
    """Return the high-value flag and the ``gap_flags``."""
    return {
        "high_value_flag": flag(col("colltnamt") > limits.high_value_amount),
        **gap_flags(limits),
    }


def with_gap_features(rows: DataFrame, limits: Limits) -> DataFrame:
    """Add ``time_gap_features`` and ``regulatory_flags``."""
    return rows.withColumns(time_gap_features()).withColumns(regulatory_flags(limits))


def table_wide_scores(logins: DataFrame) -> dict[str, int]:
    """Return the device and IP consistency scores for the whole login table, keyed by name."""
    return profiles.table_wide_consistency(logins).collect()[0].asDict()


def with_consistency(
    rows: DataFrame, scores: Mapping[str, int], limits: Limits
) -> DataFrame:
    """Add the ``table_wide_scores`` as constant columns, followed by ``strong_auth_flag``."""
    rows = rows.withColumns(
        {name: lit(score).cast("bigint") for name, score in scores.items()}
    )
    return rows.withColumn("strong_auth_flag", profiles.strong_auth_flag(limits))


def rule_features(
    histories: AccountHistories, limits: Limits = Limits(), also: Sequence[Step] = ()
) -> DataFrame:
    """Add the account history features required by the rules, running the steps in ``also`` in the same pass."""
    return with_gap_features(
        histories.run([recent_activity, amount_statistics, recurrence, *also], limits),
        limits,
    )


def base_features(
    histories: AccountHistories,
    logins: DataFrame,
    deposits: DataFrame,
    limits: Limits = Limits(),
) -> DataFrame:
    """Add the ``BASE_FEATURES``. Values are never null, NaN or infinite."""
    return _move_columns_to_end(
        _account_and_user_features(histories, logins, deposits, limits), BASE_FEATURES
    )


def history_features(
    base: DataFrame, scores: Mapping[str, int], limits: Limits = Limits()
) -> DataFrame:
    """Add the ``HISTORY_FEATURES`` to materialized base features, given the ``table_wide_scores``."""
    histories = AccountHistories(base).whole()
    rows = histories.packed(*VELOCITY_SPANS).run([prior_activity, recurrence], limits)
    rows = histories.unpacked(rows, existing_columns(rows, HISTORY_FEATURES))
    return _move_columns_to_end(
        with_consistency(rows, scores, limits), HISTORY_FEATURES
    )


def all_features(
    histories: AccountHistories,
    logins: DataFrame,
    deposits: DataFrame | None,
    scores: Mapping[str, int],
    limits: Limits = Limits(),
) -> DataFrame:
    """Add ``base_features`` and ``history_features`` in one pass, skipping deposit features if ``deposits`` is None."""
    rows = _account_and_user_features(
        histories, logins, deposits, limits, with_history=True
    )
    return _move_columns_to_end(
        with_consistency(rows, scores, limits), [*BASE_FEATURES, *HISTORY_FEATURES]
    )


def _account_and_user_features(
    histories: AccountHistories,
    logins: DataFrame,
    deposits: DataFrame | None,
    limits: Limits,
    with_history: bool = False,
) -> DataFrame:
    steps = [velocity, prior_activity, amount_statistics]
    feature_columns = [*BASE_FEATURES, "prev_txn_time"]
    if with_history:
        steps.append(recurrence)
        feature_columns += HISTORY_FEATURES
    if deposits is not None:
        steps.append(make_deposit_features_step(deposits))
    # Compute row-level features last to keep them out of the shuffles.
    rows = (
        histories.packed("usr_id").run(steps, limits).drop(*amount_deviation_features())
    )
    rows = histories.with_user_numbers(
        rows, profiles.login_profile(with_text_columns(logins, "usr_id"))
    )
    rows = with_gap_features(
        histories.unpacked(rows, existing_columns(rows, feature_columns)), limits
    )
    rows = rows.withColumns(amount_deviation_features() | calendar_features())
    return rows if with_history else rows.drop("prev_txn_time")


def _move_columns_to_end(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns to the end in the given order, ignoring any that are missing."""
    return rows.select(*rows.drop(*names).columns, *existing_columns(rows, names))
