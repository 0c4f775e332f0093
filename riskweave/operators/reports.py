"""Summary reports on scored transactions for investigators, analysts and rule owners."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from riskweave.config import Limits, Policy
from riskweave.functions.clock import DAY, HOUR, micros, month_start
from riskweave.functions.numeric import zero_if_null
from riskweave.functions.text import strip
from riskweave.operators import scoring
from riskweave.operators.features import AccountHistories
from riskweave.operators.feedback import decision_record
from riskweave.operators.scoring import RULES, SUPPRESSORS, level_count
from riskweave.operators.sequences import GroupWindows
from riskweave.operators.tuning import alert_rate, noise_score

DRIFT_FEATURES = (
    "colltnamt",
    "amount_zscore",
    "txn_count_24h_prev",
    "txn_count_7d_prev",
    "total_fd_amount",
)


def account_activity(alerts: DataFrame) -> DataFrame:
    """Summarize each account's volume, alert counts and riskiest transaction, breaking ties by lowest ``tblid``."""
    return alerts.groupBy("account_id").agg(
        count("*").alias("txn_count"),
        F.sum("colltnamt").alias("total_amount"),
        F.min("credttm").alias("first_txn_time"),
        F.max("credttm").alias("last_txn_time"),
        level_count("HIGH"),
        level_count("MEDIUM"),
        F.max("risk_score").alias("max_risk_score"),
        min_by("tblid", struct(-col("risk_score"), "tblid")).alias("riskiest_tblid"),
    )


def account_profile(
    activity: DataFrame, deposit_summary: DataFrame, account_users: DataFrame
) -> DataFrame:
    """Join deposit and login totals to account activity. Each side is pre-aggregated by account to avoid fan-out."""
    user_totals = account_users.groupBy("account_id").agg(
        count("*").alias("linked_users"), F.sum("total_logins").alias("total_logins")
    )
    deposits = deposit_summary.select("account_id", "total_fd_amount")
    joined = activity.join(deposits, "account_id", "left").join(
        user_totals, "account_id", "left"
    )
    return joined.withColumns(
        {
            name: zero_if_null(name)
            for name in ("total_fd_amount", "linked_users", "total_logins")
        }
    )


def creditor_profile(labelled_alerts: DataFrame) -> DataFrame:
    """Summarize each creditor code's volume, alert counts and fraud rate among labelled transactions."""
    creditors = labelled_alerts.groupBy(strip("utilcode").alias("creditor")).agg(
        count("*").alias("total_txn"),
        count_distinct("account_id").alias("accounts"),
        F.sum("colltnamt").alias("total_amount"),
        level_count("HIGH"),
        level_count("MEDIUM"),
        count("label").alias("labelled"),
        avg("label").alias("fraud_rate"),
    )
    return creditors.withColumn("alert_rate", alert_rate())


def detect_split_payments(
    histories: AccountHistories, limits: Limits = Limits()
) -> DataFrame:
    """Find payments that push an account's rolling 24-hour sum of smaller payments over the high-value threshold.

    No rule checks this sum. Only the payment that crosses the threshold is returned, not those made while the sum
    remains above it.
    """
    threshold_paise = round(limits.high_value_amount * 100)
    amount_paise = F.round(col("colltnamt") * 100).cast("bigint")

    def add_rolling_sum(
        rows: DataFrame, accounts: GroupWindows, _: Limits
    ) -> DataFrame:
        # Sum integer paise to avoid accumulating floating-point error over long account histories.
        return accounts.trailing(rows, {"paise_24h": DAY}, weight=amount_paise)

    small_payments = histories.rows.filter(
        (col("colltnamt") > 0) & (col("colltnamt") <= limits.high_value_amount)
    )
    rolling_sum = col("paise_24h")
    breaches = (
        replace(histories, rows=small_payments)
        .run([add_rolling_sum])
        .filter(
            (rolling_sum > threshold_paise)
            & (rolling_sum - amount_paise <= threshold_paise)
        )
    )
    return breaches.withColumn("amount_24h", rolling_sum / 100).drop("paise_24h")


def review_turnaround(alerts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Summarize review counts, time to first decision and analyst disagreements by month and risk level."""
    label = decision_record()["final_label"]
    reviews = (
        decisions.filter(isnotnull("transactionid"))
        .groupBy("transactionid")
        .agg(
            F.min("decided_at").alias("first_decided_at"),
            (
                (count_if(label == "fraud") > 0) & (count_if(label == "genuine") > 0)
            ).alias("is_contested"),
        )
    )
    hours_to_decision = (micros("first_decided_at") - micros("credttm")) / HOUR
    joined = alerts.join(reviews, "transactionid", "left").withColumn(
        "hours", hours_to_decision
    )
    return joined.groupBy(month_start("credttm").alias("month"), "risk_level").agg(
        count("*").alias("transactions"),
        count("is_contested").alias("reviewed"),
        count_if("is_contested").alias("contested"),
        count_if(col("hours") <= 24).alias("decided_within_24h"),
        avg("hours").alias("mean_hours_to_decision"),
    )


def rule_combinations(alerts: DataFrame) -> DataFrame:
    """Summarize transactions, accounts, total amount and risk levels for each combination of fired rules."""
    return alerts.groupBy(scoring.trigger_rules(alerts).alias("trigger_rules")).agg(
        count("*").alias("transactions"),
        count_distinct("account_id").alias("accounts"),
        F.sum("colltnamt").alias("total_amount"),
        *map(level_count, scoring.LIVE_ACTIONS),
    )


def suppressor_impact(
    labelled_alerts: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Count prevented alerts, prevented blocks and missed fraud cases for each suppressor and for all combined."""
    rows = labelled_alerts.withColumns(
        {
            "_points": scoring.rule_points(policy.weights),
            "all": scoring.suppressor_points(),
        }
    )
    high_threshold = policy.thresholds.high
    medium_threshold = policy.thresholds.medium
    risk_score = col("risk_score")
    impact_metrics = []
    for suppressor in (*SUPPRESSORS, "all"):
        unsuppressed_score = scoring.net_score(
            col("_points"), col("all") - col(suppressor)
        )
        is_suppressed = (risk_score < medium_threshold) & (
            unsuppressed_score >= medium_threshold
        )
        impact_metrics.append(
            struct(
                lit(suppressor).alias("suppressor"),
                count_if(col(suppressor) > 0).alias("fired"),
                count_if(is_suppressed).alias("alerts_prevented"),
                count_if(
                    (risk_score < high_threshold)
                    & (unsuppressed_score >= high_threshold)
                ).alias("blocks_prevented"),
                count_if(is_suppressed & (col("label") == 1)).alias("frauds_hidden"),
            )
        )
    return rows.agg(array(*impact_metrics).alias("effects")).select(inline("effects"))


def daily_workload(alerts: DataFrame) -> DataFrame:
    """Compute daily alert counts, alerted accounts, noise score and the rolling 7-day count of manual reviews."""
    daily_counts = alerts.groupBy(col("credttm").cast("date").alias("day")).agg(
        count("*").alias("total_txn"),
        level_count("HIGH"),
        level_count("MEDIUM"),
        count_distinct(when(col("risk_level") != "LOW", col("account_id"))).alias(
            "alerted_accounts"
        ),
    )
    # Explode each day into itself and the next six days to avoid an unpartitioned window.
    exploded = daily_counts.withColumn("age", explode(sequence(lit(0), lit(6))))
    same_day_metrics = [
        F.max(when(col("age") == 0, col(name))).alias(name)
        for name in daily_counts.columns[1:]
    ]
    reviews_7d = F.sum("medium_alerts").alias("reviews_7d")
    rolling_counts = exploded.groupBy(date_add("day", "age").alias("day")).agg(
        *same_day_metrics, reviews_7d
    )
    rates = [alert_rate().alias("alert_rate"), noise_score().alias("noise_score")]
    return rolling_counts.filter(isnotnull("total_txn")).select(
        *daily_counts.columns, *rates, "reviews_7d"
    )


def review_queue(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` accounts with their highest-priority alert, ranked by risk score, then amount."""
    priority_key = struct(-col("risk_score"), -col("colltnamt"), "tblid")
    alert = struct(
        "tblid",
        "colltnamt",
        "risk_score",
        "action",
        scoring.trigger_rules(alerts).alias("trigger_rules"),
    )
    cases = (
        alerts.filter("risk_level != 'LOW'")
        .groupBy(col("credttm").cast("date").alias("day"), "account_id")
        .agg(
            min_by(alert, priority_key).alias("worst"),
            count("*").alias("account_alerts"),
        )
        .select("day", "account_id", "worst.*", "account_alerts")
    )
    rank = (
        row_number()
        .over(Window.partitionBy("day").orderBy(priority_key))
        .alias("queue_rank")
    )
    return cases.select("day", rank, *cases.columns[1:]).filter(
        col("queue_rank") <= top_n
    )


def rule_precision(labelled_alerts: DataFrame) -> DataFrame:
    """Compute each rule's monthly trigger count, and its precision and recall against analyst labels."""
    is_fraud = col("label") == 1
    rule_counts = [
        struct(
            lit(rule).alias("rule_name"),
            count_if(fired).alias("fired"),
            count_if(fired & isnotnull("label")).alias("labelled"),
            count_if(fired & is_fraud).alias("frauds"),
        )
        for rule, fired in ((rule, col(rule) == 1) for rule in RULES)
    ]
    monthly_counts = labelled_alerts.groupBy(month_start("credttm").alias("month")).agg(
        count_if(is_fraud).alias("all_frauds"), array(*rule_counts).alias("counts")
    )
    metrics = {
        "rule_precision": try_divide("frauds", "labelled"),
        "recall": try_divide("frauds", "all_frauds"),
    }
    return (
        monthly_counts.select("month", "all_frauds", inline("counts"))
        .withColumns(metrics)
        .drop("all_frauds")
    )


def feature_percentiles(
    features: DataFrame,
    feature_names: Sequence[str] = DRIFT_FEATURES,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute monthly feature percentiles using mergeable sketches, with a rank error of at most ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = [
        percentile_approx(col(name).cast("double"), quantiles, accuracy).alias(name)
        for name in feature_names
    ]
    monthly_stats = features.groupBy(month_start("credttm").alias("month")).agg(
        count("*").alias("row_count"), *sketches
    )
    percentile_entries = explode(
        map_from_arrays(lit(list(percentiles)), "values")
    ).alias("percent", "approx_value")
    unpivoted = monthly_stats.unpivot(
        ["month", "row_count"], None, "feature", "values"
    ).select("*", percentile_entries)
    return unpivoted.select("month", "feature", "percent", "row_count", "approx_value")
