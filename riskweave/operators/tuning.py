"""Evaluate candidate thresholds and rule limits on scored transactions, and select the best ones.

Transactions are scanned once and aggregated into a few counts, regardless of the number of trials.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from riskweave.config import Limits, Policy, ThresholdGrid, Thresholds
from riskweave.functions.clock import month_start
from riskweave.functions.numeric import flag
from riskweave.operators import scoring
from riskweave.operators.features import regulatory_flags
from riskweave.operators.skew import salted_lookup_join
from riskweave.sources.storage import materialize

THRESHOLD_COLUMNS = ("high_threshold", "medium_threshold")
# Maps each rule to the ``Limits`` field that configures it.
RULE_LIMITS = {
    "rule_high_value": "high_value_amount",
    "rule_rapid_repeat": "rapid_repeat_minutes",
    "rule_dormant": "dormant_days",
    "rule_amount_spike": "spike_zscore",
    "rule_velocity": "velocity_count",
}
# Candidate limits for each rule: (lower, default, higher).
TRIAL_LIMITS = {
    "rule_high_value": (100_000, 200_000, 400_000),
    "rule_rapid_repeat": (5, 10, 20),
    "rule_dormant": (90, 180, 360),
    "rule_amount_spike": (2, 3, 4),
    "rule_velocity": (2, 3, 6),
}


def alert_rate() -> Column:
    """Return the fraction of transactions that raise an alert, or null if there are no transactions."""
    return try_divide(col("high_alerts") + col("medium_alerts"), "total_txn")


def noise_score() -> Column:
    """Return the alert rate with MEDIUM alerts counted twice, because each requires an analyst review."""
    return alert_rate() + try_divide("medium_alerts", "total_txn")


def apply_shadow_thresholds(
    alerts: DataFrame, trial: Thresholds = Thresholds()
) -> DataFrame:
    """Add the risk level under the trial thresholds and a non-blocking shadow action."""
    shadow_df = alerts.withColumn(
        "shadow_risk_level",
        scoring.risk_level(col("risk_score"), trial.high, trial.medium),
    )
    return shadow_df.withColumn(
        "shadow_action",
        scoring.action_for(col("shadow_risk_level"), scoring.SHADOW_ACTIONS),
    )


def shadow_summary(shadow_alerts: DataFrame) -> DataFrame:
    """Return a single row with transaction counts per shadow risk level and the alert rate."""
    counts = [
        scoring.level_count(level, "shadow_risk_level")
        for level in scoring.LIVE_ACTIONS
    ]
    return shadow_alerts.agg(count("*").alias("total_txn"), *counts).withColumn(
        "alert_rate", alert_rate()
    )


def threshold_sweep(
    alerts: DataFrame, threshold_pairs: Sequence[Thresholds], by: Sequence[str] = ()
) -> DataFrame:
    """Compute risk level counts and the alert rate for each threshold pair and ``by`` group."""

    def count_at_least(threshold: int) -> str:
        return f"count_if(risk_score >= {threshold})"

    trials = [
        _threshold_fields(pair)
        | {
            "high_alerts": count_at_least(pair.high),
            "medium_alerts": f"{count_at_least(pair.medium)} - {count_at_least(pair.high)}",
        }
        for pair in threshold_pairs
    ]
    counts = _run_trials(alerts, trials, {"total_txn": "count(*)"}, by)
    low_count = col("total_txn") - col("high_alerts") - col("medium_alerts")
    count_columns = [
        "total_txn",
        "high_alerts",
        "medium_alerts",
        low_count.alias("low"),
    ]
    return counts.select(
        *by, *THRESHOLD_COLUMNS, *count_columns, alert_rate().alias("alert_rate")
    )


def workload_estimate(sweep: DataFrame) -> DataFrame:
    """Estimate the analyst workload for each threshold pair in a sweep. HIGH alerts need no manual review."""
    return sweep.select(
        *THRESHOLD_COLUMNS,
        "total_txn",
        (col("high_alerts") + col("medium_alerts")).alias("alerts"),
        "high_alerts",
        "medium_alerts",
        "alert_rate",
        col("medium_alerts").alias("analyst_reviews"),
        noise_score().alias("noise_score"),
    )


def select_best_thresholds(workload: DataFrame) -> DataFrame:
    """Return the lowest-noise threshold pair that raises at least one alert, or no rows if none does."""
    sort_key = _threshold_sort_key(col("high_alerts"), col("medium_alerts"))
    best = workload.filter(isnotnull(sort_key)).orderBy(sort_key).limit(1)
    return best.select(*THRESHOLD_COLUMNS, "alert_rate", "noise_score")


def backtest_thresholds(
    alerts: DataFrame, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Run a walk-forward backtest, evaluating each month with the threshold pair tuned on all prior months."""
    sweep = threshold_sweep(
        alerts.withColumn("month", month_start("credttm")), grid.pairs, by=["month"]
    )
    prior_months = (
        Window.partitionBy(*THRESHOLD_COLUMNS)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high, medium, total = (
        F.sum(name).over(prior_months)
        for name in ("high_alerts", "medium_alerts", "total_txn")
    )
    trials = sweep.withColumns(
        {
            "preference": _threshold_sort_key(high, medium),
            "tuned_alert_rate": (high + medium) / total,
        }
    )
    result_struct = struct(
        *THRESHOLD_COLUMNS,
        "tuned_alert_rate",
        "high_alerts",
        "medium_alerts",
        "alert_rate",
    )
    best_per_month = trials.groupBy("month", "total_txn").agg(
        min_by(result_struct, "preference").alias("chosen")
    )
    return best_per_month.select("month", "total_txn", "chosen.*").withColumn(
        "noise_score", noise_score()
    )


def compute_precision_recall(
    labelled_alerts: DataFrame, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Compute precision and recall for each threshold pair, using alerts with a non-null ``label``."""
    trials = [
        _threshold_fields(pair)
        | {
            "true_positives": f"count_if(label = 1 and risk_score >= {pair.medium})",
            "false_positives": f"count_if(label = 0 and risk_score >= {pair.medium})",
            "false_negatives": f"count_if(label = 1 and risk_score < {pair.medium})",
            "block_precision": f"avg(if(risk_score >= {pair.high}, label, null))",
        }
        for pair in grid.pairs
    ]
    true_positives = col("true_positives")
    return _run_trials(
        labelled_alerts.filter(isnotnull("label")), trials, {"labelled": "count(*)"}
    ).select(
        *THRESHOLD_COLUMNS,
        "labelled",
        "true_positives",
        "false_positives",
        "false_negatives",
        try_divide(true_positives, true_positives + col("false_positives")).alias(
            "alert_precision"
        ),
        try_divide(true_positives, true_positives + col("false_negatives")).alias(
            "recall"
        ),
        "block_precision",
    )


def rule_limit_sweep(
    scored_features: DataFrame,
    policy: Policy = Policy(),
    trial_limits: Mapping[str, Sequence[int]] = TRIAL_LIMITS,
) -> DataFrame:
    """Compute alert counts for each rule and trial limit, holding all other limits fixed."""
    candidates = [
        (rule, value) for rule, values in trial_limits.items() for value in values
    ]
    flags = [
        _evaluate_rule(rule, replace(policy.limits, **{RULE_LIMITS[rule]: value}))
        for rule, value in candidates
    ]
    net_points = (
        scoring.rule_points(policy.weights) - scoring.suppressor_points()
    ).alias("balance")
    # Pre-aggregate: identical flags give identical results in every trial, and only a few thousand combinations exist.
    aliased_flags = [
        rule_flag.alias(f"fires_{index}") for index, rule_flag in enumerate(flags)
    ]
    pattern_counts = scored_features.groupBy(
        net_points, "risk_level", *scoring.RULES, *aliased_flags
    ).count()

    def count_transactions(condition: str) -> str:
        return f"coalesce(sum(if({condition}, count, 0)), 0)"

    level_columns, trials = {}, []
    for index, (rule, value) in enumerate(candidates):
        points_lost = (col(rule) - col(f"fires_{index}")) * getattr(
            policy.weights, rule
        )
        score = scoring.net_score(col("balance"), points_lost)
        level_columns[f"level_{index}"] = scoring.risk_level(
            score, policy.thresholds.high, policy.thresholds.medium
        )
        trials.append(
            {
                "rule_name": f"'{rule}'",
                "trial_limit": str(value),
                "fired": count_transactions(f"fires_{index} = 1"),
                "high_alerts": count_transactions(f"level_{index} = 'HIGH'"),
                "medium_alerts": count_transactions(f"level_{index} = 'MEDIUM'"),
                "level_changes": count_transactions(f"level_{index} != risk_level"),
            }
        )
    return _run_trials(pattern_counts.withColumns(level_columns), trials)


def build_risk_level_lookup(configs: DataFrame, max_score: int) -> DataFrame:
    """Build a lookup table of ``shadow_risk_level`` for each configuration and possible ``risk_score``.

    A single join on the score then applies all configurations to rows pre-aggregated by score.
    """
    scores = configs.withColumn("risk_score", explode(sequence(lit(0), lit(max_score))))
    level = scoring.risk_level(col("risk_score"), *map(col, THRESHOLD_COLUMNS))
    return scores.select("config_id", "risk_score", level.alias("shadow_risk_level"))


def compare_configs(alerts: DataFrame, configs: DataFrame) -> DataFrame:
    """Aggregate transaction count, distinct accounts and total amount by configuration and risk level transition."""
    per_account = alerts.groupBy("account_id", "risk_score", "risk_level").agg(
        count("*").alias("transactions"), F.sum("colltnamt").alias("amount")
    )
    per_account = materialize(per_account)
    max_score = per_account.agg(F.max("risk_score")).first()[0] or 0
    transitions = salted_lookup_join(
        per_account,
        build_risk_level_lookup(configs, max_score),
        ["risk_score"],
        "inner",
    )
    return transitions.groupBy("config_id", "risk_level", "shadow_risk_level").agg(
        F.sum("transactions").alias("transactions"),
        count_distinct("account_id").alias("accounts"),
        F.sum("amount").alias("total_amount"),
    )


def _evaluate_rule(rule: str, limits: Limits) -> Column:
    """Recompute a rule's flag under ``limits`` from the underlying features, ignoring the stored flags."""
    feature, threshold = scoring.signal_thresholds(limits)[rule]
    return flag(regulatory_flags(limits).get(feature, col(feature)) > threshold)


def _threshold_sort_key(high_alerts: Column, medium_alerts: Column) -> Column:
    """Return a threshold pair's sort key (best first), or null if it raises no alerts. Integers keep ties exact."""
    alert_count = high_alerts + medium_alerts
    return when(
        alert_count > 0,
        struct(
            (alert_count + medium_alerts).alias("noise"),
            alert_count.alias("alerts"),
            *THRESHOLD_COLUMNS,
        ),
    )


def _threshold_fields(pair: Thresholds) -> dict[str, str]:
    return {"high_threshold": str(pair.high), "medium_threshold": str(pair.medium)}


def _run_trials(
    rows: DataFrame,
    trials: Sequence[Mapping[str, str]],
    shared_aggs: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate all trials in a single aggregation and return one row per trial and group.

    Each trial maps column names to SQL aggregate expressions. Spark computes identical aggregates only once.
    """
    struct_fields = [
        ", ".join(
            f"{sql} as {name}" for name, sql in {**(shared_aggs or {}), **trial}.items()
        )
        for trial in trials
    ]
    results = expr(
        "array(" + ", ".join(f"struct({fields})" for fields in struct_fields) + ")"
    )
    return (
        rows.groupBy(*by).agg(results.alias("results")).select(*by, inline("results"))
    )
