"""Rule-based risk scoring: rules add points, suppressors subtract them, and thresholds map the score to an action."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, expr, greatest, lit, when

from riskweave.config import Limits, Policy, Weights
from riskweave.functions.numeric import flag
from riskweave.operators.cleaning import TRANSACTION_COLUMNS
from riskweave.operators.columns import existing_columns, select_existing

RULES = (
    "rule_high_value",
    "rule_rapid_repeat",
    "rule_dormant",
    "rule_amount_spike",
    "rule_velocity",
)
SUPPRESSORS = ("suppress_device", "suppress_ip", "suppress_recurring", "suppress_auth")
SIGNALS = (*RULES, *SUPPRESSORS)
DECISION_COLUMNS = ("risk_score", "risk_level", "action")
ASSESSMENT_COLUMNS = (*DECISION_COLUMNS, *SIGNALS)

# Action taken on a transaction at each risk level, in live mode and in shadow mode.
LIVE_ACTIONS = {"HIGH": "STEP_UP_OR_BLOCK", "MEDIUM": "MANUAL_REVIEW", "LOW": "ALLOW"}
SHADOW_ACTIONS = {"HIGH": "LOG_ONLY", "MEDIUM": "LOG_ONLY", "LOW": "ALLOW"}


def signal_thresholds(limits: Limits) -> dict[str, tuple[str, float]]:
    """Map each rule and suppressor to its input feature and the threshold above which it fires."""
    return {
        "rule_high_value": ("high_value_flag", 0),
        "rule_rapid_repeat": ("rapid_repeat_flag", 0),
        "rule_dormant": ("dormant_flag", 0),
        "rule_amount_spike": ("amount_zscore", limits.spike_zscore),
        "rule_velocity": ("txn_count_24h_prev", limits.velocity_count),
        "suppress_device": ("device_consistency_score", limits.trusted_device_logins),
        "suppress_ip": ("ip_consistency_score", limits.trusted_ip_logins),
        "suppress_recurring": ("recurring_amount_flag", 0),
        "suppress_auth": ("strong_auth_flag", 0),
    }


SIGNAL_FEATURES = tuple(feature for feature, _ in signal_thresholds(Limits()).values())


def with_signals(
    features: DataFrame,
    limits: Limits = Limits(),
    signal_names: Sequence[str] = SIGNALS,
) -> DataFrame:
    """Add a 0/1 column for each rule and suppressor in ``signal_names``.

    If a feature column is missing, an existing signal column is preserved; without one, the feature defaults to 0.
    """
    input_columns = set(features.columns)
    signals = {
        name: flag((col(feature) if feature in input_columns else lit(0)) > threshold)
        for name, (feature, threshold) in signal_thresholds(limits).items()
        if name in signal_names
        and (feature in input_columns or name not in input_columns)
    }
    return features.withColumns(signals)


def rule_points(weights: Weights) -> Column:
    """Sum the weights of the rules that fired."""
    return expr(
        " + ".join(f"{rule} * {weight}" for rule, weight in asdict(weights).items())
    )


def suppressor_points() -> Column:
    """Count one point for each suppressor that fired."""
    return expr(" + ".join(SUPPRESSORS))


def net_score(points: Column, deductions: Column) -> Column:
    """Return ``points`` minus ``deductions``, floored at 0."""
    return greatest(points - deductions, lit(0))


def risk_level(
    score: Column, high_threshold: Column | int, medium_threshold: Column | int
) -> Column:
    """Classify a score as HIGH, MEDIUM or LOW."""
    return (
        when(score >= high_threshold, "HIGH")
        .when(score >= medium_threshold, "MEDIUM")
        .otherwise("LOW")
    )


def action_for(level: Column, actions: Mapping[str, str] = LIVE_ACTIONS) -> Column:
    """Map a risk level to its action."""
    return (
        when(level == "HIGH", actions["HIGH"])
        .when(level == "MEDIUM", actions["MEDIUM"])
        .otherwise(actions["LOW"])
    )


def with_decision(signals: DataFrame, policy: Policy) -> DataFrame:
    """Add ``DECISION_COLUMNS``, derived from the rule and suppressor flags."""
    return (
        signals.withColumn(
            "risk_score", net_score(rule_points(policy.weights), suppressor_points())
        )
        .withColumn(
            "risk_level",
            risk_level(
                col("risk_score"), policy.thresholds.high, policy.thresholds.medium
            ),
        )
        .withColumn("action", action_for(col("risk_level")))
    )


def score(features: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add ``ASSESSMENT_COLUMNS`` to a feature table."""
    return with_decision(with_signals(features, policy.limits), policy)


def rescore(alerts: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Rescore alerts, recomputing signals whose feature column is present and leaving the others unchanged."""
    signal_names = [
        name
        for name, (feature, _) in signal_thresholds(policy.limits).items()
        if feature in alerts.columns
    ]
    return with_decision(with_signals(alerts, policy.limits, signal_names), policy)


def select_alert_columns(scored: DataFrame, *feature_columns: str) -> DataFrame:
    """Select the transaction, requested feature and assessment columns for an alert table, where present."""
    return select_existing(
        scored, [*TRANSACTION_COLUMNS, *feature_columns, *ASSESSMENT_COLUMNS]
    )


def trigger_rules(alerts: DataFrame) -> Column:
    """Return the comma-separated names of the rule columns in ``alerts`` that fired, or an empty string if none did."""
    return concat_ws(
        ",", *[when(col(rule) == 1, rule) for rule in existing_columns(alerts, RULES)]
    )


def level_count(level: str, column: str = "risk_level") -> Column:
    """Return an aggregate that counts the rows at a risk level, with an alias such as ``high_alerts``."""
    return count_if(col(column) == level).alias(f"{level.lower()}_alerts")
