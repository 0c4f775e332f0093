"""Steps for individual rules, suppressors and decisions. Each rule or suppressor is returned with its input feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.config import Limits, Weights
from riskweave.operators import feedback, forest, scoring, tuning
from riskweave.plans import tables
from riskweave.plans.models import hybrid_alerts
from riskweave.sources.storage import materialize
from riskweave.sources.workspace import Workspace


def rule_high_value(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the high-value rule for each transaction."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "rule_high_value")


def rule_rapid_repeat(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the rapid-repeat rule for each transaction."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "rule_rapid_repeat")


def rule_dormant(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the dormant account reactivation rule for each transaction."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "rule_dormant")


def rule_amount_spike(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the amount spike rule, which flags amounts far above the account's baseline."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "rule_amount_spike")


def rule_velocity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the velocity rule, which flags high transaction counts within a day."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "rule_velocity")


def suppress_device(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the suppressor that lowers the risk score by one for a frequently used device."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "suppress_device")


def suppress_ip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the suppressor that lowers the risk score by one for a frequently used IP address."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "suppress_ip")


def suppress_recurring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the suppressor that lowers the risk score by one for a recurring amount."""
    return _compute_signal(
        Workspace(spark, input_dir, output_dir), "suppress_recurring"
    )


def suppress_auth(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the suppressor that lowers the risk score by one for strong authentication."""
    return _compute_signal(Workspace(spark, input_dir, output_dir), "suppress_auth")


def base_risk_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the weights of the triggered rules, before any suppression."""
    base_score = scoring.rule_points(Weights()).alias("base_risk_score")
    return tables.alerts(Workspace(spark, input_dir, output_dir)).select(
        "tblid", *scoring.RULES, base_score
    )


def net_risk_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the suppressor flags and the risk score after suppression."""
    return tables.alerts(Workspace(spark, input_dir, output_dir)).select(
        "tblid", *scoring.SUPPRESSORS, "risk_score"
    )


def risk_level(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each transaction's risk score and the corresponding risk level."""
    return tables.alerts(Workspace(spark, input_dir, output_dir)).select(
        "tblid", "risk_score", "risk_level"
    )


def action_policy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each transaction's risk level and the corresponding action."""
    return tables.alerts(Workspace(spark, input_dir, output_dir)).select(
        "tblid", "risk_level", "action"
    )


def shadow_risk_level(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the live risk level and the risk level under the default shadow thresholds."""
    workspace = Workspace(spark, input_dir, output_dir)
    return tuning.apply_shadow_thresholds(tables.alerts(workspace)).select(
        "tblid", "risk_level", "shadow_risk_level"
    )


def shadow_action(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the live action and the log-only shadow mode action."""
    workspace = Workspace(spark, input_dir, output_dir)
    return tuning.apply_shadow_thresholds(tables.alerts(workspace)).select(
        "tblid", "action", "shadow_action"
    )


def trigger_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rules triggered by each transaction."""
    alerts = tables.alerts(Workspace(spark, input_dir, output_dir))
    return alerts.select("tblid", scoring.trigger_rules(alerts).alias("trigger_rules"))


def alert_id(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign sequential alert IDs, ordered by account and timestamp."""
    return _build_initial_ledger(Workspace(spark, input_dir, output_dir)).select(
        "alert_id", "tblid"
    )


def outcome_defaults(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each alert's review fields with their default values."""
    return _build_initial_ledger(Workspace(spark, input_dir, output_dir)).select(
        "tblid", *feedback.PENDING
    )


def fallback_transaction_id(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fallback IDs generated when a ledger is built from alerts without transaction IDs."""
    alerts_without_txn_id = materialize(
        tables.alerts(Workspace(spark, input_dir, output_dir)).drop("transactionid")
    )
    return feedback.create_ledger(alerts_without_txn_id).select(
        "alert_id", "tblid", "transactionid"
    )


def anomaly_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the isolation forest input features for each transaction."""
    workspace = Workspace(spark, input_dir, output_dir)
    features_df = tables.get_feature_table(workspace, only=forest.ANOMALY_FEATURES)
    return features_df.select("tblid", *forest.feature_values(forest.ANOMALY_FEATURES))


def anomaly_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each transaction's anomaly score; lower scores are more anomalous."""
    return hybrid_alerts(spark, input_dir, output_dir).select("tblid", "anomaly_score")


def anomaly_flag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the most anomalous transactions."""
    return hybrid_alerts(spark, input_dir, output_dir).select("tblid", "anomaly_flag")


def _compute_signal(workspace: Workspace, signal_name: str) -> DataFrame:
    feature, _ = scoring.signal_thresholds(Limits())[signal_name]
    return scoring.with_signals(
        tables.get_feature_table(workspace, only=[feature])
    ).select("tblid", feature, signal_name)


def _build_initial_ledger(workspace: Workspace) -> DataFrame:
    return feedback.create_ledger(materialize(tables.alerts(workspace)))
