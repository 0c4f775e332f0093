"""Jobs that summarize alerts for investigators, analysts and rule owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskweave.config import Limits, Policy
from riskweave.operators import features, feedback, identity, profiles, reports, scoring
from riskweave.plans import tables
from riskweave.plans.alerts import alerts_user_scope
from riskweave.session import run_concurrently
from riskweave.sources.schemas import DECISIONS
from riskweave.sources.storage import materialize
from riskweave.sources.workspace import Workspace


def account_risk_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per account with its activity, alerts, deposits and login users, for investigators."""
    workspace = Workspace(spark, input_dir, output_dir)
    accounts, users = run_concurrently(
        spark,
        lambda: identity.with_customer_id(
            reports.account_activity(tables.alerts(workspace))
        ),
        lambda: identity.linked_users(
            tables.get_account_links(workspace),
            profiles.login_profile(tables.logins(workspace)),
        ),
    )
    profile = reports.account_profile(
        accounts, profiles.deposit_summary(tables.deposits(workspace)), users
    )
    id_columns = ["account_id", "canonical_customer_id"]
    return profile.select(*id_columns, *profile.drop(*id_columns, "number").columns)


def creditor_risk_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize alerts and confirmed fraud by creditor."""
    workspace = Workspace(spark, input_dir, output_dir)
    alerts = tables.alerts(workspace).join(
        tables.mandates(workspace).select("tblid", "utilcode"), "tblid"
    )
    return reports.creditor_profile(
        feedback.with_labels(alerts, workspace.raw(DECISIONS))
    )


def split_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = Limits(),
) -> DataFrame:
    """Detect large amounts that evade the high-value rule by being split into several payments within 24 hours."""
    return reports.detect_split_payments(
        tables.get_account_histories(Workspace(spark, input_dir, output_dir)), limits
    )


def review_turnaround(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report review coverage, turnaround time and conflicting decisions by month and risk level."""
    workspace = Workspace(spark, input_dir, output_dir)
    return reports.review_turnaround(tables.alerts(workspace), workspace.raw(DECISIONS))


def rule_combination_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize combinations of triggered rules and their resulting risk levels."""
    return reports.rule_combinations(
        tables.alerts(Workspace(spark, input_dir, output_dir))
    )


def suppressor_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
) -> DataFrame:
    """Measure avoided reviews, avoided blocks and missed fraud per suppressor, in both global and user scope."""
    workspace = Workspace(spark, input_dir, output_dir)

    def build_labelled_alerts() -> DataFrame:
        alerts = alerts_user_scope(spark, input_dir, output_dir, policy=policy)
        return materialize(
            feedback.with_labels(alerts, workspace.raw(DECISIONS)).select(
                "label", *scoring.ASSESSMENT_COLUMNS
            )
        )

    user_alerts, global_scores = run_concurrently(
        spark, build_labelled_alerts, lambda: tables.table_wide_scores(workspace)
    )
    # The scopes differ only in the login-based suppressors, so the account features are computed once.
    global_alerts = scoring.rescore(
        features.with_consistency(user_alerts, global_scores, policy.limits), policy
    )
    global_impact, user_impact = (
        reports.suppressor_impact(alerts, policy).select(lit(scope).alias("scope"), "*")
        for scope, alerts in (("global", global_alerts), ("user", user_alerts))
    )
    return global_impact.union(user_impact)


def daily_analyst_workload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report alert volume, noise and review load per day, for staffing."""
    return reports.daily_workload(
        tables.alerts(Workspace(spark, input_dir, output_dir))
    )


def daily_review_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
    length: int = 10,
) -> DataFrame:
    """Return each day's top-priority accounts for review, each with its highest-risk alert and the reasons for it."""
    return reports.review_queue(
        alerts_user_scope(spark, input_dir, output_dir, policy=policy), length
    )


def rule_precision(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report monthly precision per rule so that noisy rules can be reweighted."""
    workspace = Workspace(spark, input_dir, output_dir)
    return reports.rule_precision(
        feedback.with_labels(tables.alerts(workspace), workspace.raw(DECISIONS))
    )


def approx_feature_percentiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly percentiles of the scoring features, for setting rule thresholds and detecting drift."""
    workspace = Workspace(spark, input_dir, output_dir)
    return reports.feature_percentiles(
        tables.get_feature_table(workspace, only=reports.DRIFT_FEATURES)
    )
