"""Jobs that drop sensitive fields and pseudonymize account numbers so their outputs can be shared more widely.

Rows with malformed amounts are quarantined. With ``strict``, they fail the job before it writes anything.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskweave.config import Policy
from riskweave.operators import features, privacy, quality, scoring
from riskweave.operators.cleaning import TRANSACTION_COLUMNS, sort_table
from riskweave.operators.columns import select_existing
from riskweave.session import run_concurrently
from riskweave.sources.schemas import DEPOSITS, LOGINS, MANDATES
from riskweave.sources.storage import materialize
from riskweave.sources.workspace import Workspace


def privacy_clean_mandates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Clean the mandates, drop sensitive card and identity columns, and hash the account number."""
    workspace = Workspace(spark, input_dir, output_dir)
    result = privacy.pseudonymize_mandates(workspace.delivered(MANDATES))
    sorted_result = result._replace(
        clean=sort_table(result.clean, ["account_hash", "credttm"])
    )
    return _save_screened(workspace, MANDATES.table, sorted_result, strict)


def privacy_clean_logins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the logins, derive their timestamps, and fill missing devices and IP addresses with sentinel values."""
    workspace = Workspace(spark, input_dir, output_dir)
    clean_df = privacy.private_logins(workspace.delivered(LOGINS))
    return workspace.save(
        "private_logins", sort_table(clean_df, ["usr_id", "login_timestamp"])
    )


def privacy_clean_deposits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Clean the deposits and hash the account number, keeping it usable as a join key to the mandates."""
    workspace = Workspace(spark, input_dir, output_dir)
    return _save_screened(
        workspace,
        DEPOSITS.table,
        privacy.pseudonymize_deposits(workspace.delivered(DEPOSITS)),
        strict,
    )


def privacy_validation_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run all three privacy cleaning jobs and report row and column counts, plus null counts for the mandates."""
    workspace = Workspace(spark, input_dir, output_dir)
    if strict:
        privacy.pseudonymize_mandates(workspace.delivered(MANDATES)).require_no_junk(
            MANDATES.table
        )
        privacy.pseudonymize_deposits(workspace.delivered(DEPOSITS)).require_no_junk(
            DEPOSITS.table
        )
    jobs = {
        LOGINS.dataset: privacy_clean_logins,
        MANDATES.dataset: privacy_clean_mandates,
        DEPOSITS.dataset: privacy_clean_deposits,
    }
    clean_dfs = run_concurrently(
        spark,
        *[
            partial(job, spark, input_dir, workspace.output_dir)
            for job in jobs.values()
        ],
    )
    summary = quality.validation_summary(
        dict(zip(jobs, clean_dfs)), count_nulls_of=[MANDATES.dataset]
    )
    return workspace.save("privacy_summary", summary)


def strict_amount_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the raw amount strings that fail strict parsing, with their occurrence counts."""
    workspace = Workspace(spark, input_dir, output_dir)
    return privacy.amount_violations(
        workspace.delivered(MANDATES), workspace.delivered(DEPOSITS)
    )


def alerts_pseudonymized(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
) -> DataFrame:
    """Score the pseudonymized tables so that alerts identify accounts only by hash."""
    workspace = Workspace(spark, input_dir, output_dir)
    result = privacy.pseudonymize_mandates(workspace.delivered(MANDATES))
    mandates = result.clean.withColumnRenamed("account_hash", "account_id")
    transactions, consistency_scores = run_concurrently(
        spark,
        lambda: materialize(
            select_existing(mandates, TRANSACTION_COLUMNS).dropna(subset="account_id")
        ),
        lambda: features.table_wide_scores(
            privacy.private_logins(workspace.delivered(LOGINS))
        ),
    )
    deposit_step = features.make_deposit_features_step(
        privacy.pseudonymize_deposits(workspace.delivered(DEPOSITS)).clean
    )
    features_df = features.rule_features(
        features.AccountHistories(transactions), policy.limits, also=[deposit_step]
    )
    scored_df = scoring.score(
        features.with_consistency(features_df, consistency_scores, policy.limits),
        policy,
    )
    alerts = scoring.select_alert_columns(
        scored_df, "total_fd_amount"
    ).withColumnRenamed("account_id", "account_hash")
    return workspace.save("private_alerts", alerts)


def _save_screened(
    workspace: Workspace, table: str, result: privacy.ValidationResult, strict: bool
) -> DataFrame:
    if strict:
        result.require_no_junk(table)
    clean_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save(f"private_{table}", result.clean),
        lambda: workspace.save(f"private_{table}_quarantine", result.quarantine),
    )
    return clean_df
