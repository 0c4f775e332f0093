"""Incremental jobs that merge a delivery into a stored table instead of rebuilding it.

A delivery consists of the mandates received at or after ``since``, plus any undated ones. Earlier mandates initialize
the table if it doesn't exist in the output directory. Each merge is idempotent and commits one atomic table version.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from riskweave.config import Policy
from riskweave.operators import features, feedback, identity, merging, scoring
from riskweave.operators.cleaning import TRANSACTION_COLUMNS, clean_mandates
from riskweave.plans import tables
from riskweave.session import run_concurrently
from riskweave.sources.schemas import DECISIONS, MANDATES
from riskweave.sources.storage import materialize, scratch_scope
from riskweave.sources.versioned import AppendTable, UpsertTable
from riskweave.sources.workspace import Workspace

DELIVERY_START = datetime(2025, 12, 1)
_ALERT_COLUMNS = ("alert_id", "tblid", "transactionid", "trigger_rules", "risk_score")
_LEDGER_COLUMNS = (*_ALERT_COLUMNS, "decisions", "decided_at", *feedback.PENDING)


def upsert_mandate_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Upsert delivered mandates into the stored clean table without duplicating resent transactions.

    Returns the stored transactions, each marked INSERTED, REPLACED or KEPT.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    history, delivery = merging.split_by_received_time(workspace.raw(MANDATES), since)
    table = UpsertTable(spark, workspace.path("mandate_store"), ["transactionid"])
    existing = table.read_or_start(lambda: clean_mandates(history))
    upserts = materialize(
        merging.mandates_to_upsert(existing, clean_mandates(delivery))
    )
    merged = table.merge(upserts.select(*existing.columns)).select(*TRANSACTION_COLUMNS)
    return merged.join(upserts.select("tblid", "change"), "tblid", "left").fillna(
        "KEPT", "change"
    )


def refresh_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = DELIVERY_START,
    policy: Policy = Policy(),
) -> DataFrame:
    """Incrementally refresh the stored alerts, rescoring only accounts whose history the delivery changes.

    Returns the stored alerts with their previous scores, each marked NEW, RESCORED or UNCHANGED.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    history, delivery = merging.split_by_received_time(workspace.raw(MANDATES), since)
    score_mandates = _build_scorer(workspace, policy)
    table = UpsertTable(spark, workspace.path("alert_store"), ["transactionid"])
    existing = table.read_or_start(lambda: score_mandates(clean_mandates(history)))
    merged = table.merge(
        materialize(
            score_mandates(
                merging.changed_histories(existing, clean_mandates(delivery))
            )
        )
    )

    previous = existing.selectExpr(
        "tblid",
        "risk_score as previous_risk_score",
        "risk_level as previous_risk_level",
    )
    score = col("risk_score")
    previous_score = col("previous_risk_score")
    change_type = (
        when(previous_score.isNull(), "NEW")
        .when(score != previous_score, "RESCORED")
        .otherwise("UNCHANGED")
    )
    return (
        merged.select(*TRANSACTION_COLUMNS, *scoring.DECISION_COLUMNS)
        .join(previous, "tblid", "left")
        .withColumn("change", change_type)
    )


def upsert_identity_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = DELIVERY_START,
) -> DataFrame:
    """Append new accounts to the stored customer dimension, preserving all previously assigned ids."""
    workspace = Workspace(spark, input_dir, output_dir)
    raw_mandates = workspace.raw(MANDATES)
    history, _ = merging.split_by_received_time(raw_mandates, since)
    table = AppendTable(spark, workspace.path("customer_store"))
    existing = table.read_or_start(
        lambda: identity.with_customer_id(
            identity.account_sizes(clean_mandates(history))
        ).drop("txn_count")
    )
    next_number = existing.agg(coalesce(F.max("number") + 1, lit(0))).first()[0]
    merged = table.merge(
        merging.new_customers(existing, clean_mandates(raw_mandates), next_number)
    )
    return merged.select(
        "account_id",
        "canonical_customer_id",
        (col("number") >= next_number).alias("is_new"),
    )


def merge_analyst_decisions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the current alerts and the latest analyst decisions into the stored ledger.

    Unmatched decisions are saved separately and applied once their alert arrives.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    with scratch_scope():
        alerts, decisions = run_concurrently(
            spark,
            partial(tables.saved_alerts, workspace),
            partial(_log_decisions, workspace),
        )
        return update_ledger(workspace, alerts, decisions).select(*_LEDGER_COLUMNS)


def refresh_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = DELIVERY_START,
    policy: Policy = Policy(),
) -> DataFrame:
    """Merge a delivery's alerts into the ledger, preserving earlier reviews and applying previously unmatched decisions.

    Returns the ledger with each row's previous alert id and score, marked NEW, RESCORED or UNCHANGED.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    raw_mandates = workspace.raw(MANDATES)
    score_mandates = _build_scorer(workspace, policy)
    with scratch_scope():
        decisions, existing = _log_decisions(workspace), _ledger_table(workspace).read()
        if existing is None:
            history, _ = merging.split_by_received_time(raw_mandates, since)
            existing = update_ledger(
                workspace,
                materialize(score_mandates(clean_mandates(history))),
                decisions,
            )
        merged = update_ledger(
            workspace,
            materialize(score_mandates(clean_mandates(raw_mandates))),
            decisions,
        )

    tracked_columns = ("alert_id", "risk_score", "trigger_rules")
    previous = existing.select(
        "tblid", *[col(name).alias(f"previous_{name}") for name in tracked_columns]
    )
    has_changed = expr(
        "risk_score != previous_risk_score or trigger_rules != previous_trigger_rules"
    )
    change_type = (
        when(isnull("previous_alert_id"), "NEW")
        .when(has_changed, "RESCORED")
        .otherwise("UNCHANGED")
    )
    joined = merged.join(previous, "tblid", "left")
    return joined.select(
        *_LEDGER_COLUMNS,
        "previous_alert_id",
        "previous_risk_score",
        change_type.alias("change"),
    )


def update_ledger(
    workspace: Workspace, alerts: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Sync the ledger to contain exactly the materialized ``alerts``, in one atomic commit, and return it."""
    table = _ledger_table(workspace)
    outcomes = feedback.create_ledger(alerts)
    ledger, _ = run_concurrently(
        workspace.spark,
        lambda: table.merge(
            materialize(merging.ledger_changes(table.read(), outcomes, decisions))
        ),
        lambda: workspace.save(
            "unmatched_decisions", merging.unmatched_decisions(outcomes, decisions)
        ),
    )
    return ledger


def _ledger_table(workspace: Workspace) -> UpsertTable:
    # Alert ids are positional and shift when rows are added, so they can't be used as the merge key.
    return UpsertTable(workspace.spark, workspace.path("ledger"), ["tblid"])


def _log_decisions(workspace: Workspace) -> DataFrame:
    """Append new decisions to the decision log and return the full log.

    Decisions are logged before the ledger is updated, so none are lost if the job fails between the two writes.
    """
    decision_log = AppendTable(workspace.spark, workspace.path("decision_log"))
    return decision_log.merge(
        materialize(
            merging.new_decisions(decision_log.read(), workspace.raw(DECISIONS))
        )
    )


def _build_scorer(
    workspace: Workspace, policy: Policy
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that scores clean mandates into alerts, using consistency scores from all logins."""
    consistency_scores = tables.table_wide_scores(workspace)

    def score_mandates(mandates: DataFrame) -> DataFrame:
        features_df = features.rule_features(
            features.AccountHistories(
                materialize(mandates.select(*TRANSACTION_COLUMNS))
            ),
            policy.limits,
        )
        return scoring.select_alert_columns(
            scoring.score(
                features.with_consistency(
                    features_df, consistency_scores, policy.limits
                ),
                policy,
            )
        )

    return score_mandates
