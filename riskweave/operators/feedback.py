"""The analyst review ledger: one row per scored transaction, with its review outcome."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from riskweave.functions.clock import run_timestamp
from riskweave.functions.text import serial_id, strip
from riskweave.operators.scoring import trigger_rules
from riskweave.operators.sequences import with_position

# Default review fields for a transaction with no decision yet.
PENDING = {
    "analyst_decision": "PENDING",
    "customer_confirmation": "UNKNOWN",
    "final_label": "unknown_pending",
}
LEDGER_ORDER = ("account_id", "credttm", "tblid")


def create_ledger(alerts: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Number materialized alerts by account and time, list their triggered rules and mark them as pending review.

    If there is no ``transactionid`` column, the row number is used instead.
    """
    numbered = with_position(alerts, LEDGER_ORDER, "_position")
    transaction_id = col(
        "transactionid" if "transactionid" in alerts.columns else "_position"
    ).cast("string")
    return numbered.select(
        serial_id("ALERT", "_position").alias("alert_id"),
        "tblid",
        transaction_id.alias("transactionid"),
        trigger_rules(alerts).alias("trigger_rules"),
        "risk_score",
        run_timestamp(created_at).alias("created_at"),
        *[lit(value).alias(name) for name, value in PENDING.items()],
    )


def decision_record() -> Column:
    """Build a decision struct that sorts by time (nulls first), then by id, so ``max`` selects the latest."""
    label = lower(strip("final_label")).alias("final_label")
    return struct(
        "decided_at", "decision_id", "analyst_decision", "customer_confirmation", label
    )


def review_fields(record: Column) -> dict[str, Column]:
    """Extract the ledger's review fields from a ``decision_record``, filling nulls with the ``PENDING`` defaults."""
    fields = {
        name: coalesce(record[name], lit(value)) for name, value in PENDING.items()
    }
    return {"decided_at": record["decided_at"], **fields}


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return each transaction's distinct decision count and the ``review_fields`` of its latest decision."""
    reviews = (
        decisions.filter(isnotnull("transactionid"))
        .groupBy("transactionid")
        .agg(
            count_distinct("decision_id").alias("decisions"),
            F.max(decision_record()).alias("_latest"),
        )
    )
    return reviews.withColumns(review_fields(col("_latest"))).drop("_latest")


def with_labels(transactions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add ``label`` from the latest decision: 1 for fraud, 0 for genuine, otherwise null.

    Both sides of the join have one row per transaction.
    """
    outcome = col("final_label")
    label = when(outcome == "fraud", 1).when(outcome == "genuine", 0)
    labels = (
        latest_decisions(decisions)
        .select("transactionid", label.alias("label"))
        .dropna()
    )
    return transactions.join(labels, "transactionid", "left")
