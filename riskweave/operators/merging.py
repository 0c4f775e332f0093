"""Compute the changes needed to merge an incoming batch into an existing table.

The merge functions return only the rows to upsert, so they are idempotent: reapplying a batch yields no changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from riskweave.functions.clock import timestamp_ntz_literal
from riskweave.functions.parsing import parse_time
from riskweave.functions.text import serial_id
from riskweave.operators import feedback
from riskweave.operators.cleaning import TRANSACTION_COLUMNS
from riskweave.operators.columns import normalize_columns
from riskweave.operators.identity import CUSTOMER_PREFIX
from riskweave.operators.sequences import with_position
from riskweave.operators.skew import salted_lookup_join
from riskweave.sources.storage import materialize
from riskweave.sources.versioned import TOMBSTONE_COLUMN


def split_by_received_time(
    raw_mandates: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split mandates into those received before ``cutoff`` and the rest, including those with no timestamp."""
    rows = normalize_columns(raw_mandates)
    is_before_cutoff = coalesce(
        parse_time("requestreceivedtime") < timestamp_ntz_literal(cutoff), lit(False)
    )
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def mandates_to_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the clean incoming rows that are new or have a lower ``tblid`` than their transaction's existing row.

    ``change`` is INSERTED or REPLACED, and ``replaced_account`` is the account of the replaced row. Both inputs must
    have one row per transaction.
    """
    existing_keys = existing.selectExpr(
        "transactionid as _held_id",
        "tblid as _held_tblid",
        "account_id as replaced_account",
    )
    joined = incoming.join(
        existing_keys, col("transactionid").eqNullSafe(col("_held_id")), "left"
    )
    change_type = when(isnull("_held_tblid"), "INSERTED").when(
        col("tblid") < col("_held_tblid"), "REPLACED"
    )
    return (
        joined.withColumn("change", change_type)
        .filter(isnotnull("change"))
        .drop("_held_id", "_held_tblid")
    )


def changed_histories(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the full post-merge history of each account that gains or loses a transaction through a clean batch."""
    upserts = materialize(
        mandates_to_upsert(existing, incoming.select(*TRANSACTION_COLUMNS))
    )
    affected_accounts = upserts.select(
        explode(array("account_id", "replaced_account")).alias("account_id")
    ).distinct()
    replaced_ids = upserts.filter("change = 'REPLACED'").selectExpr(
        "transactionid as _replaced_id"
    )
    history = salted_lookup_join(
        existing.select(*TRANSACTION_COLUMNS),
        affected_accounts,
        ["account_id"],
        "left_semi",
    )
    history = history.join(
        replaced_ids, col("transactionid").eqNullSafe(col("_replaced_id")), "left_anti"
    )
    return history.unionByName(upserts.select(*TRANSACTION_COLUMNS))


def new_customers(
    customer_map: DataFrame, mandates: DataFrame, next_number: int
) -> DataFrame:
    """Assign sequential customer ids to unmapped accounts in sorted order, starting at ``next_number``."""
    new_accounts = (
        mandates.select("account_id")
        .distinct()
        .join(customer_map, "account_id", "left_anti")
    )
    number = col("place") + next_number
    return with_position(materialize(new_accounts), ["account_id"], "place").select(
        "account_id",
        number.alias("number"),
        serial_id(CUSTOMER_PREFIX, number).alias("canonical_customer_id"),
    )


def new_decisions(decision_log: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming decisions and drop those already in the log."""
    decisions = incoming.distinct()
    return (
        decisions
        if decision_log is None
        else decisions.join(decision_log, "decision_id", "left_anti")
    )


def unmatched_decisions(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the stored decisions that have no matching transaction in the ledger."""
    return salted_lookup_join(
        decisions, ledger.select("transactionid"), ["transactionid"], "left_anti"
    )


def ledger_changes(
    existing: DataFrame | None, outcomes: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the upserts and deletes, keyed by ``tblid``, that sync the ledger with the current outcomes and reviews.

    Each review is derived from the transaction's full history of ``decisions``, so batch order and duplicates do not
    matter, and a decision received before its alert applies as soon as the alert arrives. Existing rows keep their
    original ``created_at``.
    """
    reviews = feedback.latest_decisions(decisions)
    reviewed = outcomes.drop(*feedback.PENDING).join(reviews, "transactionid", "left")
    current = reviewed.fillna({"decisions": 0, **feedback.PENDING}).select(
        *outcomes.columns, "decisions", "decided_at"
    )
    if existing is None:
        return current
    compared_columns = current.drop("created_at").columns
    previous = existing.select(
        "tblid",
        struct(*compared_columns).alias("_held"),
        col("created_at").alias("_first_stored"),
    )
    changes = (
        current.withColumn("_now", struct(*compared_columns))
        .join(previous, "tblid", "full")
        .filter("not _now <=> _held")
    )
    changes = changes.withColumn("created_at", coalesce("_first_stored", "created_at"))
    return changes.select(*current.columns, isnull("_now").alias(TOMBSTONE_COLUMN))
