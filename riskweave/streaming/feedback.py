"""Streaming job that joins analyst decisions to their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, pmod, struct, xxhash64

from riskweave.functions.clock import HOUR, micros
from riskweave.operators.cleaning import TRANSACTION_COLUMNS
from riskweave.operators.feedback import decision_record, review_fields
from riskweave.sources.schemas import DECISIONS
from riskweave.sources.versioned import UpsertTable
from riskweave.sources.workspace import Workspace
from riskweave.streaming.runner import (
    TriggerConfig,
    read_stream,
    run_stream,
    read_valid_mandate_stream,
)

NUM_SALT_BUCKETS = 1_024


def stream_feedback_join(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table of reviewed transactions, with the current label and the hours to first decision."""
    workspace = Workspace(spark, input_dir, output_dir)
    table = UpsertTable(
        spark, workspace.path("reviewed_transactions"), ["transactionid"], grows=True
    )
    reviews_df = reviewed_transactions(
        read_valid_mandate_stream(workspace, pace),
        read_stream(workspace, DECISIONS, pace),
    )
    return run_stream(reviews_df, table, table.write, pace)


def reviewed_transactions(mandates_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Emit the current row for each transaction that has a decision, whenever either stream updates it.

    A stream-stream join would retain every row from both sides in state indefinitely. Instead, the streams are
    aggregated into one small state entry per transaction ID, so either side can arrive first.
    """
    # Deduplicate within salt buckets first, so that duplicates of one decision don't all go to a single task.
    decisions_df = decisions_df.select(
        "transactionid",
        "decision_id",
        decision_record().alias("decision"),
        pmod(
            xxhash64("_metadata.file_path", "_metadata.row_index"), NUM_SALT_BUCKETS
        ).alias("salt"),
    )
    decisions_df = decisions_df.dropDuplicates(["decision_id", "salt"]).dropDuplicates(
        ["decision_id"]
    )
    transactions_df = mandates_df.select(
        "transactionid", struct(*TRANSACTION_COLUMNS).alias("transaction")
    )
    combined_df = transactions_df.unionByName(
        decisions_df, allowMissingColumns=True
    ).filter(isnotnull("transactionid"))
    state_df = combined_df.groupBy("transactionid").agg(
        F.min("transaction").alias("transaction"),
        count("decision").alias("decisions"),
        F.max("decision").alias("latest"),
        F.min("decision.decided_at").alias("first_decided_at"),
    )
    review_columns = review_fields(col("latest"))
    hours_to_first_decision = (
        micros("first_decided_at") - micros("transaction.credttm")
    ) / HOUR
    return state_df.filter("transaction is not null and decisions > 0").select(
        "transaction.*",
        "decisions",
        *[
            review_columns[name].alias(name)
            for name in ("decided_at", "analyst_decision", "final_label")
        ],
        hours_to_first_decision.alias("hours_to_first_decision"),
    )
