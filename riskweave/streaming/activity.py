"""Streaming jobs that track account activity in event time and correct their results when late data arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lit,
    make_dt_interval,
    when,
)

from riskweave.config import Limits
from riskweave.functions.clock import MINUTE, micros, timestamp_ntz_literal
from riskweave.operators import features
from riskweave.operators.sequences import GroupWindows, over_sequences
from riskweave.operators.skew import salted_lookup_join
from riskweave.sources.storage import materialize
from riskweave.sources.versioned import TOMBSTONE_COLUMN, UpsertTable
from riskweave.sources.workspace import Workspace
from riskweave.streaming.memory import TimelineStore
from riskweave.streaming.runner import TriggerConfig, run_on_transactions

_EVENT_COLUMNS = ("tblid", "account_id", "credttm")
_VELOCITY_COLUMNS = """
    txn_count_24h txn_count_7d txn_count_24h_prev txn_count_7d_prev time_diff_minutes rapid_repeat_flag dormant_flag
""".split()


def stream_velocity_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = Limits(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain velocity and time gap features for all transactions, recomputing the rows that follow a late one."""
    workspace = Workspace(spark, input_dir, output_dir)
    table = UpsertTable(
        spark, workspace.path("velocity_features"), ["tblid"], grows=True
    )
    timeline_store = TimelineStore(workspace, "velocity")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        history_df = timeline_store.advance(
            batch_df, version, rows=1, span=max(features.VELOCITY_SPANS.values())
        )
        table.write(compute_velocity_updates(batch_df, history_df, limits), version)

    return run_on_transactions(workspace, table, process_batch, pace)


def stream_rapid_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: Limits = Limits(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each account's rapid repeat transactions into bursts, so that analysts get one case per burst.

    The stored table also retains single-transaction bursts, because a late transaction may still extend them.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    table = UpsertTable(spark, workspace.path("bursts"), ["account_id", "burst_start"])

    def process_batch(batch_df: DataFrame, version: int) -> None:
        table.write(
            compute_burst_updates(batch_df, table.read(before=version), limits), version
        )

    return run_on_transactions(workspace, table, process_batch, pace).filter(
        "txn_count > 1"
    )


def compute_velocity_updates(
    batch_df: DataFrame, history_df: DataFrame | None, limits: Limits = Limits()
) -> DataFrame:
    """Compute features for new transactions and for the existing rows they may affect.

    Rows before an account's ``first_new`` time are unaffected. Later rows look back only as far as the transaction
    just before that time and the week preceding it, so ``history_df`` does not need to include anything older.
    """
    events_df = batch_df.select(*_EVENT_COLUMNS, lit(True).alias("is_open"))
    if history_df is not None:
        prior_df = history_df.select(
            *_EVENT_COLUMNS, (col("credttm") >= col("first_new")).alias("is_open")
        )
        events_df = materialize(events_df.union(prior_df))
    features_df = (
        features.AccountHistories(events_df)
        .run([features.velocity, features.prior_activity], limits)
        .filter("is_open")
    )
    return (
        features_df.withColumns(features.time_gap_features())
        .withColumns(features.gap_flags(limits))
        .select(*_EVENT_COLUMNS, *_VELOCITY_COLUMNS)
    )


def compute_burst_updates(
    batch_df: DataFrame, stored_df: DataFrame | None, limits: Limits = Limits()
) -> DataFrame:
    """Return the bursts that new transactions create, extend or merge, plus tombstones for superseded bursts.

    Stored bursts are merged as intervals, so their transactions are not re-read.
    """
    gap = limits.rapid_repeat_minutes * MINUTE
    start = micros("burst_start")
    end = micros("burst_end")
    by_timestamp = batch_df.groupBy(
        "account_id",
        col("credttm").alias("burst_start"),
        col("credttm").alias("burst_end"),
    )
    intervals_df = by_timestamp.agg(
        count("*").alias("txn_count"), F.sum("colltnamt").alias("total_amount")
    )
    intervals_df = intervals_df.withColumn("is_new", lit(True))
    if stored_df is not None:
        # Filter on a literal timestamp so that predicate pushdown skips the files of old bursts.
        min_event_time = batch_df.agg(F.min("credttm")).first()[0] or datetime.max
        lookback = make_dt_interval(secs=lit(limits.rapid_repeat_minutes * 60))
        stored_df = stored_df.filter(
            col("burst_end") >= timestamp_ntz_literal(min_event_time) - lookback
        )
        event_time = micros("credttm")
        bounds_df = batch_df.groupBy("account_id").agg(
            (F.min(event_time) - gap).alias("after"),
            (F.max(event_time) + gap).alias("until"),
        )
        candidates_df = salted_lookup_join(
            stored_df, bounds_df, ["account_id"], "inner"
        ).filter((end > col("after")) & (start < col("until")))
        intervals_df = intervals_df.unionByName(
            candidates_df.drop("after", "until").withColumn("is_new", lit(False))
        )

    def sessionize(df: DataFrame, windows: GroupWindows) -> DataFrame:
        df = windows.previous(
            windows.running(df, maxima={"reach": end}), {"earlier_reach": col("reach")}
        )
        is_burst_start = isnull("earlier_reach") | (start - col("earlier_reach") >= gap)
        return windows.running(
            df, maxima={"opened": when(is_burst_start, col("burst_start"))}
        )

    sessionized_df = over_sequences(
        materialize(intervals_df), ["account_id"], ["burst_start", "is_new"], sessionize
    )
    if stored_df is not None:
        sessionized_df = materialize(sessionized_df)
    bursts_df = sessionized_df.groupBy(
        "account_id", col("opened").alias("burst_start")
    ).agg(
        F.max("burst_end").alias("burst_end"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
        bool_or("is_new").alias("is_new"),
    )
    upserts_df = (
        bursts_df.filter("is_new")
        .drop("is_new")
        .withColumn(TOMBSTONE_COLUMN, lit(False))
    )
    if stored_df is None:
        return upserts_df
    superseded_df = sessionized_df.filter(
        "not is_new and burst_start != opened"
    ).select("account_id", "burst_start")
    return upserts_df.unionByName(
        superseded_df.withColumn(TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )
