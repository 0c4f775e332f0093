"""Streaming jobs that score mandates as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from riskweave.config import Policy
from riskweave.functions.clock import hour_of
from riskweave.operators import features, on_arrival, scoring, tuning
from riskweave.operators.skew import find_skewed_keys, salted_lookup_join
from riskweave.plans import tables
from riskweave.session import run_concurrently
from riskweave.sources.schemas import THRESHOLD_CONFIGS
from riskweave.sources.threshold_files import usable_configs
from riskweave.sources.versioned import AppendTable, UpsertTable
from riskweave.sources.workspace import Workspace
from riskweave.streaming.memory import CountStore, MomentStore, TimelineStore
from riskweave.streaming.runner import TriggerConfig, run_on_transactions


def stream_alerts_on_arrival(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each mandate on arrival using the data received so far. Results are never revised."""
    workspace = Workspace(spark, input_dir, output_dir)
    alerts_table = AppendTable(spark, workspace.path("arrival_alerts"))
    return run_on_transactions(
        workspace,
        alerts_table,
        _build_scoring_handler(workspace, "arrival_alerts", policy),
        pace,
    )


def stream_shadow_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain counts, per event-time hour, of the alerts that each shadow configuration would raise on arrival."""
    workspace = Workspace(spark, input_dir, output_dir)
    score_batch = _build_scoring_handler(workspace, "monitored_alerts", policy)
    count_store = CountStore(
        workspace, "monitored_score_counts", ["hour_start", "risk_score"]
    )
    summary_table = UpsertTable(
        spark, workspace.path("shadow_monitor"), ["config_id", "hour_start"]
    )
    risk_levels_df = tuning.build_risk_level_lookup(
        usable_configs(workspace.raw(THRESHOLD_CONFIGS)), policy.weights.top_score
    )

    def count_alerts(level: str) -> Column:
        return F.sum(when(col("shadow_risk_level") == level, col("count")).otherwise(0))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_counts_df = count_store.advance(
            score_batch(batch_df, version).withColumn("hour_start", hour_of("credttm")),
            version,
        )
        changed_hours_df = batch_counts_df.select("hour_start").distinct()
        counts_df = count_store.table.read(before=version + 1).join(
            changed_hours_df, "hour_start", "left_semi"
        )
        classified_df = salted_lookup_join(
            counts_df,
            risk_levels_df,
            ["risk_score"],
            "inner",
            find_skewed_keys(batch_counts_df, ["risk_score"]),
        )
        hourly_df = classified_df.groupBy("config_id", "hour_start").agg(
            F.sum("count").alias("total_txn"),
            count_alerts("HIGH").alias("high_alerts"),
            count_alerts("MEDIUM").alias("medium_alerts"),
        )
        summary_table.write(
            hourly_df.withColumn("alert_rate", tuning.alert_rate()), version
        )

    return run_on_transactions(workspace, summary_table, process_batch, pace)


def _build_scoring_handler(
    workspace: Workspace, table_name: str, policy: Policy
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a handler that scores a micro-batch, appends its alerts to the named table and returns them."""
    alerts_table = AppendTable(workspace.spark, workspace.path(table_name))
    global_scores = tables.table_wide_scores(workspace)
    state_updaters = (
        MomentStore(workspace, f"{table_name}_moments").advance,
        CountStore(
            workspace, f"{table_name}_amounts", ["account_id", "colltnamt"]
        ).advance,
        partial(
            TimelineStore(workspace, table_name).advance,
            rows=policy.limits.velocity_count + 1,
        ),
    )

    def score_batch(batch_df: DataFrame, version: int) -> DataFrame:
        prior_state = run_concurrently(
            workspace.spark,
            *[partial(updater, batch_df, version) for updater in state_updaters],
        )
        features_df = on_arrival.rule_features(
            batch_df, on_arrival.PriorState(*prior_state), policy.limits
        )
        scored_df = scoring.score(
            features.with_consistency(features_df, global_scores, policy.limits), policy
        )
        return alerts_table.write(scoring.select_alert_columns(scored_df), version)

    return score_batch
