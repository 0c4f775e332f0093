"""Jobs that evaluate trial thresholds without affecting customers, select the best, and promote them to production."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskweave.config import Policy, ThresholdGrid, Thresholds
from riskweave.operators import features, feedback, scoring, tuning
from riskweave.operators.cleaning import TRANSACTION_COLUMNS
from riskweave.operators.columns import select_existing
from riskweave.plans import tables
from riskweave.plans.alerts import alerts_point_in_time, score_alerts
from riskweave.sources import threshold_files
from riskweave.sources.schemas import DECISIONS, THRESHOLD_CONFIGS
from riskweave.sources.workspace import Workspace


def shadow_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trial: Thresholds = Thresholds(),
) -> DataFrame:
    """Reclassify saved alerts under trial thresholds alongside the live decisions, logging instead of blocking."""
    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.save(
        tables.SHADOW_ALERTS,
        tuning.apply_shadow_thresholds(tables.saved_alerts(workspace), trial),
    )


def shadow_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the saved shadow run with transaction counts per risk level and the alert rate."""
    workspace = Workspace(spark, input_dir, output_dir)
    shadow_df = workspace.saved(
        tables.SHADOW_ALERTS,
        lambda: tuning.apply_shadow_thresholds(tables.alerts(workspace)),
    )
    return workspace.save(tables.SHADOW_SUMMARY, tuning.shadow_summary(shadow_df))


def threshold_sweep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Count the saved alerts at each level under every pair of trial thresholds."""
    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.save(
        tables.SWEEP, tuning.threshold_sweep(tables.saved_alerts(workspace), grid.pairs)
    )


def workload_estimate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate analyst workload and alert noise for each threshold pair in the saved sweep, without using labels."""
    workspace = Workspace(spark, input_dir, output_dir)
    if workspace.has(tables.SWEEP):
        # The alerts may be newer than the sweep, so reuse only its threshold pairs and recompute the counts.
        pairs = [
            Thresholds(*pair)
            for pair in workspace.load(tables.SWEEP)
            .select(*tuning.THRESHOLD_COLUMNS)
            .collect()
        ]
        sweep_df = tuning.threshold_sweep(tables.saved_alerts(workspace), pairs)
    else:
        sweep_df = threshold_sweep(spark, input_dir, workspace.output_dir)
    return workspace.save(tables.WORKLOAD, tuning.workload_estimate(sweep_df))


def tune_thresholds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Run the sweep, estimate the workload, and save the least noisy threshold pair as the production configuration."""
    workspace = Workspace(spark, input_dir, output_dir)
    sweep_df = threshold_sweep(spark, input_dir, workspace.output_dir, grid=grid)
    workspace.save(tables.WORKLOAD, tuning.workload_estimate(sweep_df))
    return best_threshold(spark, input_dir, workspace.output_dir)


def best_threshold(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the least noisy pair from the saved workload estimate and save it as JSON, if any pair raises an alert."""
    workspace = Workspace(spark, input_dir, output_dir)
    if not workspace.has(tables.WORKLOAD):
        workload_estimate(spark, input_dir, workspace.output_dir)
    best_df = tuning.select_best_thresholds(workspace.load(tables.WORKLOAD))
    if not best_df.isEmpty():
        threshold_files.write_thresholds(best_df, workspace.path(tables.THRESHOLDS))
        workspace.stamp(tables.THRESHOLDS)
    return best_df


def production_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    config_path: str | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Generate the final alerts at the configured thresholds and save them with every mandate column and feature.

    Thresholds are read from the JSON at ``config_path``, which defaults to the output folder's tuned thresholds. Those
    are tuned first if needed for this input. If either threshold is missing, the job fails without saving alerts.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    if config_path is None:
        config_path = _ensure_tuned_config(workspace, policy)
    thresholds = threshold_files.read_thresholds(spark, config_path)
    threshold_columns = {
        "high_threshold": lit(thresholds.high),
        "medium_threshold": lit(thresholds.medium),
    }

    def score_transactions() -> DataFrame:
        features_df = tables.whole_feature_table(workspace, policy.limits)
        return scoring.score(
            features_df, replace(policy, thresholds=thresholds)
        ).withColumns(threshold_columns)

    alerts_df = workspace.build(tables.PRODUCTION_ALERTS, score_transactions)
    evidence_columns = [
        *features.BASE_FEATURES,
        *features.HISTORY_FEATURES,
        *scoring.RULES,
        *scoring.SUPPRESSORS,
    ]
    return select_existing(
        alerts_df,
        [
            *TRANSACTION_COLUMNS,
            *evidence_columns,
            *scoring.DECISION_COLUMNS,
            *threshold_columns,
        ],
    )


def read_threshold_configs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the hand-written trial configurations and report the validation status of each."""
    configs_df = Workspace(spark, input_dir, output_dir).raw(THRESHOLD_CONFIGS)
    return threshold_files.parse_configs(configs_df).select(
        "config_id", *tuning.THRESHOLD_COLUMNS, "status"
    )


def shadow_config_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shadow-run all valid trial configurations at once and report the risk level changes each would cause."""
    workspace = Workspace(spark, input_dir, output_dir)
    configs_df = threshold_files.usable_configs(workspace.raw(THRESHOLD_CONFIGS))
    return tuning.compare_configs(tables.alerts(workspace), configs_df)


def threshold_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Run a walk-forward backtest, evaluating each month with thresholds tuned on the preceding months."""
    return tuning.backtest_thresholds(
        alerts_point_in_time(spark, input_dir, output_dir, policy=policy), grid
    )


def rule_limit_sweep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
) -> DataFrame:
    """Measure how alert volume changes when a single rule's limit is loosened or tightened."""
    required_features = [
        *scoring.SIGNAL_FEATURES,
        "prev_txn_time",
        *features.time_gap_features(),
    ]
    features_df = tables.get_feature_table(
        Workspace(spark, input_dir, output_dir), policy.limits, required_features
    )
    return tuning.rule_limit_sweep(scoring.score(features_df, policy), policy)


def labelled_threshold_precision(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Measure the precision and recall of every threshold pair against analyst labels."""
    workspace = Workspace(spark, input_dir, output_dir)
    return tuning.compute_precision_recall(
        feedback.with_labels(tables.alerts(workspace), workspace.raw(DECISIONS)), grid
    )


def _ensure_tuned_config(workspace: Workspace, policy: Policy) -> str:
    """Return the path of the tuned thresholds in the output folder, tuning first if that has not been attempted."""
    job_args = workspace.spark, workspace.input_dir, workspace.output_dir
    has_config = workspace.has(tables.THRESHOLDS)
    has_estimate = workspace.has(tables.WORKLOAD)
    if has_config:
        # A later tuning run that finds no eligible pair leaves a stale configuration in place.
        no_eligible_pair = (
            has_estimate
            and tuning.select_best_thresholds(workspace.load(tables.WORKLOAD)).isEmpty()
        )
    else:
        if not has_estimate:
            tables.get_or_create_features(workspace, policy.limits)
            score_alerts(*job_args, policy=policy)
        no_eligible_pair = best_threshold(*job_args).isEmpty()
    if no_eligible_pair:
        raise ValueError(
            "No pair of trial thresholds raises an alert, so there are no production thresholds"
        )
    return workspace.path(tables.THRESHOLDS)
