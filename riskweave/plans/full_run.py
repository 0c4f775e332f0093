"""The end-to-end pipeline, from raw tables to production alerts, as a single resumable job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskweave.config import ForestSettings, Policy, ThresholdGrid, Thresholds
from riskweave.operators.columns import bind_columns
from riskweave.plans import (
    alerts,
    features,
    identity,
    ingestion,
    models,
    tables,
    tuning,
)
from riskweave.session import run_concurrently
from riskweave.sources.csv_files import write_csv
from riskweave.sources.schemas import ACCOUNT_LINKS, BANK_FEEDS
from riskweave.sources.storage import fingerprint, scratch_scope
from riskweave.sources.workspace import Workspace

log = logging.getLogger(__name__)

INPUTS = (*BANK_FEEDS, ACCOUNT_LINKS)


class Stage(NamedTuple):
    """A pipeline stage: its job, its output table, and the names of the run parameters it accepts."""

    name: str
    job: Callable[..., DataFrame]
    table: str
    parameters: tuple[str, ...] = ()


Chain = Sequence[Stage]

INGESTION = (
    (Stage("ingest_logins", ingestion.ingest_logins, tables.CLEAN_LOGINS),),
    (Stage("ingest_mandates", ingestion.ingest_mandates, tables.CLEAN_MANDATES),),
    (Stage("ingest_deposits", ingestion.ingest_deposits, tables.CLEAN_DEPOSITS),),
)
QUALITY = (
    Stage("data_quality_report", ingestion.data_quality_report, tables.QUALITY_REPORT),
)
IDENTITY = (Stage("identity_map", identity.identity_map, tables.IDENTITY_MAP),)
ALERTING = (
    Stage("base_features", features.base_features, tables.BASE_FEATURES, ("limits",)),
    Stage(
        "history_features",
        features.history_features,
        tables.HISTORY_FEATURES,
        ("limits",),
    ),
    Stage("score_alerts", alerts.score_alerts, tables.ALERTS, ("policy",)),
)
SCORING = (QUALITY, IDENTITY, ALERTING)
EVALUATION = (
    (
        Stage(
            "detect_anomalies", models.detect_anomalies, tables.ANOMALIES, ("settings",)
        ),
    ),
    (Stage("alert_outcomes", alerts.alert_outcomes, tables.OUTCOMES),),
    (
        Stage("shadow_run", tuning.shadow_run, tables.SHADOW_ALERTS, ("trial",)),
        Stage("shadow_summary", tuning.shadow_summary, tables.SHADOW_SUMMARY),
    ),
    (
        Stage("threshold_sweep", tuning.threshold_sweep, tables.SWEEP, ("grid",)),
        Stage("workload_estimate", tuning.workload_estimate, tables.WORKLOAD),
        Stage("tune_thresholds", tuning.best_threshold, tables.THRESHOLDS),
        Stage(
            "production_alerts",
            tuning.production_alerts,
            tables.PRODUCTION_ALERTS,
            ("policy",),
        ),
    ),
)
# Phases run sequentially. Within a phase, chains of stages run concurrently, and each runs to completion even if
# another chain fails.
PHASES = (INGESTION, SCORING, EVALUATION)
STAGES = tuple(stage for phase in PHASES for chain in phase for stage in chain)


def full_analysis_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
    trial: Thresholds = Thresholds(),
    grid: ThresholdGrid = ThresholdGrid(),
    settings: ForestSettings = ForestSettings(),
    export_csv: bool = False,
) -> DataFrame:
    """Run every stage from ingestion to production alerts, and return row and alert counts for each stage.

    Results are written to a subdirectory named by a fingerprint of the input files and parameters. A restart
    therefore skips completed stages, while any change starts a new run and leaves the previous one intact. If
    ``export_csv`` is set, every result is also written as CSV.
    """
    parameters = {"policy": policy, "trial": trial, "grid": grid, "settings": settings}
    workspace = prepare_run_workspace(
        Workspace(spark, input_dir, output_dir), "run", parameters
    )
    run_phases(workspace, PHASES, parameters)
    if export_csv:
        run_concurrently(
            spark, *[partial(_export_stage_csv, workspace, stage) for stage in STAGES]
        )
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *[partial(_compute_stage_metrics, workspace, stage) for stage in STAGES],
        ),
    )


def prepare_run_workspace(
    root: Workspace, prefix: str, parameters: Mapping[str, Any]
) -> Workspace:
    """Validate the input schemas and return a workspace in a subdirectory keyed by the input files and parameters."""
    for feed in INPUTS:
        bind_columns(root.delivered(feed), feed)
    digest = fingerprint(
        root.spark, [root.input_path(feed) for feed in INPUTS], parameters
    )
    return Workspace(root.spark, root.input_dir, root.path(f"{prefix}-{digest}"))


def run_phases(
    workspace: Workspace,
    phases: Sequence[Sequence[Chain]],
    parameters: Mapping[str, Any],
) -> None:
    """Run the phases in order, skipping stages whose output table already exists in the workspace."""
    spark = workspace.spark
    options = {**parameters, "limits": parameters["policy"].limits}

    def run_chain(chain: Chain) -> None:
        for stage in chain:
            if workspace.has(stage.table):
                log.info("%s: already finished in %s", stage.name, workspace.output_dir)
            else:
                log.info("%s: writing to %s", stage.name, workspace.output_dir)
                job_kwargs = {key: options[key] for key in stage.parameters}
                stage.job(
                    spark, workspace.input_dir, workspace.output_dir, **job_kwargs
                )

    for phase in phases:
        with scratch_scope():
            run_concurrently(spark, *[partial(run_chain, chain) for chain in phase])


def _load_stage_output(workspace: Workspace, stage: Stage) -> DataFrame:
    is_json = stage.table == tables.THRESHOLDS
    return (
        workspace.spark.read.json(workspace.path(stage.table))
        if is_json
        else workspace.load(stage.table)
    )


def _export_stage_csv(workspace: Workspace, stage: Stage) -> None:
    if not workspace.has(f"csv/{stage.table}"):
        write_csv(
            _load_stage_output(workspace, stage), workspace.path(f"csv/{stage.table}")
        )
        workspace.stamp(f"csv/{stage.table}")


def _compute_stage_metrics(workspace: Workspace, stage: Stage) -> DataFrame:
    df = _load_stage_output(workspace, stage)
    alert_count_sql = (
        "count_if(risk_level != 'LOW')"
        if "risk_level" in df.columns
        else "bigint(null)"
    )
    return df.selectExpr(
        f"'{stage.name}' as stage",
        "count(*) as row_count",
        f"{alert_count_sql} as alerts",
    )
