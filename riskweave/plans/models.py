"""Machine learning jobs: an unsupervised isolation forest and two supervised regression models.

Models never change a risk score or an action. Their output is reported alongside the rule-based results.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from riskweave.config import ForestSettings, Policy
from riskweave.functions.clock import timestamp_ntz_literal
from riskweave.operators import feedback, forest, learning, scoring
from riskweave.operators.cleaning import TRANSACTION_COLUMNS
from riskweave.operators.columns import existing_columns, select_existing
from riskweave.operators.features import BASE_FEATURES, HISTORY_FEATURES
from riskweave.plans import tables
from riskweave.plans.alerts import alerts_user_scope
from riskweave.session import run_concurrently
from riskweave.sources.forest_files import load_forest, save_forest
from riskweave.sources.schemas import DECISIONS
from riskweave.sources.storage import materialize
from riskweave.sources.workspace import Workspace

# Training cutoff: models are trained on transactions before this time, and also score later ones.
TRAINING_END = datetime(2025, 7, 1)
_ANOMALY_COLUMNS = ("anomaly_score", "anomaly_flag")
_PROBABILITIES_TABLE = "fraud_probabilities"


def isolation_forest_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the isolation forest on the feature table, save it, and return its nodes."""
    workspace = Workspace(spark, input_dir, output_dir)
    model_dir = workspace.path("isolation_forest")
    save_forest(forest.fit(_load_anomaly_features(workspace), settings), model_dir)
    return load_forest(spark, model_dir).nodes


def detect_anomalies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score every transaction with an isolation forest, flag outliers, and save scores and flags with the features."""
    workspace = Workspace(spark, input_dir, output_dir)
    scored = workspace.build(
        tables.ANOMALIES,
        lambda: _fit_and_flag_anomalies(
            tables.get_or_create_features(workspace), settings
        ),
    )
    return select_existing(scored, [*TRANSACTION_COLUMNS, *_ANOMALY_COLUMNS])


def score_with_saved_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score all transactions with a saved isolation forest and its cutoff, without refitting.

    If ``model_dir`` is not set, a forest is first fitted on the transactions before ``training_end`` and saved.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    period = when(
        col("credttm") < timestamp_ntz_literal(training_end), "fit"
    ).otherwise("new")
    features_df = _load_anomaly_features(workspace).withColumn("period", period)
    if model_dir is None:
        model_dir = workspace.path("calibrated_forest")
        train_df = features_df.filter("period = 'fit'")
        save_forest(
            forest.calibrate(
                forest.fit(train_df, settings), train_df, settings.contamination
            ),
            model_dir,
        )
    model = load_forest(spark, model_dir)
    scored = forest.with_anomaly_flag(
        forest.with_raw_score(features_df, model), model.cutoff
    )
    cutoff = lit(model.cutoff).cast("double").alias("cutoff")
    return scored.select(
        "tblid", "credttm", "period", "raw_score", cutoff, *_ANOMALY_COLUMNS
    )


def hybrid_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Combine rule-based alerts with model anomaly flags to find anomalous transactions that the rules miss."""
    required_features = [*forest.ANOMALY_FEATURES, *scoring.SIGNAL_FEATURES]
    scored = scoring.score(
        tables.get_feature_table(
            Workspace(spark, input_dir, output_dir), policy.limits, required_features
        ),
        policy,
    )
    model_input = select_existing(
        scored,
        [*TRANSACTION_COLUMNS, *forest.ANOMALY_FEATURES, *scoring.DECISION_COLUMNS],
    )
    flagged = _fit_and_flag_anomalies(materialize(model_input), settings)
    is_rule_alert = col("risk_level") != "LOW"
    is_anomaly = col("anomaly_flag") == 1
    raised_by = (
        when(is_rule_alert & is_anomaly, "BOTH")
        .when(is_rule_alert, "RULES")
        .when(is_anomaly, "MODEL")
        .otherwise("NONE")
    )
    return select_existing(
        flagged, [*TRANSACTION_COLUMNS, *scoring.DECISION_COLUMNS, *_ANOMALY_COLUMNS]
    ).withColumn("raised_by", raised_by)


def explain_anomalies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """List the features behind each flagged transaction for analysts, in descending order of contribution."""
    features_df = _load_anomaly_features(Workspace(spark, input_dir, output_dir))
    model = forest.fit(features_df, settings)
    anomalies = forest.flag_oddest(features_df, model, settings.contamination).filter(
        "anomaly_flag = 1"
    )
    return forest.explain(
        anomalies,
        model,
        keep=existing_columns(anomalies, [*TRANSACTION_COLUMNS, "anomaly_score"]),
    )


def fraud_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a classifier on analyst labels, and predict a fraud probability for every transaction.

    Labelled transactions are split into train and test sets at ``training_end``. Saves the model, along with the
    test-set ROC AUC of both the model and the rule score.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    is_training_period = col("credttm") < timestamp_ntz_literal(training_end)
    split = (
        when(isnull("label"), "unlabelled")
        .when(is_training_period, "train")
        .otherwise("test")
    )
    features_df = tables.get_feature_table(
        workspace, only=[*BASE_FEATURES, *HISTORY_FEATURES]
    )
    labelled = feedback.with_labels(
        scoring.score(features_df), workspace.raw(DECISIONS)
    )
    metadata_columns = ["tblid", "transactionid", "split", "label"]
    model_input = materialize(
        labelled.withColumn("split", split).select(
            *metadata_columns, "risk_score", learning.model_inputs()
        )
    )

    model = learning.train_classifier(model_input.filter("split = 'train'"))
    if model is not None:
        model.write().overwrite().save(workspace.path("fraud_classifier"))
        model = LogisticRegressionModel.load(workspace.path("fraud_classifier"))
    scored = workspace.save(
        _PROBABILITIES_TABLE, learning.with_fraud_probability(model_input, model)
    )

    compute_auc = partial(learning.area_under_roc, scored.filter("split = 'test'"))
    model_auc, rules_auc = run_concurrently(
        spark,
        partial(compute_auc, "fraud_probability"),
        partial(compute_auc, "risk_score"),
    )
    workspace.save("fraud_classifier_quality", model_auc.union(rules_auc))
    return scored.select(*metadata_columns, "fraud_probability")


def compare_detectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Compare the false positives of the rules, the isolation forest and the classifier at equal recall.

    All three are evaluated on labelled transactions at or after ``training_end``, held out from both models.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tables.get_or_create_features(workspace)
    jobs = (fraud_classifier, score_with_saved_forest)
    tasks = [
        partial(job, spark, input_dir, workspace.output_dir, training_end=training_end)
        for job in jobs
    ]
    _, anomalies = run_concurrently(spark, *tasks)
    test_df = workspace.load(_PROBABILITIES_TABLE).filter(
        "split = 'test' and fraud_probability is not null"
    )
    scores = test_df.join(anomalies.filter("period = 'new'"), "tblid").selectExpr(
        "label",
        "risk_score as rules",
        "-raw_score as forest",
        "fraud_probability as classifier",
    )
    return learning.alerts_at_recall(scores, scores.columns[1:])


def learn_rule_weights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = Policy(),
) -> DataFrame:
    """Fit rule and suppressor weights to the analyst labels, and return them alongside the current weights."""
    decisions = Workspace(spark, input_dir, output_dir).raw(DECISIONS)
    alerts = alerts_user_scope(spark, input_dir, output_dir, policy=policy)
    return learning.fit_rule_weights(
        feedback.with_labels(alerts, decisions), policy.weights
    )


def _load_anomaly_features(workspace: Workspace) -> DataFrame:
    return materialize(
        tables.get_feature_table(workspace, only=forest.ANOMALY_FEATURES)
    )


def _fit_and_flag_anomalies(rows: DataFrame, settings: ForestSettings) -> DataFrame:
    return forest.flag_oddest(rows, forest.fit(rows, settings), settings.contamination)
