"""Train and evaluate a fraud classifier, and fit rule weights, using analyst labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from riskweave.config import Limits, Weights
from riskweave.operators.scoring import RULES, SUPPRESSORS, signal_thresholds
from riskweave.operators.sequences import GroupWindows, over_sequences, with_position
from riskweave.sources.storage import materialize

# Features that span orders of magnitude and are log-scaled for the classifier.
MAGNITUDE_FEATURES = """
    colltnamt amount_zscore amount_ratio user_mean_amt user_std_amt total_fd_amount
    txn_count_24h txn_count_7d txn_count_24h_prev txn_count_7d_prev
    time_diff_minutes days_since_last_txn device_count total_logins
""".split()
FLAG_FEATURES = ("is_weekend", "cold_start_user", "recurring_amount_flag")


def model_inputs() -> Column:
    """Build the ``inputs`` feature array. It includes the rule conditions so the model can mimic the rule score."""
    terms = [f"signum({name}) * log1p(abs({name}))" for name in MAGNITUDE_FEATURES]
    terms += [
        f"{trig_func}(transaction_hour * pi() / 12)" for trig_func in ("sin", "cos")
    ]
    terms += [
        f"{feature} > {threshold}"
        for name, (feature, threshold) in signal_thresholds(Limits()).items()
        if name in RULES
    ]
    return expr(
        "array("
        + ", ".join(f"float({term})" for term in (*terms, *FLAG_FEATURES))
        + ")"
    ).alias("inputs")


def train_classifier(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on materialized ``inputs`` and ``label``. Return None unless both classes are present.

    Regularization acts as a fixed prior: it shrinks the weights when labels are scarce and weakens as more are added.
    """
    total_count, fraud_count = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if fraud_count in (0, total_count):
        return None
    regression = LogisticRegression(regParam=30 / total_count, maxIter=50, tol=1e-4)
    return regression.fit(
        labelled.select(array_to_vector(col("inputs")).alias("features"), "label")
    )


def with_fraud_probability(
    rows: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Replace ``inputs`` with ``fraud_probability`` (null without a model). Uses plain SQL arithmetic to allow codegen."""
    margin = lit(None).cast("double")
    if model is not None:
        terms = [
            f"inputs[{index}] * {weight!r}d"
            for index, weight in enumerate(model.coefficients.toArray().tolist())
        ]
        margin = expr(" + ".join(terms)) + model.intercept
    return rows.withColumn("fraud_probability", 1 / (1 + exp(-margin))).drop("inputs")


def area_under_roc(labelled: DataFrame, score: str) -> DataFrame:
    """Return one row with the ROC AUC of ``score`` and the fraud and genuine counts. Tied pairs count as half."""
    score_counts = labelled.groupBy(score).agg(
        count_if(col("label") == 1).alias("frauds"),
        count_if(col("label") == 0).alias("genuine"),
    )
    ranked = with_position(
        materialize(score_counts.dropna()), [score], "genuine_below", weight="genuine"
    )
    u_statistic = F.sum(col("frauds") * (col("genuine_below") + col("genuine") / 2))
    return ranked.agg(
        lit(score).alias("score"),
        try_divide(
            u_statistic, F.sum("frauds").cast("double") * F.sum("genuine")
        ).alias("area_under_roc"),
        F.sum("frauds").alias("frauds"),
        F.sum("genuine").alias("genuine"),
    )


def alerts_at_recall(labelled: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """For each score column and 10% recall step, return the highest ``cutoff`` that reaches it and its alert metrics.

    Higher scores are more suspicious, and tied rows alert together. The result is empty unless both classes are present.
    """
    scores = labelled.select(
        "label", *[col(name).cast("double") for name in score_columns]
    )
    score_counts = (
        scores.unpivot("label", None, "detector", "cutoff")
        .dropna()
        .groupBy("detector", "cutoff")
    )
    score_counts = score_counts.agg(
        F.sum("label").alias("hits"), F.sum(1 - col("label")).alias("misses")
    )
    score_counts = materialize(score_counts.withColumn("rank", -col("cutoff")))

    def add_roc_counts(rows: DataFrame, windows: GroupWindows) -> DataFrame:
        rows = windows.running(
            rows, sums={"true_positives": col("hits"), "false_positives": col("misses")}
        )
        u_statistic = F.sum(col("misses") * (col("true_positives") - col("hits") / 2))
        return windows.totals(
            rows,
            {"frauds": F.sum("hits"), "genuine": F.sum("misses"), "wins": u_statistic},
        )

    curves = over_sequences(
        score_counts, ["detector"], ["rank"], add_roc_counts
    ).filter("hits > 0 and genuine > 0")
    recall_targets = curves.withColumn(
        "recall_percent", explode(lit(list(range(10, 101, 10))))
    )
    scaled_target = col("recall_percent") * col("frauds")
    crosses_target = (100 * col("true_positives") >= scaled_target) & (
        100 * (col("true_positives") - col("hits")) < scaled_target
    )
    return recall_targets.filter(crosses_target).selectExpr(
        "detector",
        "recall_percent",
        "frauds + genuine as labelled",
        "frauds",
        "cutoff",
        "true_positives",
        "false_positives",
        "true_positives / (true_positives + false_positives) as alert_precision",
        "wins / (double(frauds) * genuine) as roc_auc",
    )


def fit_rule_weights(
    labelled_alerts: DataFrame,
    current_weights: Weights = Weights(),
    penalty: float = 0.0005,
) -> DataFrame:
    """Return each flag's current and fitted ridge logistic regression weights. Empty unless both classes are present.

    Nine flags give at most 512 combinations. Their label counts, aggregated in Spark, fully determine the loss, so the
    table is scanned once rather than once per iteration.
    """
    flags = [*RULES, *SUPPRESSORS]
    patterns = (
        labelled_alerts.filter(isnotnull("label"))
        .groupBy(*flags)
        .agg(count("*"), F.sum("label"))
    )
    counts = np.array(sorted(patterns.collect()), dtype=float).reshape(
        -1, len(flags) + 2
    )
    inputs = counts[:, :-2]
    totals = counts[:, -2]
    fraud_counts = counts[:, -1]
    learned_weights = (
        _fit_ridge_logistic(inputs, totals, fraud_counts, penalty)
        if 0 < fraud_counts.sum() < totals.sum()
        else []
    )
    current_by_term = {
        **asdict(current_weights),
        **dict.fromkeys(SUPPRESSORS, -1),
        "intercept": 0,
    }
    rows = [
        (term, current_by_term[term], float(weight))
        for term, weight in zip([*flags, "intercept"], learned_weights)
    ]
    return labelled_alerts.sparkSession.createDataFrame(
        rows, "term string, current_weight int, learned_weight double"
    )


def _fit_ridge_logistic(
    inputs: np.ndarray, totals: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss + penalty * sum of squared weights by Newton's method. The unpenalised intercept is last."""
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    l2_penalties = np.append(np.full(inputs.shape[1], penalty), 0.0)
    totals, positives = totals / totals.sum(), positives / totals.sum()

    def loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (
            totals @ np.logaddexp(0, margins)
            - positives @ margins
            + l2_penalties @ weights**2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        gradient = (
            design_matrix.T @ (totals * probabilities - positives)
            + 2 * l2_penalties * weights
        )
        hessian = design_matrix.T * (
            totals * probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(2 * l2_penalties)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-10:
            break
    return weights
