"""Tests for the isolation forest and the two regression models."""

import math
from dataclasses import replace
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit
from riskweave.operators import learning
from riskweave.operators.scoring import SIGNALS
from riskweave.plans import models
from tests import awkward
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def points(spark):
    """Return inliers plus one amount outlier, one deposit total outlier and one row with missing values."""
    rng = np.random.default_rng(0)
    rows = [
        (n, float(rng.normal(1_000, 100)), float(rng.normal(50, 5)), 7)
        for n in range(3, 1_000)
    ]
    rows += [(0, 9_000.0, 50.0, 7), (1, 1_000.0, 900.0, 7), (2, None, float("nan"), 7)]
    return spark.createDataFrame(
        rows,
        "tblid long, colltnamt double, total_fd_amount double, ip_consistency_score long",
    )


def expected_path_length(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size
    )


def reference_path_lengths(values: np.ndarray) -> np.ndarray:
    """Return each row's total path length, using an independent isolation forest implementation."""
    rng = np.random.default_rng(9)
    lengths = np.zeros(len(values))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not splittable_features.size:
            lengths[indices] += depth + expected_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        low = sample[:, feature].min()
        high = sample[:, feature].max()
        split = min(rng.uniform(low, high), np.nextafter(high, low))
        for op in (np.less_equal, np.greater):
            grow_tree(
                sample[op(sample[:, feature], split)],
                indices[op(values[indices, feature], split)],
                depth + 1,
            )

    for _ in range(100):
        grow_tree(rng.choice(values, 256, replace=False), np.arange(len(values)), 0)
    return lengths


def test_trees_are_well_formed(spark, awkward_dir):
    nodes = {
        (row["tree_id"], row["node_id"]): row
        for row in collect_rows(models.isolation_forest_fit(spark, awkward_dir))
    }
    assert [nodes[tree, 1]["node_size"] for tree in range(100)] == [256] * 100
    for (tree, node_id), node in nodes.items():
        child_sizes = [
            nodes[key]["node_size"]
            for key in ((tree, 2 * node_id), (tree, 2 * node_id + 1))
            if key in nodes
        ]
        assert node["depth"] == int(math.log2(node_id)) <= 8 and node["node_size"] > 0
        assert (len(child_sizes), sum(child_sizes)) == (
            (2, node["node_size"]) if node["feature"] else (0, 0)
        )
        assert node["feature"] not in (
            "device_consistency_score",
            "ip_consistency_score",
        )


def test_saved_forest_reuses_cutoff_on_new_data(
    spark, small_dir, awkward_dir, tmp_path
):
    rows = collect_rows(models.score_with_saved_forest(spark, small_dir, str(tmp_path)))
    training_rows = [row for row in rows if row["period"] == "fit"]
    assert 0 < len(training_rows) < len(rows)
    assert sum(row["anomaly_flag"] for row in training_rows) == pytest.approx(
        0.05 * len(training_rows), abs=2
    )
    new_scores_df = models.score_with_saved_forest(
        spark, awkward_dir, model_dir=f"{tmp_path}/calibrated_forest"
    )
    assert {row["cutoff"] for row in collect_rows(new_scores_df)} == {
        row["cutoff"] for row in rows
    }


def test_empty_training_set_yields_null_scores(spark, small_dir):
    training_end = datetime(2000, 1, 1)
    scored_df = models.score_with_saved_forest(
        spark, small_dir, training_end=training_end
    )
    assert scored_df.drop("tblid", "credttm").distinct().collect() == [
        ("new", None, None, None, None)
    ]
    predictions_df = models.fraud_classifier(
        spark, small_dir, training_end=training_end
    )
    assert predictions_df.select("fraud_probability").distinct().collect() == [(None,)]


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    classify = partial(
        models.fraud_classifier, spark, training_end=datetime(2024, 4, 1)
    )
    baseline_df = classify(awkward_dir)
    held_out_ids = {
        row["transactionid"]
        for row in collect_rows(baseline_df.where("split = 'test'"))
    }
    decisions = [
        row
        for row in awkward.tables()["analyst_decisions"]
        if row["transactionid"] not in held_out_ids
    ]
    actual_df = classify(
        awkward.write_tables(
            tmp_path, awkward.tables() | {"analyst_decisions": decisions}
        )
    )
    assert held_out_ids
    assert_rows_equal(
        actual_df.select("tblid", "fraud_probability"),
        baseline_df.select("tblid", "fraud_probability"),
    )


def test_single_class_labels_produce_no_model(spark):
    alerts_df = spark.range(5).select(
        *[lit(1).alias(name) for name in (*SIGNALS, "label")]
    )
    assert learning.fit_rule_weights(alerts_df).isEmpty()
    assert learning.train_classifier(alerts_df) is None


def test_detectors_are_compared_at_equal_recall(spark, sample_dir, tmp_path):
    actual_df = models.compare_detectors(spark, sample_dir, str(tmp_path))
    anomalies_df = models.score_with_saved_forest(
        spark, sample_dir, model_dir=f"{tmp_path}/calibrated_forest"
    )
    test_df = (
        spark.read.parquet(f"{tmp_path}/fraud_probabilities")
        .where("split = 'test'")
        .join(anomalies_df, "tblid")
    )
    pdf = pd.DataFrame(collect_rows(test_df))
    expected = []
    detectors = {
        "rules": pdf["risk_score"],
        "forest": -pdf["raw_score"],
        "classifier": pdf["fraud_probability"],
    }
    for detector, scores in detectors.items():
        fraud_scores, genuine_scores = (
            np.sort(scores[pdf["label"] == label])[::-1] for label in (1, 0)
        )
        for recall_pct in range(10, 101, 10):
            cutoff = fraud_scores[(recall_pct * len(fraud_scores) - 1) // 100]
            tp = int((fraud_scores >= cutoff).sum())
            fp = int((genuine_scores >= cutoff).sum())
            roc_auc = (
                float(np.sign(fraud_scores[:, None] - genuine_scores).mean() + 1) / 2
            )
            precision = tp / (tp + fp)
            values = (
                detector,
                recall_pct,
                len(pdf),
                len(fraud_scores),
                float(cutoff),
                tp,
                fp,
                precision,
                roc_auc,
            )
            expected.append(dict(zip(actual_df.columns, values)))
    assert_rows_equal(actual_df, expected)
