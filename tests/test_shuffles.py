"""Tests that jobs writing all mandate columns shuffle wide rows only when the output must be sorted."""

import re

import pytest

from riskweave.cli import find_jobs
from riskweave.operators import features, skew
from riskweave.plans import tables
from riskweave.sources import storage
from riskweave.sources.workspace import Workspace


@pytest.fixture
def wide_shuffles(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a job runner that lists each written table's name once per shuffle of wide mandate rows in its plan."""
    table_names = []
    original_write = storage.write_table

    def write_table_spy(rows, folder, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            rows._jdf.queryExecution(), "formatted"
        )
        shuffles = re.findall(r"\) Exchange\nInput .*\b(?:dbtr_nm|_input)#", plan)
        table_names.extend(folder.rpartition("/")[2] for _ in shuffles)
        original_write(rows, folder, *args, **kwargs)

    def run_job(name: str, **options) -> list[str]:
        find_jobs()[name](spark, awkward_dir, f"{tmp_path}/out", **options)
        return table_names

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    return run_job


def test_full_run_shuffles_wide_rows_only_for_sorting(wide_shuffles):
    assert wide_shuffles("full_analysis_run") == [tables.CLEAN_MANDATES]


def test_anomaly_detection_does_not_shuffle_wide_rows(wide_shuffles):
    assert wide_shuffles("detect_anomalies") == []


def test_production_alerts_with_explicit_config_do_not_shuffle_wide_rows(
    tmp_path, wide_shuffles
):
    config = tmp_path / "thresholds.json"
    config.write_text('{"high_threshold": 5, "medium_threshold": 3}')
    assert wide_shuffles("production_alerts", config_path=str(config)) == []


def test_detector_comparison_does_not_shuffle_wide_rows(wide_shuffles):
    assert wide_shuffles("compare_detectors") == []


def formatted_plan(rows) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the query plan of each written table, keyed by table name."""
    plans, original_write = {}, storage.write_table

    def write_table_spy(rows, folder, *args, **kwargs):
        plans[folder.rpartition("/")[2]] = formatted_plan(rows)
        original_write(rows, folder, *args, **kwargs)

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    return plans


@pytest.mark.parametrize(
    ("given", "changed"),
    [
        (
            {},
            {
                "spark.sql.shuffle.partitions": "30",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
            },
        ),
        (
            {
                "spark.sql.shuffle.partitions": "50",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
            },
            {},
        ),
    ],
)
def test_shuffle_sizing_respects_session_config_and_restores_it_on_failure(
    spark, monkeypatch, given, changed
):
    monkeypatch.setattr(skew, "SORT_ROWS", 10)
    session = spark.newSession()
    for key, value in given.items():
        session.conf.set(key, value)
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), skew.shuffles_sized_for(session.range(295)):
        assert session.conf.getAll == original_conf | changed
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_base_feature_intermediate_tables_use_output_compression_codec(
    spark, awkward_dir
):
    workspace = Workspace(spark.newSession(), awkward_dir)
    with storage.scratch_scope():
        assert {
            file.split(".")[-2]
            for file in tables.whole_histories(workspace).rows.inputFiles()
        } == {"zstd"}
        assert {
            file.split(".")[-2]
            for file in tables.materialize_logins(workspace).inputFiles()
        } == {"zstd"}
