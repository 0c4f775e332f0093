"""Test that table updates are atomic and that reprocessing a delivery is idempotent."""

from pathlib import Path

import pytest

from riskweave import Policy, Thresholds
from riskweave.operators import feedback
from riskweave.plans import deliveries
from riskweave.plans.full_run import full_analysis_run
from riskweave.sources.versioned import TOMBSTONE_COLUMN, UpsertTable
from tests import awkward
from tests.support import assert_rows_equal, collect_rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("snapshot_every, grows", [(3, False), (1, True)])
def test_upserts_and_deletes_match_reference_dict_across_snapshots(
    spark, tmp_path, snapshot_every, grows
):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every, grows)
    expected = [{}]
    for version in range(8):
        changes = [
            (None, version, version == 4),
            (str(version), version, False),
            (str(version - 2), 0, version % 2 == 1),
        ]
        table.write(
            spark.createDataFrame(
                changes, f"key string, value int, {TOMBSTONE_COLUMN} boolean"
            )
        )
        state = expected[-1] | {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        expected.append(
            {key: value for key, value in state.items() if value is not None}
        )
    assert table.read(before=0) is None
    assert [
        dict(table.read(before=version).collect()) for version in range(1, 9)
    ] == expected[1:]


def test_failed_merge_preserves_previous_state(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped for the test"):
        table.write(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped for the test')) as id"
            )
        )
    assert table.read().count() == 3
    assert table.merge(spark.range(5)).count() == 5


@pytest.mark.parametrize(
    "job, store, unchanged",
    [
        (deliveries.upsert_mandate_delivery, "mandate_store", "change = 'KEPT'"),
        (deliveries.refresh_alerts, "alert_store", "change = 'UNCHANGED'"),
        (deliveries.upsert_identity_map, "customer_store", "not is_new"),
        (deliveries.merge_analyst_decisions, "ledger", "true"),
        (deliveries.refresh_ledger, "ledger", "change = 'UNCHANGED'"),
    ],
)
def test_reprocessing_delivery_is_idempotent(
    spark, awkward_dir, tmp_path, job, store, unchanged
):
    merge_metadata_columns = (
        "change",
        "is_new",
        "previous_risk_score",
        "previous_risk_level",
        "previous_alert_id",
    )
    first_result = collect_rows(
        job(spark, awkward_dir, str(tmp_path)).drop(*merge_metadata_columns)
    )
    mtimes_before = get_file_mtimes(tmp_path / store)
    assert_rows_equal(
        job(spark, awkward_dir, str(tmp_path))
        .filter(unchanged)
        .drop(*merge_metadata_columns),
        first_result,
    )
    assert mtimes_before and get_file_mtimes(tmp_path / store) == mtimes_before


def test_rescores_only_accounts_with_added_or_removed_rows(spark, tmp_path):
    old = {"requestreceivedtime": "2025-01-01"}
    new = {"requestreceivedtime": "2025-12-02"}
    mandates = [
        awkward.mandate(
            1, "GAINS", "2025-01-01 10:00:00", 5, transactionid="MOVED", **new
        ),
        awkward.mandate(
            2, "LOSES", "2025-01-01 10:00:00", 5, transactionid="MOVED", **old
        ),
        awkward.mandate(3, "LOSES", "2025-01-01 10:01:00", 5, **old),
        awkward.mandate(4, "UNTOUCHED", "2025-01-01 10:00:00", 5, **old),
    ]
    alerts_df = deliveries.refresh_alerts(
        spark, awkward.write_tables(tmp_path, {"mandates": mandates}), f"{tmp_path}/out"
    )
    assert dict(alerts_df.select("tblid", "change").collect()) == {
        1: "NEW",
        3: "RESCORED",
        4: "UNCHANGED",
    }
    latest_version = max((tmp_path / "out" / "alert_store").iterdir())
    assert {
        row["account_id"]
        for row in collect_rows(spark.read.parquet(str(latest_version)))
    } == {"GAINS", "LOSES"}


def test_ledger_merges_new_alerts_and_previously_unmatched_decisions(spark, tmp_path):
    def run_merge(
        mandates: list[dict], labels_by_transaction: dict[str, str]
    ) -> list[tuple]:
        decisions = [
            {
                "decision_id": decision_id,
                "transactionid": transaction_id,
                "final_label": label,
            }
            for decision_id, (transaction_id, label) in enumerate(
                labels_by_transaction.items()
            )
        ]
        input_dir = awkward.write_tables(
            tmp_path, {"mandates": mandates, "analyst_decisions": decisions}
        )
        ledger_df = deliveries.merge_analyst_decisions(
            spark, input_dir, f"{tmp_path}/out"
        )
        return sorted(ledger_df.select("alert_id", "tblid", "final_label").collect())

    initial_mandates = [
        awkward.mandate(5, "M", "2025-01-01", 1),
        awkward.mandate(6, "Z", "2025-01-01", 1),
    ]
    first_result = run_merge(
        initial_mandates, {"T5": "genuine", "T6": "fraud", "T7": "fraud"}
    )
    assert first_result == [
        ("ALERT_000000", 5, "genuine"),
        ("ALERT_000001", 6, "fraud"),
    ]
    # One new account sorts first, and one new row replaces an existing row.
    new_mandates = [
        awkward.mandate(7, "A", "2025-01-01", 1),
        awkward.mandate(2, "Z", "2025-01-01", 1, transactionid="T6"),
    ]
    second_result = run_merge(initial_mandates + new_mandates, {})
    assert second_result == [
        ("ALERT_000000", 7, "fraud"),
        ("ALERT_000001", 5, "genuine"),
        ("ALERT_000002", 2, "fraud"),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/unmatched_decisions").isEmpty()


def test_ledger_ignores_missing_rule_columns(spark):
    alerts_df = spark.sql(
        "select 1 tblid, 'A' account_id, localtimestamp() credttm, 5 risk_score, 1 rule_velocity, 1 rule_high_value"
    )
    assert (
        feedback.create_ledger(alerts_df).first().trigger_rules
        == "rule_high_value,rule_velocity"
    )
    assert (
        feedback.create_ledger(alerts_df.drop("rule_velocity", "rule_high_value"))
        .first()
        .trigger_rules
        == ""
    )


def test_changed_inputs_or_parameters_start_new_run(spark, tmp_path):
    def run_analysis(amounts: list[int], **options) -> None:
        mandates = [
            awkward.mandate(n, "A", "2025-01-01", amount)
            for n, amount in enumerate(amounts)
        ]
        if mandates:
            awkward.write_tables(tmp_path / "in", {"mandates": mandates})
        full_analysis_run(spark, f"{tmp_path}/in", f"{tmp_path}/out", **options)

    with pytest.raises(ValueError, match="No pair of trial thresholds"):
        run_analysis([1])
    [failed_run_dir] = (tmp_path / "out").iterdir()
    assert len(list(failed_run_dir.iterdir())) == 14
    run_analysis([1, 2])
    run_analysis([], policy=Policy(thresholds=Thresholds(9, 1)))
    assert len(list((tmp_path / "out").iterdir())) == 3


def test_full_run_validates_all_inputs_before_writing(spark, tmp_path):
    input_dir = awkward.write_tables(tmp_path, awkward.tables())
    awkward.write_table(tmp_path / "account_links.parquet", awkward.schemas.LOGINS, [])
    with pytest.raises(
        ValueError, match="account_links lacks required columns: account_id"
    ):
        full_analysis_run(spark, input_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
