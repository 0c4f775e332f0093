"""Test that streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count

from riskweave.cli import find_jobs
from riskweave.functions.clock import timestamp_ntz_literal
from riskweave.operators import cleaning, on_arrival
from riskweave.sources.schemas import DECISIONS, LOGINS, MANDATES, WORKBOOKS
from riskweave.sources.storage import materialize, get_shared_folder
from riskweave.sources.versioned import AppendTable
from riskweave.streaming.ingestion import stream_ingest_mandates, stream_workbook_intake
from riskweave.streaming.runner import TriggerConfig, first_arrivals
from tests import awkward
from tests.support import assert_rows_equal, collect_rows, run_duckdb_statement

STREAMED_FEEDS = {
    "stream_ingest_mandates": [MANDATES],
    "stream_velocity_features": [MANDATES],
    "stream_rapid_bursts": [MANDATES],
    "stream_alerts_on_arrival": [MANDATES],
    "stream_shadow_monitor": [MANDATES],
    "stream_login_profile": [LOGINS],
    "stream_feedback_join": [MANDATES, DECISIONS],
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_into_three_batches(feed) -> list[list[dict]]:
    """Split a feed into three batches. Logins and decisions are shuffled; mandates are split between duplicates."""
    rows = awkward.tables()[feed.table]
    first_split, second_split = len(rows) // 3, len(rows) * 2 // 3
    if feed is MANDATES:
        first_split = next(
            i for i in range(first_split, second_split) if rows[i - 1] == rows[i]
        )
    else:
        rows = random.Random(1).sample(rows, k=len(rows))
    return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]


def crash_after_first_write(job, *job_args) -> None:
    """Run a job and simulate a crash immediately after its first table write."""
    original_write = AppendTable.write

    def write_then_fail(table, rows, version):
        original_write(table, rows, version)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(AppendTable, "write", write_then_fail)
        job(*job_args, pace=ONE_FILE_PER_BATCH)


def test_quarantines_invalid_mandates_unchanged_and_removes_temp_files(
    spark, awkward_dir, tmp_path
):
    initial_paths = set(Path(get_shared_folder(spark)).iterdir())
    stream_ingest_mandates(spark, awkward_dir, str(tmp_path))
    assert set(Path(get_shared_folder(spark)).iterdir()) == initial_paths
    columns = ["tblid", "credttm", "colltnamt", "reason"]
    rejected = [
        row
        for row in run_duckdb_statement("rejected_mandates", awkward_dir)
        if row["kept_tblid"] is None
    ]
    expected = [
        {name: row[name] for name in columns}
        for row in rejected
        for _ in range(row["rejected_rows"])
    ]
    assert_rows_equal(
        AppendTable(spark, f"{tmp_path}/streamed_mandates_quarantine")
        .read()
        .select(*columns),
        expected,
    )
    assert_rows_equal(
        AppendTable(spark, f"{tmp_path}/streamed_mandates").read(),
        run_duckdb_statement("ingest_mandates", awkward_dir),
    )


def test_loads_each_workbook_exactly_once(spark, tmp_path):
    files = awkward.tables()["workbooks"]
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    awkward.append_file(tmp_path, WORKBOOKS, files[:2])
    stream_workbook_intake(*job_args)
    awkward.append_file(tmp_path, WORKBOOKS, files[2:])
    crash_after_first_write(stream_workbook_intake, *job_args)
    rejection_statuses = [
        "NO_HEADER",
        "DUPLICATE_COLUMN",
        "MISSING_COLUMNS",
        *["UNREADABLE"] * 2,
        *["UNKNOWN_DATASET"] * 2,
    ]
    assert [row[2:] for row in sorted(stream_workbook_intake(*job_args).collect())] == [
        ("OK", None, 5),
        ("OK", None, 2),
        ("DUPLICATE", 0, 0),
        ("OK", None, 3),
        ("OK", None, 4),
        *[(status, None, 0) for status in rejection_statuses],
        ("DUPLICATE", 11, 0),
    ]
    row_counts = [
        AppendTable(spark, f"{tmp_path}/out/intake_{name}").read().count()
        for name in ("mandates", "logins", "deposits")
    ]
    assert row_counts == [7, 3, 4]


@pytest.mark.parametrize(
    "time",
    ["id", "-id", "pmod(hash(id), 150)"],
    ids=["in order", "reversed", "shuffled"],
)
def test_finds_previous_transaction_regardless_of_arrival_order(spark, time):
    credttm_expr = (
        f"timestamp_ntz'2025-01-01' + interval 1 hour * (7 * {time} + pmod(id, 5))"
    )
    transactions_df = (
        spark.range(300)
        .selectExpr("id", "string(id)", "'A'", credttm_expr, "1d")
        .toDF(*cleaning.TRANSACTION_COLUMNS)
    )
    event_times = [
        row["credttm"] for row in collect_rows(transactions_df.orderBy("tblid"))
    ]
    expected = []
    for tblid in range(40, 300):
        prior_times = sorted(
            ts for ts in event_times[:tblid] if ts <= event_times[tblid]
        )
        txn_count_24h = sum((prior_times[-1] - ts).days < 1 for ts in prior_times)
        prev_txn_time = max(prior_times, default=None)
        expected.append(
            {
                "tblid": tblid,
                "prev_txn_time": prev_txn_time,
                "rule_velocity": int(txn_count_24h > 3),
            }
        )
    batch_df = materialize(transactions_df.filter("tblid >= 40"))
    history_df = transactions_df.filter("tblid < 40")
    amount_counts_df = history_df.groupBy("account_id", "colltnamt").agg(
        count("*").alias("before")
    )
    events_df = history_df.withColumn(
        "first_new", timestamp_ntz_literal(min(event_times[40:]))
    )
    prior_state = on_arrival.PriorState(
        on_arrival.amount_moments(history_df), amount_counts_df, events_df
    )
    assert {row["rule_velocity"] for row in expected} == {0, time != "-id"}
    assert_rows_equal(
        on_arrival.rule_features(batch_df, prior_state).select(*expected[0]), expected
    )


def test_burst_of_late_rows_avoids_full_account_scan(
    spark, tmp_path, monkeypatch, any_group_size
):
    """Twelve late rows have event times between two earlier arrivals, masking the predecessors of subsequent rows."""
    minute_offsets = [*range(0, 60_000, 300), *range(30_001, 30_013)]
    rows = [
        awkward.mandate(n, "A", awkward.START + timedelta(minutes=offset), n % 7)
        for n, offset in enumerate(minute_offsets)
    ]
    input_dir = awkward.write_tables(tmp_path, {"mandates": rows})
    monkeypatch.delattr(on_arrival, "_latest_among_all")
    job_name = "stream_alerts_on_arrival"
    assert_rows_equal(
        find_jobs()[job_name](spark, input_dir),
        run_duckdb_statement(job_name, input_dir),
    )


def test_detects_duplicates_using_only_state(spark):
    rows = [
        ("old", (1,), None),
        ("old", None, 2),
        ("new", (3,), None),
        ("new", (2,), None),
        ("new", None, 2),
    ]
    batch_df = spark.createDataFrame(
        rows, "_key string, _row struct<tblid: int>, _seen long"
    )
    assert first_arrivals(batch_df).collect() == [(2,)]
