"""Tests that intermediate tables are stored in the shared folder and that cleanup deletes nothing else."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from riskweave.cli import find_jobs
from riskweave.plans.deliveries import upsert_mandate_delivery
from riskweave.session import run_concurrently
from riskweave.sources import storage
from riskweave.sources.csv_files import read_csv
from riskweave.sources.schemas import MANDATES
from riskweave.sources.workspace import MULTI_LINE_SETTING, Workspace


def session_without_setting(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session_without_setting(master))


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    shared_dir = Path(storage.get_shared_folder(spark))
    unscoped_df = storage.materialize(spark.range(3))
    existing_paths = set(shared_dir.iterdir())
    with storage.scratch_scope():
        run_concurrently(spark, *[lambda: storage.materialize(spark.range(1))] * 2)
        assert len(set(shared_dir.iterdir()) - existing_paths) == 2
    assert set(shared_dir.iterdir()) == existing_paths and unscoped_df.count() == 3


def test_fingerprint_changes_on_nested_file_write_but_not_on_read(spark, tmp_path):
    file = tmp_path / "table" / "day=1" / "part 0; copy"
    file.parent.mkdir(parents=True)
    digests = []
    for operation in (
        lambda: None,
        lambda: file.write_text("a"),
        lambda: file.write_text("ab"),
        file.read_text,
    ):
        operation()
        digests.append(
            storage.fingerprint(spark, [f"{tmp_path}/table", f"{tmp_path}/absent"])
        )
    assert len(set(digests)) == 3 and digests[2] == digests[3]


@pytest.mark.parametrize("multi_line", ["true", "false"])
def test_row_ids_follow_file_and_row_order_regardless_of_file_size(
    spark, tmp_path, multi_line
):
    (tmp_path / "mandates.csv").mkdir()
    for name, amount, row_count, received_at in (
        ("a", 111, 2, "2025-01-01"),
        ("b", 999, 300, "2025-12-24"),
    ):
        lines = [f"T{i},A,2025-01-01,{amount},{received_at}" for i in range(row_count)]
        header = "transactionid,Account Id,credttm,colltnamt,requestreceivedtime"
        (tmp_path / "mandates.csv" / f"{name}.csv").write_text(
            "\n".join([header, *lines])
        )
    session = spark.newSession()
    session.conf.set(MULTI_LINE_SETTING, multi_line)
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    merged_df = upsert_mandate_delivery(session, str(tmp_path)).select(
        "tblid", "transactionid", "colltnamt"
    )
    second_file_rows = [(i + 2, f"T{i}", 999) for i in range(2, 300)]
    assert sorted(merged_df.collect()) == [
        (0, "T0", 111),
        (1, "T1", 111),
        *second_file_rows,
    ]
    num_partitions = read_csv(
        session, f"{tmp_path}/mandates.csv", {}, multi_line == "true"
    ).rdd.getNumPartitions()
    assert (num_partitions > 2) == (multi_line == "false")
    assert all(
        file.endswith(".parquet")
        for file in Workspace(session, tmp_path).raw(MANDATES).inputFiles()
    )
