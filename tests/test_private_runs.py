"""Privacy runs must not write secrets or plaintext account numbers, even to intermediate tables. Data is synthetic."""

import hashlib
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from riskweave.plans.uploads import privacy_clean_workbooks
from tests import awkward
from tests.support import assert_rows_equal, collect_rows
from tests.xlsx_writer import workbook

SECRET, ACCOUNT = "made-up-secret", "POOL"
ACCOUNT_HASH = hashlib.sha256(ACCOUNT.encode()).hexdigest()


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the contents of every Parquet table immediately after it is written."""
    contents = []

    def make_spy(original_write):
        def write_and_capture(writer, path, *args, **kwargs):
            original_write(writer, path, *args, **kwargs)
            if "json" not in args:
                contents.append(str(pq.read_table(path).to_pylist()))

        return write_and_capture

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return contents


@pytest.fixture
def upload_dir(tmp_path) -> str:
    noon = datetime(2025, 1, 1, 12)
    sheets = [
        (
            "mandate",
            ["account_id", "Dbtr Accno", "CVV", "credttm", "colltnamt"],
            [ACCOUNT, ACCOUNT, SECRET, noon, 3e5],
        ),
        (
            "mandate",
            ["account_hash", "credttm", "colltnamt"],
            [ACCOUNT_HASH, noon, 5],
            [ACCOUNT, noon, 6],
            [None, noon, 7],
        ),
        (
            "mandate",
            ["dbtr_accno", "pin", "credttm", "colltnamt"],
            [ACCOUNT, SECRET, noon, "junk"],
        ),
        ("mandate", [ACCOUNT, SECRET, noon, 5]),
        ("login", ["usr_id", "pin", "account_id"], ["U1", SECRET, ACCOUNT]),
        (
            "fd",
            ["FD Amount", "account_id", "Linked Fino Account"],
            ["1,000", f" {ACCOUNT}", ACCOUNT],
            ["x", ACCOUNT],
        ),
    ]
    files = [
        {
            "workbook_id": workbook_id,
            "file_name": "up.xlsx",
            "dataset": dataset,
            "content": workbook(rows),
        }
        for workbook_id, (dataset, *rows) in enumerate(sheets)
    ]
    return awkward.write_tables(tmp_path, {"workbooks": files})


def assert_private_and_resumable(
    job, job_args: tuple, written: list[str]
) -> list[dict]:
    result = collect_rows(job(*job_args))
    table_count = len(written)
    assert table_count > 20 and any(ACCOUNT_HASH in table for table in written)
    assert not any(
        text in table
        for table in written
        for text in (SECRET, "madeupsecret", ACCOUNT, ACCOUNT.lower())
    )
    assert_rows_equal(job(*job_args), result)
    assert len(written) == table_count
    return result


def test_strict_workbook_cleaning_fails_before_writing_output(
    spark, upload_dir, tmp_path
):
    with pytest.raises(ValueError, match="junk amounts"):
        privacy_clean_workbooks(spark, upload_dir, f"{upload_dir}/out", strict=True)
    assert not (tmp_path / "out").exists()
