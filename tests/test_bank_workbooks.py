"""Test the workbook jobs on the bank's uploads against an independent regex-based XLSX parser."""

import html
import io
import re
import zipfile
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from riskweave.functions.text import standard_name
from riskweave.plans import uploads
from riskweave.sources.schemas import BANK_FEEDS
from riskweave.streaming.ingestion import stream_workbook_intake
from tests import awkward
from tests.support import assert_rows_equal, select_columns, run_duckdb_statement

FEEDS = {feed.dataset: feed for feed in BANK_FEEDS}


def read_sheet(content: bytes) -> dict[int, dict[int, str]] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[
        1
    ]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<t[^>]*>([^<]*)</t>", parts.get("xl/sharedStrings.xml", "")
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    sheet = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    )
    for letters, row, attributes, body in cells:
        value = re.sub("<[^>]*>", "", body)
        style = re.search(r' s="(\d+)"', attributes)
        if ' t="s"' in attributes:
            value = shared_strings[int(value)]
        elif style and format_ids[int(style[1])] in ("14", "22"):
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
            )
        column = (
            sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            - 1
        )
        if value:
            sheet.setdefault(int(row) - 1, {})[column] = html.unescape(value)
    return sheet


def load(dataset: str, sheet: dict | None) -> tuple[str, dict[int, dict]]:
    """Return an upload's status and its records keyed by row number, using the raw table's column names."""
    if dataset not in FEEDS or sheet is None:
        return "UNREADABLE" if dataset in FEEDS else "UNKNOWN_DATASET", {}
    feed = FEEDS[dataset]
    header_candidates = [
        n
        for n, row in sheet.items()
        if n < 30 and re.search("fd amount|fd a c no", "|".join(row.values()).lower())
    ]
    header_row = min(header_candidates, default=None) if dataset == "fd" else 0
    if header_row is None:
        return "NO_HEADER", {}
    headers = {
        column: standard_name(cell)
        for column, cell in sheet[header_row].items()
        if standard_name(cell)
    }
    if len(set(headers.values())) < len(headers):
        return "DUPLICATE_COLUMN", {}
    account_header = next(
        (name for name in feed.account_names if name in headers.values()), None
    )
    headers = {
        column: "account_id" if name == account_header else name
        for column, name in headers.items()
    }
    if not set(feed.required) <= set(headers.values()):
        return "MISSING_COLUMNS", {}
    raw_names = dict(zip(feed.clean_types, feed.types))
    records = {
        n: {raw_names[headers[c]]: cell for c, cell in row.items() if c in headers}
        for n, row in sheet.items()
    }
    null_defaults = {raw_names[name]: None for name in headers.values()}
    return "OK", {
        n: null_defaults | record
        for n, record in records.items()
        if n > header_row and record
    }


@pytest.fixture(scope="module")
def files(sample_dir) -> list[dict]:
    rows = (
        pq.read_table(f"{sample_dir}/workbooks.parquet")
        .sort_by("workbook_id")
        .to_pylist()
    )
    for file in rows:
        file["sheet"] = read_sheet(file["content"])
        file["status"], file["records"] = load(file["dataset"], file["sheet"])
    return rows


def test_cells_match_reference_parser(spark, sample_dir, files):
    expected = [
        {
            "workbook_id": file["workbook_id"],
            "row_no": row_no,
            "col_no": col_no,
            "value": value,
        }
        for file in files
        for row_no, row in (file["sheet"] or {}).items()
        for col_no, value in row.items()
    ]
    assert_rows_equal(
        uploads.read_workbooks(spark, sample_dir).drop("cell_type"), expected
    )


def test_validation_statuses_match_reference_parser(spark, sample_dir, files):
    columns = "workbook_id", "dataset", "status"
    assert_rows_equal(
        uploads.validate_workbooks(spark, sample_dir).select(*columns),
        select_columns(files, *columns),
    )


def test_streaming_ingestion_counts_records_and_flags_duplicates(
    spark, sample_dir, files
):
    first_ids, expected = {}, []
    for file in files:
        first_id = first_ids.setdefault(
            (file["dataset"], file["content"]), file["workbook_id"]
        )
        entry = (
            (file["status"], None, len(file["records"]))
            if first_id == file["workbook_id"]
            else ("DUPLICATE", first_id, 0)
        )
        expected.append((file["workbook_id"], file["dataset"], *entry))
    assert sorted(stream_workbook_intake(spark, sample_dir).collect()) == expected


@pytest.fixture
def records_dir(files, tmp_path) -> str:
    """Write the uploaded records in the central export format and return the directory."""
    records = {dataset: [] for dataset in FEEDS}
    for file in files:
        for row_no, record in file["records"].items():
            record_id = f"{file['workbook_id']:020d}{row_no:07d}"
            # If a file has no transaction ID column, treat each record as a separate transaction.
            records[file["dataset"]].append(
                {"transactionid": record_id} | record | {"tblid": record_id}
            )
    for dataset, feed in FEEDS.items():
        awkward.write_table(
            tmp_path / f"{feed.table}.parquet",
            replace(feed, other_types={}),
            records[dataset],
        )
    return str(tmp_path)


def test_records_are_cleaned_like_central_exports(spark, sample_dir, records_dir):
    ingested_df = uploads.ingest_workbooks(spark, sample_dir)
    actual_by_statement = {
        "ingest_mandates": ingested_df.filter("dataset = 'mandate'").selectExpr(
            "printf('%020d%07d', workbook_id, row_no) as tblid",
            "entity_id as account_id",
            "credttm",
            "amount as colltnamt",
        ),
        "ingest_logins": ingested_df.filter("dataset = 'login'").selectExpr(
            "entity_id as usr_id"
        ),
        "ingest_deposits": ingested_df.filter("dataset = 'fd'").selectExpr(
            "entity_id as account_id", "amount as fd_amount"
        ),
    }
    for name, actual_df in actual_by_statement.items():
        assert_rows_equal(
            actual_df,
            select_columns(run_duckdb_statement(name, records_dir), *actual_df.columns),
        )
