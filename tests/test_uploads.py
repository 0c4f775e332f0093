"""Test reading, validating, loading and scoring workbooks. All files, including the corrupt ones, are synthetic."""

import contextlib
import io
import random
import zipfile
from datetime import datetime, timedelta

from riskweave.plans import uploads
from riskweave.plans.listings import ingest_deposit_reports
from riskweave.sources.xlsx import UNREADABLE, iter_first_sheet_rows
from tests import awkward
from tests.support import collect_rows
from tests.xlsx_writer import build_xlsx_package, workbook

NOON = datetime(2025, 1, 1, 12)


def write_input(input_dir, files: list[tuple]) -> str:
    rows = [
        {"workbook_id": n, "dataset": dataset, "content": content}
        for n, (dataset, content) in enumerate(files)
    ]
    return awkward.write_tables(input_dir, {"workbooks": rows})


def make_workbook_from_rows(rows: list[dict], columns: list[str]) -> bytes:
    return workbook([columns, *[[row[name] for name in columns] for row in rows]])


def test_cell_values_round_trip(spark, tmp_path):
    rows = [
        [" a <&> नाम\n", None, "", 1.5],
        [],
        [*[None] * 27, NOON + timedelta(microseconds=600_000)],
    ]
    input_dir = write_input(
        tmp_path,
        [("login", workbook(rows)), ("login", workbook(rows, shared_strings=False))],
    )
    expected_cells = [
        (0, 0, "text", " a <&> नाम\n"),
        (0, 3, "number", "1.5"),
        (2, 27, "date", "2025-01-01 12:00:01"),
    ]
    assert sorted(uploads.read_workbooks(spark, input_dir).collect()) == [
        (n, *cell) for n in (0, 1) for cell in expected_cells
    ]


def test_parses_rich_text_formulas_custom_formats_and_cells_without_addresses():
    shared_strings_xml = (
        "<si><r><t>FD </t></r><r><t>Amount</t></r><rPh><t>hint</t></rPh></si>"
    )
    cells_xml = '<c t="s"><v>0</v></c><c t="str"><f>A1</f><v>text</v></c><c s="1"/><c s="1"><v>1e30</v></c>'
    cells_xml += "".join(f'<c s="{style}"><v>45658.50</v></c>' for style in (2, 3, 4))
    content = build_xlsx_package(
        f"<row>{cells_xml}</row>",
        shared_strings_xml,
        ("dd\\-mmm\\-yy", "[h]:mm", '[Red]0.0 "days"'),
    )
    [(row_no, values, cell_types)] = iter_first_sheet_rows(content)
    assert (row_no, values) == (
        0,
        [
            "FD Amount",
            "text",
            None,
            "1e30",
            "2025-01-01 12:00:00",
            "45658.50",
            "45658.50",
        ],
    )
    assert cell_types == ["text", "text", None, "number", "date", "number", "number"]


def test_supports_1904_date_system():
    content = build_xlsx_package(
        '<row><c s="1"><v>1</v></c></row>', options='<workbookPr date1904="1"/>'
    )
    assert next(iter_first_sheet_rows(content))[1] == ["1904-01-02 00:00:00"]


def test_unreadable_files_yield_no_cells_and_are_reported(spark, tmp_path):
    empty_zip = io.BytesIO()
    zipfile.ZipFile(empty_zip, "w").close()
    valid_row_xml = "<row><c><v>1</v></c></row>"
    corrupt_files = [
        build_xlsx_package(valid_row_xml + "<row><c>"),
        build_xlsx_package(valid_row_xml + '<row><c t="s"><v>9</v></c></row>'),
        empty_zip.getvalue(),
    ]
    corrupt_files.append(build_xlsx_package('<row><c r="ZZZZZZZZ1"><v>1</v></c></row>'))
    input_dir = write_input(tmp_path, [("fd", content) for content in corrupt_files])
    assert uploads.read_workbooks(spark, input_dir, f"{tmp_path}/out").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/out/unreadable_workbooks").count() == len(
        corrupt_files
    )


def test_multi_batch_sheet_is_read_atomically(spark, tmp_path):
    rows_xml = "".join(f"<row><c><v>{row_no}</v></c></row>" for row_no in range(12_000))
    files = [
        ("fd", build_xlsx_package(rows_xml)),
        ("fd", build_xlsx_package(rows_xml + "<row><c>")),
        ("fd", workbook([[7]])),
    ]
    cells_df = uploads.read_workbooks(spark, write_input(tmp_path, files)).select(
        "workbook_id", "row_no", "value"
    )
    assert sorted(cells_df.collect()) == [
        *[(0, row_no, str(row_no)) for row_no in range(12_000)],
        (2, 0, "7"),
    ]


def test_corrupt_files_raise_only_expected_read_errors():
    rng = random.Random(6)
    valid_workbook = workbook([["name", 1.5, NOON], ["other"]])
    with zipfile.ZipFile(io.BytesIO(valid_workbook)) as archive:
        parts = {name: archive.read(name) for name in archive.namelist()}

    def corrupt_random_byte(content: bytes, replacements: bytes) -> bytes:
        offset = rng.randrange(len(content))
        return (
            content[:offset] + bytes([rng.choice(replacements)]) + content[offset + 1 :]
        )

    for _ in range(5_000):
        zip_buffer = io.BytesIO()
        target_part = rng.choice(list(parts))
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, xml in parts.items():
                archive.writestr(
                    name,
                    corrupt_random_byte(xml, b"x0-9 ") if name == target_part else xml,
                )
        for content in (
            zip_buffer.getvalue(),
            corrupt_random_byte(valid_workbook, bytes([0, 1, 12, 14, 99, 255])),
        ):
            with contextlib.suppress(*UNREADABLE):
                list(iter_first_sheet_rows(content))


def test_validation_reports_status_per_workbook(spark, awkward_dir):
    assert [
        row[2:]
        for row in sorted(uploads.validate_workbooks(spark, awkward_dir).collect())
    ] == [
        ("OK", 0, "dbtr_accno", ""),
        ("OK", 0, "account_hash", ""),
        ("OK", 0, "dbtr_accno", ""),
        ("OK", 0, None, ""),
        ("OK", 2, "linked_fino_account", ""),
        ("NO_HEADER", None, None, None),
        ("DUPLICATE_COLUMN", 0, None, "account_id"),
        ("MISSING_COLUMNS", 0, None, "account_id,credttm,colltnamt"),
        *[("UNREADABLE", None, None, None)] * 2,
        *[("UNKNOWN_DATASET", None, None, None)] * 3,
    ]


def test_ingestion_deduplicates_across_files_keeping_first_record(
    spark, awkward_dir, tmp_path, any_group_size
):
    assert sorted(
        uploads.ingest_workbooks(spark, awkward_dir, str(tmp_path)).collect()
    ) == [
        (0, 2, "mandate", "007", "W1", NOON, 300_000.0),
        (0, 4, "mandate", "007", "W2", NOON, 10.0),
        (0, 5, "mandate", "001", None, NOON, 10.0),
        (1, 1, "mandate", "h", None, NOON, 5.0),
        (1, 2, "mandate", "h", None, NOON, 5.0),
        (3, 1, "login", "U1", None, None, None),
        (3, 3, "login", None, None, None, None),
        (4, 3, "fd", "007", None, None, 500.0),
        (4, 5, "fd", "007", None, None, 500.0),
        (4, 6, "fd", "008", None, None, None),
    ]
    row_counts = {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("rejected_workbooks", "upload_quality_report")
    }
    assert row_counts == {"rejected_workbooks": 8, "upload_quality_report": 93}


def test_ingests_workbooks_from_directory(spark, tmp_path):
    files = {
        "Login 1.xlsx": workbook([["usr_id"], ["U1"]]),
        "fd/march.XLSX": b"broken",
        "notes.txt": b"no workbook",
    }
    (tmp_path / "in" / "fd").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    ingested_df = uploads.ingest_workbooks(
        spark, str(tmp_path), f"{tmp_path}/out", xlsx_dir=f"{tmp_path}/in"
    )
    assert ingested_df.select("dataset", "entity_id").collect() == [("login", "U1")]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_workbooks")
    assert rejected_df.select("file_name", "reason").collect() == [
        ("march.XLSX", "UNREADABLE")
    ]


def test_end_to_end_analysis_generates_production_alerts_and_csv(
    spark, awkward_dir, tmp_path
):
    summary = uploads.analyse_workbooks(
        spark, awkward_dir, str(tmp_path), export_csv=True
    ).collect()
    assert {
        ("ingest_logins", 2, None),
        ("ingest_deposits", 3, None),
        ("production_alerts", 5, 3),
    } <= set(summary)
    assert (
        uploads.analyse_workbooks(spark, awkward_dir, str(tmp_path)).collect()
        == summary
    )
    [run_dir] = tmp_path.glob("run-*")
    exported_df = spark.read.csv(
        f"{run_dir}/csv/production_alerts", header=True
    ).select("transactionid", "total_fd_amount")
    assert dict(exported_df.collect()) == {
        "W1": "1000.0",
        "W2": "1000.0",
        None: "0.0",
        "1:1": "0.0",
        "1:2": "0.0",
    }


def test_upload_without_transaction_ids_uses_row_positions(spark, awkward_dir):
    scored_df = uploads.score_each_upload(spark, awkward_dir).filter("workbook_id = 1")
    assert sorted(scored_df.select("transactionid", "risk_score").collect()) == [
        ("0", 0),
        ("1", 3),
    ]


def test_infers_column_roles_from_values_when_headers_are_unknown(spark, tmp_path):
    rng, files, expected = random.Random(5), [], set()
    for workbook_id in range(20):
        records = []
        for row_no in range(25):
            event_time = NOON + timedelta(seconds=rng.randrange(10**7))
            role_values = {
                "account": f"{rng.randrange(10**12):012d}",
                "time": event_time,
                "amount": f"₹{rng.randrange(500, 90_000):,}",
            }
            distractor_values = {
                "counter": 2 * 10**10 + row_no,
                "due": str(event_time.date()),
                "received": f"{event_time}.123",
            }
            distractor_values |= {
                "branch": rng.randrange(7_000, 7_040),
                "mobile": rng.choice([None, None, "5550000123"]),
            }
            records.append(role_values | distractor_values)
        columns = rng.sample(list(records[0]), k=len(records[0]))
        rows = [
            ["Export"],
            [f"Column {n}" for n in range(len(columns))],
            *[[row[name] for name in columns] for row in records],
        ]
        files.append((rng.choice(["mandate", "fd", None]), workbook(rows)))
        expected |= {
            (workbook_id, 1, role, columns.index(role), "values")
            for role in ("account", "time", "amount")
        }
    detected_df = uploads.detect_unknown_schemas(spark, write_input(tmp_path, files))
    assert (
        set(
            detected_df.select(
                "workbook_id", "header_row", "role", "col_no", "found_by"
            ).collect()
        )
        == expected
    )


def test_matches_known_headers_and_skips_low_confidence_columns(spark, tmp_path):
    rows = [
        ["Colltnamt", "Remark", "Tblid"],
        ["junk", "hello", "730000000001"],
        ["junk", "there", "110000000002"],
    ]
    detected_df = uploads.detect_unknown_schemas(
        spark, write_input(tmp_path, [("mandate", workbook(rows))])
    )
    assert detected_df.select("role", "raw_name", "found_by").collect() == [
        ("amount", "Colltnamt", "header")
    ]


def test_rejected_listings_are_saved_with_reason(spark, awkward_dir, tmp_path):
    ingest_deposit_reports(spark, awkward_dir, str(tmp_path))
    reasons = {
        row["report_id"]: row["reason"]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/rejected_listings"))
    }
    assert reasons == {
        2: "NO_HEADER",
        3: "DUPLICATE_COLUMN",
        4: "MISSING_COLUMNS",
        5: "MISSING_COLUMNS",
    }
    assert {"roi", "mab", "account_id"} <= set(
        spark.read.parquet(f"{tmp_path}/listed_deposits").columns
    )
