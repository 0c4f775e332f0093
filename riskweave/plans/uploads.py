"""Jobs that process uploaded XLSX files from the ``workbooks`` table, or from ``xlsx_dir`` if it is given."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskweave.config import Policy
from riskweave.operators import private_uploads, quality, schema_detection, uploads
from riskweave.operators.skew import spread
from riskweave.plans.full_run import INPUTS, full_analysis_run
from riskweave.session import run_concurrently
from riskweave.sources import workbooks
from riskweave.sources.schemas import (
    BANK_FEEDS,
    DEPOSITS,
    LOGINS,
    MANDATES,
    WORKBOOKS,
    Feed,
)
from riskweave.sources.storage import fingerprint, materialize, scratch_scope
from riskweave.sources.workspace import Workspace

PRIVATE_SUMMARY = "private_upload_summary"


def read_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Read the first sheet of every upload into one table of cells, and save the list of unreadable files."""
    workspace = Workspace(spark, input_dir, output_dir)
    files_df = _read_workbook_files(workspace, xlsx_dir)
    rows_df = materialize(_parse_sheet_rows(files_df))
    workspace.save(
        "unreadable_workbooks",
        _with_file_name(rows_df.filter("not readable").select(uploads.KEY), files_df),
    )
    return workbooks.cells(rows_df)


def validate_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Validate that each upload is readable and has a known dataset, a header and each required column exactly once."""
    rows_df = _parse_sheet_rows(
        _read_workbook_files(Workspace(spark, input_dir, output_dir), xlsx_dir)
    )
    return uploads.validate(rows_df).select(*uploads.VALIDATION_COLUMNS)


def ingest_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Load the valid uploads into clean login, mandate and deposit tables, and return the list of loaded records.

    A data quality report for the three tables and the list of rejected files are also saved.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    clean_tables = _load_clean_tables(workspace, xlsx_dir)
    report_df = quality.quality_report(
        {
            feed.dataset: df.select(*feed.clean_types)
            for feed, df in clean_tables.items()
        }
    )
    workspace.save("upload_quality_report", report_df)
    return uploads.list_loaded_records(clean_tables)


def privacy_clean_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    xlsx_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the valid uploads into clean tables without secrets or plaintext account numbers, and list their records.

    Records with invalid amounts are quarantined. If ``strict`` is set, they fail the job before anything is saved.
    """
    return private_uploads.loaded_records(
        load_sanitized_tables(Workspace(spark, input_dir, output_dir), xlsx_dir, strict)
    )


def analyse_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    xlsx_dir: str | None = None,
    policy: Policy = Policy(),
    export_csv: bool = False,
) -> DataFrame:
    """Run the pipeline from XLSX files to production alerts on all uploads, and summarize each stage's output.

    Tables are staged in a subfolder keyed by the input fingerprint, so this job resumes like ``full_analysis_run``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    digest = fingerprint(spark, [xlsx_dir or workspace.input_path(WORKBOOKS)])
    staging = Workspace(spark, input_dir, workspace.path(f"uploads-{digest}"))
    missing_feeds = [
        feed for feed in INPUTS if not staging.has(f"{feed.table}.parquet")
    ]
    if missing_feeds:
        raw_tables = uploads.as_raw_tables(_load_clean_tables(staging, xlsx_dir))
        run_concurrently(
            spark,
            *[
                partial(staging.save, f"{feed.table}.parquet", raw_tables[feed])
                for feed in missing_feeds
            ],
        )
    return full_analysis_run(
        spark,
        staging.output_dir,
        workspace.output_dir,
        policy=policy,
        export_csv=export_csv,
    )


def score_each_upload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    xlsx_dir: str | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Score each uploaded mandate workbook independently into a ledger. Logins and transaction IDs are not required."""
    files_df = _read_workbook_files(Workspace(spark, input_dir, output_dir), xlsx_dir)
    return uploads.score_each_workbook(
        *_parse_and_validate(files_df.filter("dataset = 'mandate'")), policy
    )


def detect_unknown_schemas(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    xlsx_dir: str | None = None,
) -> DataFrame:
    """Infer the account, time and amount columns from cell values for uploads with unrecognized headers."""
    files_df = _read_workbook_files(Workspace(spark, input_dir, output_dir), xlsx_dir)
    return schema_detection.detect_roles(*_parse_and_validate(files_df))


def sanitized_table_name(feed: Feed) -> str:
    """Return the name under which ``load_sanitized_tables`` saves a feed's sanitized table."""
    return f"private_uploaded_{feed.table}"


def load_sanitized_tables(
    workspace: Workspace, xlsx_dir: str | None, strict: bool
) -> dict[Feed, DataFrame]:
    """Save and return the three sanitized tables. The ``PRIVATE_SUMMARY`` table is saved last.

    Files are parsed twice, once for headers and once for records, because their raw cells must not be persisted.
    """
    spark = workspace.spark
    files_df = _read_workbook_files(workspace, xlsx_dir)

    def load_redacted(validation_df: DataFrame, feed: Feed) -> DataFrame:
        rows_df = _parse_sheet_rows(
            files_df.filter(files_df["dataset"] == feed.dataset)
        )
        return materialize(private_uploads.redact_records(rows_df, validation_df, feed))

    with scratch_scope():
        validation_df = materialize(
            private_uploads.validate(_parse_sheet_rows(files_df))
        )
        logins_df, mandates_df, deposits_df = run_concurrently(
            spark, *[partial(load_redacted, validation_df, feed) for feed in BANK_FEEDS]
        )
        screening_results = {
            MANDATES: private_uploads.clean_mandates(mandates_df),
            DEPOSITS: private_uploads.clean_deposits(deposits_df),
        }
        outputs = {
            "rejected_workbooks": _with_file_name(
                uploads.get_rejected_workbooks(validation_df), files_df
            )
        }
        outputs[sanitized_table_name(LOGINS)] = private_uploads.clean_logins(logins_df)
        for feed, result in screening_results.items():
            if strict:
                result.require_no_junk(feed.table)
            outputs |= {
                sanitized_table_name(feed): result.clean,
                f"{sanitized_table_name(feed)}_quarantine": result.quarantine,
            }
        saved_tables = dict(
            zip(
                outputs,
                run_concurrently(
                    spark, *[partial(workspace.save, *item) for item in outputs.items()]
                ),
            )
        )
    sanitized_tables = {
        feed: saved_tables[sanitized_table_name(feed)] for feed in BANK_FEEDS
    }
    summary_df = quality.validation_summary(
        {feed.dataset: df for feed, df in sanitized_tables.items()}, [MANDATES.dataset]
    )
    workspace.save(PRIVATE_SUMMARY, summary_df)
    return sanitized_tables


def _load_clean_tables(
    workspace: Workspace, xlsx_dir: str | None
) -> dict[Feed, DataFrame]:
    """Save and return the three clean tables, and save the list of rejected files."""
    files_df = _read_workbook_files(workspace, xlsx_dir)
    with scratch_scope():
        rows_df, validation_df = _parse_and_validate(files_df)
        rejected_df = uploads.get_rejected_workbooks(validation_df)
        clean_tables = uploads.build_clean_tables(rows_df, validation_df)
        _, *saved_tables = run_concurrently(
            workspace.spark,
            partial(
                workspace.save,
                "rejected_workbooks",
                _with_file_name(rejected_df, files_df),
            ),
            *[
                partial(workspace.save, f"uploaded_{feed.table}", df)
                for feed, df in clean_tables.items()
            ],
        )
    return dict(zip(clean_tables, saved_tables))


def _read_workbook_files(workspace: Workspace, xlsx_dir: str | None) -> DataFrame:
    return (
        workbooks.read_workbook_folder(workspace.spark, xlsx_dir)
        if xlsx_dir
        else workspace.raw(WORKBOOKS)
    )


def _parse_sheet_rows(files_df: DataFrame) -> DataFrame:
    return workbooks.read_sheet_rows(spread(files_df, uploads.KEY))


def _parse_and_validate(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows_df = materialize(_parse_sheet_rows(files_df))
    return rows_df, materialize(uploads.validate(rows_df))


def _with_file_name(df: DataFrame, files_df: DataFrame) -> DataFrame:
    return files_df.select(uploads.KEY, "file_name").join(df, uploads.KEY)
