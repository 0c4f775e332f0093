"""Validate, load and score uploaded workbooks. ``rows`` is always the materialized output of ``read_sheet_rows``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from riskweave.config import Policy
from riskweave.functions.text import serial_id
from riskweave.operators import cleaning, features, scoring, sheets
from riskweave.operators.sequences import with_position, with_position_in_group
from riskweave.sources.schemas import (
    ACCOUNT_LINKS,
    BANK_FEEDS,
    DEPOSITS,
    LOGINS,
    MANDATES,
    Feed,
)
from riskweave.sources.storage import materialize

KEY = "workbook_id"
LINEAGE_COLUMNS = (KEY, "row_no")
VALIDATION_COLUMNS = (
    KEY,
    "dataset",
    "status",
    "header_row",
    "account_column",
    "missing_columns",
)


def validate(rows: DataFrame) -> DataFrame:
    """Return one row per workbook with its status: UNKNOWN_DATASET, UNREADABLE or that of ``sheets.validate_headers``.

    Deposit sheets may have banner rows above the header. In all other sheets, the header is the first row.
    """
    allows_banner = col("dataset") == DEPOSITS.dataset
    is_header = when(allows_banner, sheets.is_deposit_header()).otherwise(
        col("row_no") == 0
    )
    workbooks = rows.filter(isnull("row_no") | is_header).groupBy(
        KEY, "dataset", "readable"
    )
    workbooks = workbooks.agg(
        sheets.first_matching_row(isnotnull("row_no")).alias("found")
    )

    is_known_dataset = coalesce(
        col("dataset").isin([feed.dataset for feed in BANK_FEEDS]), lit(False)
    )
    empty_header = when(
        ~allows_banner,
        expr("struct(0 as header_row, cast(array() as array<string>) as header)"),
    )
    header_struct = when(
        is_known_dataset & col("readable"), coalesce("found", empty_header)
    )
    headers = workbooks.withColumn("found", header_struct).select(
        KEY, "dataset", "readable", "found.*"
    )
    validated = sheets.validate_headers(
        headers,
        _column_names_for_dataset(lambda feed: feed.account_names),
        _column_names_for_dataset(lambda feed: feed.required),
    )
    status = (
        when(~is_known_dataset, "UNKNOWN_DATASET")
        .when(~col("readable"), "UNREADABLE")
        .otherwise(col("status"))
    )
    return validated.withColumn("status", status)


def get_rejected_workbooks(validation: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with the rejection reason but no cell contents."""
    return validation.filter("status != 'OK'").selectExpr(
        KEY, "status as reason", "missing_columns"
    )


def records(
    rows: DataFrame,
    validation: DataFrame,
    feed: Feed,
    carry: Sequence[str] = (),
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Read the records from a feed's valid workbooks as strings.

    No skew handling is needed, because the file format limits a sheet to about a million rows.
    """
    headers = validation.filter(col("dataset") == feed.dataset).withColumn(
        "has_ids", _has_transaction_ids()
    )
    return sheets.read_below_header(rows, headers, KEY, feed, carry, hidden, busy=())


def deduplicate_transactions(
    typed_df: DataFrame,
    complete: Sequence[str] = MANDATES.required,
    each_alone: bool = False,
) -> DataFrame:
    """Keep the first complete record per transaction, across all workbooks or per workbook if ``each_alone`` is set.

    ``has_ids`` indicates whether a workbook has a transaction id column. If not, its records are all treated as unique.
    """
    keyed_df = typed_df.withColumn(
        "_own_key", when(~col("has_ids"), struct(*LINEAGE_COLUMNS))
    )
    dedup_keys = ["transactionid", "_own_key", *([KEY] if each_alone else [])]
    return cleaning.dedupe_by_key(keyed_df, dedup_keys, LINEAGE_COLUMNS, complete).drop(
        "_own_key"
    )


def clean_mandates(
    rows: DataFrame, validation: DataFrame, each_alone: bool = False
) -> DataFrame:
    """Read and cast the records from the mandate workbooks, then apply ``deduplicate_transactions``."""
    typed_df = cleaning.cast_mandates(
        records(rows, validation, MANDATES, carry=["has_ids"])
    )
    return deduplicate_transactions(typed_df, each_alone=each_alone)


def build_clean_tables(rows: DataFrame, validation: DataFrame) -> dict[Feed, DataFrame]:
    """Build clean login, mandate and deposit tables from all valid workbooks.

    Deduplication keeps the record from the earliest upload.
    """
    logins = cleaning.normalize_ids(records(rows, validation, LOGINS), ["usr_id"])
    deposits = cleaning.cast_deposits(records(rows, validation, DEPOSITS))
    tables = {
        LOGINS: sheets.deduplicate_records(logins, LINEAGE_COLUMNS),
        MANDATES: clean_mandates(rows, validation),
        DEPOSITS: sheets.deduplicate_records(deposits, LINEAGE_COLUMNS),
    }
    return {
        feed: sheets.cast_to_declared_types(table, feed)
        for feed, table in tables.items()
    }


def list_loaded_records(tables: dict[Feed, DataFrame]) -> DataFrame:
    """Union the tables from ``build_clean_tables``, listing each record's lineage, user or account id, and amount."""

    def select_feed_columns(feed: Feed, *columns: str) -> DataFrame:
        return tables[feed].selectExpr(
            *LINEAGE_COLUMNS, f"'{feed.dataset}' as dataset", *columns
        )

    return (
        select_feed_columns(
            MANDATES,
            "account_id as entity_id",
            "transactionid",
            "credttm",
            "colltnamt as amount",
        )
        .unionByName(
            select_feed_columns(
                DEPOSITS, "account_id as entity_id", "fd_amount as amount"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            select_feed_columns(LOGINS, "usr_id as entity_id"), allowMissingColumns=True
        )
    )


def as_raw_tables(tables: dict[Feed, DataFrame]) -> dict[Feed, DataFrame]:
    """Convert the materialized output of ``build_clean_tables`` into input tables for the other jobs.

    Mandates are numbered in upload order. If a workbook has no transaction ids, they are derived from the lineage
    columns. Uploads include no link table, so each user is linked to the accounts they submitted mandates for.
    """
    transaction_id = when(col("has_ids"), col("transactionid")).otherwise(
        concat_ws(":", *LINEAGE_COLUMNS)
    )
    mandates = with_position(tables[MANDATES], LINEAGE_COLUMNS, "tblid").withColumn(
        "transactionid", transaction_id
    )
    inputs = {
        feed: df.drop(*LINEAGE_COLUMNS, "has_ids")
        for feed, df in (tables | {MANDATES: mandates}).items()
    }
    return inputs | {
        ACCOUNT_LINKS: tables[MANDATES]
        .select("usr_id", "account_id")
        .dropna()
        .distinct()
    }


def score_each_workbook(
    rows: DataFrame, validation: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Score transactions and assign alert ids independently for each mandate workbook, in a single job."""
    transaction_columns = ["account_id", "credttm", "colltnamt"]
    mandates = clean_mandates(rows, validation, each_alone=True)
    mandates = materialize(
        mandates.select(
            *LINEAGE_COLUMNS, "has_ids", "transactionid", *transaction_columns
        )
    )
    histories = features.AccountHistories(
        mandates, keys=(KEY, "account_id"), tie="row_no"
    )
    scored = scoring.score(features.rule_features(histories, policy.limits), policy)
    trigger_rules = scoring.trigger_rules(scored).alias("trigger_rules")
    alerts = scored.select(*mandates.columns, trigger_rules, *scoring.DECISION_COLUMNS)
    numbered_alerts = with_position_in_group(
        materialize(alerts), [KEY], ["account_id", "credttm", "row_no"], "position"
    )
    transaction_id = when(col("has_ids"), col("transactionid")).otherwise(
        col("position").cast("string")
    )
    return numbered_alerts.select(
        *LINEAGE_COLUMNS,
        serial_id("ALERT", "position").alias("alert_id"),
        transaction_id.alias("transactionid"),
        *transaction_columns,
        "trigger_rules",
        *scoring.DECISION_COLUMNS,
    )


def _has_transaction_ids() -> Column:
    return array_position("fields", "transactionid") > 0


def _column_names_for_dataset(get_names: Callable[[Feed], Sequence[str]]) -> Column:
    """Return an array column of ``get_names(feed)`` for the feed matching each row's ``dataset``."""
    branches = [
        when(
            col("dataset") == feed.dataset,
            lit(list(get_names(feed))).cast("array<string>"),
        )
        for feed in BANK_FEEDS
    ]
    return coalesce(*branches)
