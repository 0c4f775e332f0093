"""Type casting and deduplication for the three bank tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from riskweave.functions.parsing import parse_amount, parse_number, parse_time
from riskweave.functions.text import strip
from riskweave.operators.columns import bind_columns, existing_columns, select_existing
from riskweave.operators.parcels import (
    ROW_LOCATOR,
    join_on_row_locator,
    with_row_locator,
)
from riskweave.operators.skew import salted_lookup_join
from riskweave.sources.schemas import ACCOUNT_LINKS, DEPOSITS, LOGINS, MANDATES
from riskweave.sources.storage import materialize

# The columns that identify and describe a transaction in every result.
TRANSACTION_COLUMNS = ("tblid", "transactionid", "account_id", "credttm", "colltnamt")


def normalize_ids(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given id columns to trimmed strings, skipping missing ones. Leading zeros and nulls are preserved."""
    return rows.withColumns(
        {name: strip(name) for name in existing_columns(rows, columns)}
    )


def drop_incomplete(
    rows: DataFrame, columns: Sequence[str] = MANDATES.required
) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.dropna(subset=list(columns))


def dedupe_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    complete: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key among rows with no nulls in the ``complete`` columns. Null keys compare equal.

    Spark reduces each input partition to one row per key before the shuffle, so heavily duplicated keys don't cause
    skew. Incomplete rows sort last and are dropped afterwards, because filtering first would parse every value twice.
    """
    if complete:
        order_by = [reduce(or_, map(isnull, complete)), *order_by]
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    deduped = (
        rows.withColumn("_copy", row_number().over(window_spec))
        .filter("_copy = 1")
        .drop("_copy")
    )
    return drop_incomplete(deduped, complete) if complete else deduped


def sort_table(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort for export, nulls last. A tiebreaker lets Spark spread a hot key across multiple files."""
    tiebreaker = col("tblid") if "tblid" in rows.columns else xxhash64(*rows.columns)
    return rows.orderBy(
        *[asc_nulls_last(name) for name in existing_columns(rows, keys)], tiebreaker
    )


def bind_mandates(raw: DataFrame) -> DataFrame:
    """Standardise the column names of raw mandates.

    A ``Workspace`` generates ``tblid`` for files that lack it. Other tables without it get ids in current row order.
    """
    rows = bind_columns(raw, MANDATES)
    return (
        rows
        if "tblid" in rows.columns
        else rows.withColumn("tblid", monotonically_increasing_id())
    )


def cast_mandates(mandates: DataFrame) -> DataFrame:
    """Trim the account and user ids, and parse the timestamp and amount. Invalid values become null."""
    rows = normalize_ids(mandates, ["account_id", "usr_id"])
    return rows.withColumns(
        {"credttm": parse_time("credttm"), "colltnamt": parse_amount("colltnamt")}
    )


def defect() -> Column:
    """Return the rejection reason for a typed mandate, or null if it is valid."""
    return (
        when(isnull("account_id"), "NO_ACCOUNT")
        .when(isnull("credttm"), "BAD_TIME")
        .when(isnull("colltnamt"), "BAD_AMOUNT")
    )


def first_of_each_transaction(
    mandates: DataFrame, complete: Sequence[str] = MANDATES.required
) -> DataFrame:
    """Keep the first complete row per transaction. Without a ``transactionid`` column, deduplicate on ``tblid``."""
    key = "transactionid" if "transactionid" in mandates.columns else "tblid"
    return dedupe_by_key(mandates, [key], ["tblid"], complete)


def whole_first_of_each_transaction(
    mandates: DataFrame, complete: Sequence[str] = MANDATES.required
) -> DataFrame:
    """Apply ``first_of_each_transaction`` to a stored table when all columns are needed, sorting only the keys."""
    with_locator = with_row_locator(mandates)
    keys = select_existing(
        with_locator, ["transactionid", "tblid", *ROW_LOCATOR, *complete]
    )
    not_null_flags = {name: when(isnotnull(name), True) for name in complete}
    return join_on_row_locator(
        with_locator,
        first_of_each_transaction(keys.withColumns(not_null_flags), complete).select(
            *ROW_LOCATOR
        ),
    )


def clean_mandates(raw: DataFrame, whole: bool = False) -> DataFrame:
    """Return one typed row per transaction: the first with a valid account, timestamp and amount.

    Setting ``whole`` returns the same rows, with less shuffling when all columns are used downstream.
    """
    deduplicate = (
        whole_first_of_each_transaction if whole else first_of_each_transaction
    )
    return deduplicate(cast_mandates(bind_mandates(raw)))


def rejected_mandates(raw: DataFrame) -> DataFrame:
    """Return the rows ``clean_mandates`` drops, as raw text with a reason, for reconciling input and output."""
    raw_columns = [
        "transactionid",
        col("account_id").alias("dbtr_accno"),
        "credttm",
        "colltnamt",
    ]
    row_counts = (
        bind_mandates(raw).groupBy(*TRANSACTION_COLUMNS).agg(count("*").alias("copies"))
    )
    # Wrap the transaction id in a struct to make the join null-safe.
    classified = cast_mandates(
        row_counts.withColumn("raw", struct(*raw_columns))
    ).select(
        "tblid",
        "raw",
        "copies",
        struct("transactionid").alias("key"),
        defect().alias("defect"),
    )
    classified = materialize(classified)
    is_valid = isnull("defect")
    retained_ids = (
        classified.filter(is_valid).groupBy("key").agg(F.min("tblid").alias("survivor"))
    )
    is_retained = is_valid & (col("tblid") == col("survivor"))
    rejected = salted_lookup_join(classified, retained_ids, ["key"]).select(
        "tblid",
        "raw.*",
        coalesce(
            "defect", when(is_retained, "REPEATED_ROW").otherwise("REPEATED_ID")
        ).alias("reason"),
        (col("copies") - is_retained.cast("int")).alias("rejected_rows"),
        when(is_valid, col("survivor")).alias("kept_tblid"),
    )
    return rejected.filter("rejected_rows > 0")


def clean_logins(raw: DataFrame) -> DataFrame:
    """Trim user ids and return the distinct login records."""
    return normalize_ids(bind_columns(raw, LOGINS), ["usr_id"]).distinct()


def cast_deposits(deposits: DataFrame) -> DataFrame:
    """Trim the account id and parse the principal as a plain number, without removing currency formatting."""
    return normalize_ids(deposits, ["account_id"]).withColumn(
        "fd_amount", parse_number("fd_amount")
    )


def clean_deposits(raw: DataFrame) -> DataFrame:
    """Cast and deduplicate deposits. Rows with a null account or amount are kept."""
    return cast_deposits(bind_columns(raw, DEPOSITS)).distinct()


def clean_links(raw: DataFrame) -> DataFrame:
    """Return the distinct pairs of trimmed login user id and account id. Either may be null."""
    id_columns = ["usr_id", "account_id"]
    return (
        normalize_ids(bind_columns(raw, ACCOUNT_LINKS), id_columns)
        .select(*id_columns)
        .distinct()
    )
