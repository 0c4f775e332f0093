"""Parse sheets with varying banner rows, column order and header spelling into tables.

A sheet table has a ``key`` column identifying the sheet, a ``row_no`` and that row's ``cells``. Headers are detected
by aggregation and joined back to the rows, so a sheet is never collected into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    col,
    collect_set,
    count_if,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from riskweave.functions.numeric import zero_if_null
from riskweave.functions.parsing import parse_number, parse_time
from riskweave.functions.text import standard_name_of, strip, trim
from riskweave.operators.cleaning import cast_deposits
from riskweave.operators.skew import salted_lookup_join
from riskweave.sources.schemas import DEPOSITS, TIMESTAMP_TYPE, Feed

# Text that identifies a deposit listing's header, and the number of leading rows to search for it.
HEADER_MARKERS = ("fd amount", "fd a c no")
HEADER_SEARCH_ROWS = 30
# JSON column holding a record's values from columns that its feed doesn't declare.
OTHER_COLUMNS = "other_columns"


def is_in_header_search_range() -> Column:
    """Return whether a row is within the first ``HEADER_SEARCH_ROWS`` rows of its sheet."""
    return col("row_no").between(0, HEADER_SEARCH_ROWS - 1)


def is_deposit_header() -> Column:
    """Return whether a row is a candidate header for a deposit listing."""
    return is_in_header_search_range() & exists(
        "cells", lambda cell: lower(cell).rlike("|".join(HEADER_MARKERS))
    )


def first_matching_row(condition: Column) -> Column:
    """Return an aggregate for the (header_row, header) of a sheet's first row that matches ``condition``."""
    return F.min(
        when(
            condition,
            struct(col("row_no").alias("header_row"), col("cells").alias("header")),
        )
    )


def detect_header(rows: DataFrame, key: str) -> DataFrame:
    """Return each deposit listing's ``header_row`` and ``rows_below`` count; both are null if it has no header."""
    sheet_stats = rows.groupBy(key).agg(
        F.min(when(is_deposit_header(), col("row_no"))).alias("header_row"),
        collect_set(when(is_in_header_search_range(), col("row_no"))).alias("top_rows"),
        count_if(col("row_no") >= HEADER_SEARCH_ROWS).alias("lower_rows"),
    )
    data_row_count = size(
        F.filter("top_rows", lambda row_no: row_no > col("header_row"))
    ) + col("lower_rows")
    return sheet_stats.select(
        key,
        "header_row",
        when(isnotnull("header_row"), data_row_count).alias("rows_below"),
    )


def validate_headers(
    headers: DataFrame, account_names: Column, required_names: Column
) -> DataFrame:
    """Validate each sheet's ``header`` against arrays of accepted account column names and required column names.

    Adds the standardised column ``names``, the ``account_column``, the ``fields`` (``names`` with the account column
    renamed to ``account_id``), the ``missing_columns`` and a ``status``: NO_HEADER, DUPLICATE_COLUMN,
    MISSING_COLUMNS or OK.
    """
    names = col("names")
    account_column = col("account_column")
    non_null_names = array_compact(names)
    status = (
        when(isnull("header"), "NO_HEADER")
        .when(
            size(non_null_names) != size(array_distinct(non_null_names)),
            "DUPLICATE_COLUMN",
        )
        .when(col("missing_columns") != "", "MISSING_COLUMNS")
        .otherwise("OK")
    )
    return (
        headers.withColumn("names", transform("header", standard_name_of))
        .withColumn(
            "account_column",
            get(F.filter(account_names, lambda name: array_contains(names, name)), 0),
        )
        .withColumn(
            "fields",
            transform(
                names,
                lambda name: when(name == account_column, "account_id").otherwise(name),
            ),
        )
        .withColumn(
            "missing_columns", array_join(array_except(required_names, "fields"), ",")
        )
        .withColumn("status", status)
    )


def get_deposit_headers(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per deposit listing, with its header and the columns added by ``validate_headers``."""
    headers = (
        rows.groupBy(key)
        .agg(first_matching_row(is_deposit_header()).alias("found"))
        .select(key, "found.*")
    )
    return validate_headers(
        headers, lit(list(DEPOSITS.account_names)), lit(list(DEPOSITS.required))
    )


def get_header_columns(headers: DataFrame, key: str) -> DataFrame:
    """Return one row per named header cell, with its raw and standardised names and its duplicate and account flags."""
    name = col("column_name")
    named_columns = headers.select(
        "*", posexplode("names").alias("col_no", "column_name")
    ).filter(name.isNotNull())
    return named_columns.select(
        key,
        "col_no",
        get("header", "col_no").alias("raw_name"),
        name,
        (size(F.filter("names", lambda other: other == name)) > 1).alias(
            "is_duplicate"
        ),
        name.eqNullSafe(col("account_column")).alias("is_account"),
    )


def get_data_rows(
    rows: DataFrame, headers: DataFrame, key: str, busy: Sequence[int] | None = None
) -> DataFrame:
    """Return the rows below each ``header_row``, joined to ``headers``. Pass skewed key hashes as ``busy`` if known."""
    return salted_lookup_join(
        rows.select(key, "row_no", "cells"), headers, [key], "inner", busy
    ).filter("row_no > header_row")


def get_data_cells(rows: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Explode the rows below the header into one (row_no, col_no, trimmed ``value``) row per non-blank cell."""
    data_rows = get_data_rows(rows, headers.select(key, "header_row"), key)
    values = data_rows.select(
        key, "row_no", posexplode(transform("cells", trim)).alias("col_no", "value")
    )
    return values.filter("value != ''")


def read_below_header(
    rows: DataFrame,
    headers: DataFrame,
    key: str,
    feed: Feed,
    passthrough_columns: Sequence[str] = (),
    excluded_columns: Sequence[str] = (),
    busy: Sequence[int] | None = None,
) -> DataFrame:
    """Extract records from sheets with status OK, returning the feed's columns as strings plus ``OTHER_COLUMNS``.

    Empty cells and missing columns become null, and rows with no value in any named column are dropped.
    ``passthrough_columns`` are copied from ``headers``, and ``excluded_columns`` are omitted from ``OTHER_COLUMNS``.
    """
    declared_columns = list(feed.clean_types)
    column_indices = transform(
        lit(declared_columns),
        lambda name: (array_position("fields", name) - 1).cast("int"),
    )
    extra_columns = array_sort(
        array_except(
            array_compact("fields"), lit([*declared_columns, *excluded_columns])
        )
    )
    layouts = headers.filter("status = 'OK'").select(
        key,
        *passthrough_columns,
        "header_row",
        "fields",
        column_indices.alias("places"),
        extra_columns.alias("others"),
    )
    has_value = "exists(zip_with(fields, cells, (name, cell) -> name is not null and cell != ''), filled -> filled)"
    extra_values = """map_filter(
        map_from_arrays(others, transform(others, name -> get(cells, int(array_position(fields, name)) - 1))),
        (name, cell) -> cell != '')"""
    return (
        get_data_rows(rows, layouts, key, busy)
        .filter(has_value)
        .selectExpr(
            key,
            "row_no",
            *passthrough_columns,
            *[
                f"nullif(get(cells, places[{index}]), '') as {name}"
                for index, name in enumerate(declared_columns)
            ],
            f"if(size(others) = 0, null, nullif(to_json({extra_values}), '{{}}')) as {OTHER_COLUMNS}",
        )
    )


def deduplicate_records(
    records: DataFrame, lineage_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate records that differ only in ``lineage_columns``, keeping the first when ordered by those columns."""
    data_columns = [name for name in records.columns if name not in lineage_columns]
    return (
        records.groupBy(*data_columns)
        .agg(F.min(struct(*lineage_columns)).alias("_first"))
        .select("_first.*", *data_columns)
    )


def cast_to_declared_types(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's non-string columns to their declared types. Invalid values become null."""
    return records.withColumns(
        {
            name: (
                parse_time(name)
                if data_type == TIMESTAMP_TYPE
                else strip(name).try_cast(data_type)
            )
            for name, data_type in feed.other_types.items()
        }
    )


def load_deposit_listings(rows: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Return typed deposit records from all listings with a valid header, deduplicated within each listing."""
    deposits = cast_deposits(read_below_header(rows, headers, key, DEPOSITS))
    return cast_to_declared_types(
        deduplicate_records(deposits, ["row_no"]), DEPOSITS
    ).select(*deposits.columns)


def infer_column_types(rows: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Infer, for each sheet's named columns, the narrowest type that fits all values without losing leading zeros."""
    value = col("value")
    counts = {
        "value_count": F.count("*"),
        "number_count": F.count(parse_number(value)),
        "time_count": F.count(parse_time(value)),
        "whole_count": count_if(value.rlike(r"^[+-]?\d{1,18}\z")),
        "zero_led_count": count_if(value.rlike(r"^0\d+\z")),
    }
    column_stats = get_data_cells(rows, headers, key).groupBy(key, "col_no")
    column_stats = column_stats.agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    columns = get_header_columns(headers, key).join(
        column_stats, [key, "col_no"], "left"
    )
    value_count = col("value_count")
    inferred_type = (
        when(value_count == 0, "empty")
        .when(col("zero_led_count") > 0, "string")
        .when(col("whole_count") == value_count, "bigint")
        .when(col("number_count") == value_count, "double")
        .when(col("time_count") == value_count, "timestamp")
        .otherwise("string")
    )
    return columns.withColumns({name: zero_if_null(name) for name in counts}).select(
        key,
        "col_no",
        "column_name",
        "value_count",
        "number_count",
        "time_count",
        inferred_type.alias("inferred_type"),
    )
