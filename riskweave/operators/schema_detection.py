"""Infer which columns of an upload hold the account, time and amount by profiling their values.

Each column gets a confidence between 0 and 1 for each role: the fraction of the sheet's rows whose value has the
expected format, penalised when the column resembles a common false positive. These are row counters and customer
numbers for accounts, due dates and receipt timestamps for times, and codes for amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log10,
    max_by,
    min_by,
    size,
    stddev_pop,
    struct,
    when,
)

from riskweave.functions.numeric import flag, sanitized
from riskweave.functions.parsing import parse_amount, parse_time
from riskweave.functions.text import standard_name_of, strip
from riskweave.operators import sheets
from riskweave.operators.skew import salted_lookup_join
from riskweave.operators.uploads import KEY
from riskweave.sources.schemas import BANK_FEEDS, DEPOSITS, LOGINS, MANDATES
from riskweave.sources.storage import materialize

# Header names that determine a column's role regardless of its values.
ROLE_NAMES = {
    "account": (*MANDATES.account_names, *DEPOSITS.account_names),
    "time": ("credttm", "fd_creation_date"),
    "amount": ("colltnamt", "fd_amount"),
}
MIN_CONFIDENCE = 0.2
# Matches an account number or its SHA-256 hash.
_ACCOUNT_PATTERN = r"^(?:\d{9,18}|[0-9a-f]{64})\z"


def detect_roles(
    rows: DataFrame, validation: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Suggest a column for each role in readable uploads that failed header validation.

    ``found_by`` is 'header' when a known header name determines the role, and 'values' otherwise. Columns with any
    other known name are never suggested. Roles with no column reaching ``min_confidence`` are omitted.
    """
    has_header_error = col("status").isin(
        "MISSING_COLUMNS", "NO_HEADER", "UNKNOWN_DATASET"
    )
    rejected = validation.filter(
        has_header_error & ~col("dataset").eqNullSafe(LOGINS.dataset)
    )
    headers = materialize(_infer_header_rows(rows, rejected))
    role_scores = score_column_roles(rows, headers, known_accounts(rows, validation))

    name = standard_name_of(get("header", "col_no"))
    is_name_match = coalesce(
        *[when(name.isin(*names), role) for role, names in ROLE_NAMES.items()]
    ) == col("role")
    known_names = {
        column for feed in BANK_FEEDS for column in (*feed.types, *feed.account_names)
    }
    is_unmapped = name.isNull() | ~name.isin(*sorted(known_names))
    candidates = role_scores.join(headers, KEY).filter(
        is_name_match | (is_unmapped & (col("confidence") >= min_confidence))
    )
    candidate = struct(
        "col_no",
        get("header", "col_no").alias("raw_name"),
        when(is_name_match, "header").otherwise("values").alias("found_by"),
        when(is_name_match, 1.0).otherwise(col("confidence")).alias("confidence"),
    )
    rank = struct(flag(is_name_match), "confidence", -col("col_no"))
    best_matches = candidates.groupBy(KEY, "dataset", "header_row", "role").agg(
        max_by(candidate, rank).alias("choice")
    )
    return best_matches.select(KEY, "dataset", "header_row", "role", "choice.*")


def known_accounts(rows: DataFrame, validation: DataFrame) -> DataFrame:
    """Return the distinct account numbers, as ``value``, from uploads whose account column was recognised by name."""
    account_index = (
        (array_position("fields", "account_id") - 1).cast("int").alias("place")
    )
    layouts = validation.filter(isnotnull("account_column")).select(
        KEY, "header_row", account_index
    )
    data_rows = sheets.get_data_rows(rows, layouts, KEY)
    return (
        data_rows.select(strip(get("cells", "place")).alias("value"))
        .dropna()
        .distinct()
    )


def score_column_roles(
    rows: DataFrame, headers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the ``confidence`` of each (workbook, col_no, role) from all values below the header."""
    values = materialize(sheets.get_data_cells(rows, headers, KEY))
    value = col("value")
    time = col("time")
    number = col("number")
    parsed = salted_lookup_join(
        values, accounts.withColumn("is_known", lit(True)), ["value"]
    ).withColumns(
        {
            "time": parse_time(value),
            "number": parse_amount(value),
            "is_id": value.rlike(_ACCOUNT_PATTERN),
        }
    )
    amount = when(~col("is_id") & (number > 0), number)
    column_stats = parsed.groupBy(KEY, "col_no").agg(
        F.count("*").alias("filled"),
        count_if("is_id").alias("ids"),
        F.count("is_known").alias("known"),
        stddev_pop(number).alias("spread"),
        avg(length(value)).alias("length"),
        F.count(time).alias("times"),
        count_if(time != time.cast("date")).alias("clock_times"),
        count_if(time.isNotNull() & value.contains(".")).alias("machine_times"),
        F.count(amount).alias("sums"),
        avg(log10(amount)).alias("digits"),
        stddev_pop(log10(amount)).alias("digit_spread"),
    )
    # A sheet has at most 16,384 columns, which bounds the size of each window partition.
    row_count = F.max("filled").over(Window.partitionBy(KEY))

    def divide_by_value_count(name: str) -> Column:
        return col(name) / col("filled")

    # Row counters and serial numbers are tightly clustered, whereas account numbers are widely dispersed or constant.
    dispersion = when(
        col("spread") > 0, log10(divide_by_value_count("spread")) - 3
    ).otherwise(1.0)
    account_factor = (
        _evidence_factor(divide_by_value_count("known"))
        * _evidence_factor(dispersion, 0.3)
        * _evidence_factor((col("length") - 9) / 3, 0.8)
    )
    time_factor = _evidence_factor(
        divide_by_value_count("clock_times")
    ) * _evidence_factor(1 - divide_by_value_count("machine_times"), 0.7)
    amount_factor = _evidence_factor(col("digit_spread") * 10, 0.3) * _evidence_factor(
        col("digits") - 2, 0.3
    )
    weighted_counts = {
        "account": col("ids") * account_factor,
        "time": col("times") * time_factor,
        "amount": col("sums") * amount_factor,
    }
    scored = column_stats.select(
        KEY,
        "col_no",
        *[(count / row_count).alias(role) for role, count in weighted_counts.items()],
    )
    return scored.unpivot([KEY, "col_no"], None, "role", "confidence")


def _evidence_factor(evidence: Column, min_factor: float = 0.5) -> Column:
    """Clamp ``evidence`` to [0, 1] and scale it linearly to a factor between ``min_factor`` and 1."""
    return min_factor + (1 - min_factor) * least(
        greatest(sanitized(evidence), lit(0.0)), lit(1.0)
    )


def _infer_header_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Use each file's first row with the most non-null cells as its header; banners and data rows tend to have gaps."""
    candidates = rows.filter(isnotnull("row_no")).join(
        files.select(KEY), KEY, "left_semi"
    )
    header = struct(col("row_no").alias("header_row"), col("cells").alias("header"))
    best_header = min_by(header, struct(-size(array_compact("cells")), "row_no"))
    return (
        candidates.groupBy(KEY, "dataset")
        .agg(best_header.alias("found"))
        .select(KEY, "dataset", "found.*")
    )
