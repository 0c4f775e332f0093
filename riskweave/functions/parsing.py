"""Strict parsing of timestamps and amounts from strings.

Spark's casts are too permissive for bank data: they accept ``'12d'`` and ``'inf'`` as numbers and ``'2025'`` as a
timestamp. Each parser therefore validates the format before casting. Input in the standard format skips normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, replace, when

from riskweave.functions.text import as_text, trim

# Formatting characters found in amounts: the digit group separator and the rupee sign.
CURRENCY_MARKS = (",", "₹")

_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_NUMBER = r"^\d{1,18}+(?:\.\d++)?\z"
_MISSING_VALUE = r"(?iU)^\s*+(?:nan)?\s*+\z"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_YEAR_FIRST = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY})?\z"
_MONTH_FIRST = rf"^(\d\d)/(\d\d)/(?!0000)(\d{{4}})((?:[ T]{_TIME_OF_DAY})?)\z"


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), column)


def parse_time(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date with an optional time as ``timestamp_ntz``; null if invalid."""
    raw, trimmed = as_text(text), trim(text)
    iso_text = (
        when(raw.rlike(_YEAR_FIRST), raw)
        .when(trimmed.rlike(_YEAR_FIRST), trimmed)
        .when(
            trimmed.rlike(_MONTH_FIRST),
            regexp_replace(trimmed, _MONTH_FIRST, "$3-$1-$2$4"),
        )
    )
    return iso_text.try_cast("timestamp_ntz")


def combine_date_time(date_col: str, time_col: str) -> Column:
    """Combine a date column and an ``HH:mm:ss`` column into a timestamp; null if either is missing or invalid."""
    time_text = trim(time_col)
    timestamp_text = concat(
        col(date_col).try_cast("date").cast("string"), lit(" "), time_text
    )
    return when(time_text.rlike(rf"^{_TIME_OF_DAY}\z"), timestamp_text).try_cast(
        "timestamp_ntz"
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign and exponent; null for anything else, including ``'1,000'``."""
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER), finite_or_null(trimmed.try_cast("double")))


def parse_amount(text: Column | str) -> Column:
    """A number that may be written as money, like ``'₹1,23,456.50'``; else null."""
    raw = as_text(text)
    fast_path = when(raw.rlike(_PLAIN_NUMBER), raw.try_cast("double"))
    return fast_path.otherwise(parse_number(_strip_currency_marks(raw)))


def is_junk_amount(text: Column | str) -> Column:
    """Return true for malformed amounts. Missing values (null, blank or ``'nan'``) don't count as malformed."""
    raw = as_text(text)
    stripped = _strip_currency_marks(raw)
    is_malformed = ~stripped.rlike(_MISSING_VALUE) & parse_number(stripped).isNull()
    return when(~raw.rlike(_PLAIN_NUMBER), is_malformed).otherwise(False)


def _strip_currency_marks(column: Column) -> Column:
    for symbol in CURRENCY_MARKS:
        column = replace(column, lit(symbol))
    return column
