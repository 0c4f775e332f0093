"""Indicator flags and missing-value handling for derived numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from riskweave.functions.parsing import finite_or_null


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def sanitized(column: Column) -> Column:
    """Replace null, NaN and infinite values with 0, since rules and models can't handle them."""
    return zero_if_null(finite_or_null(column))
