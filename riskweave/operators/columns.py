"""Standardise source column names. Nothing in this module triggers a Spark job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskweave.functions.text import standard_name
from riskweave.sources.schemas import Feed


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Standardise all column names, raising ``ValueError`` if any of the resulting names collide."""
    names = [standard_name(name) for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several columns share a standard name: {', '.join(duplicates)}"
        )
    return rows if names == rows.columns else rows.toDF(*names)


def require_columns(
    rows: DataFrame, required: Sequence[str], table_name: str
) -> DataFrame:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(
            f"Table {table_name} lacks required columns: {', '.join(missing)}"
        )
    return rows


def resolve_account_column(rows: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Rename the first existing candidate column to ``account_id``. If none exists, return the input unchanged."""
    source_column = next(
        (name for name in candidates if name in rows.columns), "account_id"
    )
    return (
        rows
        if source_column == "account_id"
        else rows.drop("account_id").withColumnRenamed(source_column, "account_id")
    )


def bind_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Standardise a raw table's column names, resolve its account column and check for required columns."""
    rows = resolve_account_column(normalize_columns(raw), feed.account_names)
    return require_columns(rows, feed.required, feed.table)


def existing_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the column names that exist in the DataFrame, deduplicated and in the order given."""
    available = set(rows.columns)
    return [name for name in dict.fromkeys(columns) if name in available]


def select_existing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, skipping any that are missing."""
    return rows.select(*existing_columns(rows, columns))


def with_text_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Add any missing optional columns as null string columns."""
    missing = {
        name: lit(None).cast("string") for name in columns if name not in rows.columns
    }
    return rows.withColumns(missing) if missing else rows
