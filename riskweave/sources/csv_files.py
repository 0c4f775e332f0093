"""Standard CSV with a header row: quotes are doubled, quoted fields may span lines, and whitespace is preserved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from riskweave.sources.storage import write_table

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, folder: str, order: Sequence[str] = ()) -> None:
    """Write CSV files, overwriting any previous export. Rows are sorted by ``order`` across files in filename order."""
    if order:
        rows = rows.orderBy(*[asc_nulls_last(name) for name in order])
    write_table(
        rows,
        folder,
        "csv",
        **_CSV_OPTIONS,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )


def read_csv(
    spark: SparkSession,
    location: str,
    types: Mapping[str, str],
    multi_line: bool = True,
) -> DataFrame:
    """Read columns by header name. Those in ``types`` are cast; the rest stay strings to preserve leading zeros.

    With ``multi_line``, a record may span lines, so each file is read by one task. Without it, large files are split.
    """
    df = spark.read.options(**_CSV_OPTIONS).csv(location, multiLine=multi_line)
    return df.withColumns(
        {
            name: col(name).cast(dtype)
            for name, dtype in types.items()
            if name in df.columns
        }
    )
