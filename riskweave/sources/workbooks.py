"""Read uploaded XLSX files as rows of cells. XLSX is not splittable, so parsing is parallelized across files."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    substring_index,
)

from riskweave.operators.sequences import with_position
from riskweave.session import register_pickle_by_value
from riskweave.sources.schemas import BANK_FEEDS
from riskweave.sources.xlsx import UNREADABLE, iter_first_sheet_rows

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 5_000
_SHEET_ROWS_SCHEMA = "workbook_id bigint, dataset string, readable boolean, row_no int, cells array<string>, cell_types array<string>"


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load the XLSX files in a directory, using the schema of the ``workbooks`` table.

    IDs are assigned in order of modification time. A file's dataset is the last occurrence of 'login', 'mandate' or
    'fd' in its parent directory name and file name.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    files_df = reader.load(folder).withColumn(
        "uploaded_at", col("modificationTime").cast("timestamp_ntz")
    )
    ids_df = with_position(
        files_df.select("uploaded_at", "path"), ["uploaded_at", "path"], "workbook_id"
    )
    folder_and_name = lower(substring_index("path", "/", -2))
    dataset = regexp_extract(
        folder_and_name, f".*({'|'.join(feed.dataset for feed in BANK_FEEDS)})", 1
    )
    return files_df.join(ids_df.drop("uploaded_at"), "path").select(
        "workbook_id",
        substring_index("path", "/", -1).alias("file_name"),
        nullif(dataset, lit("")).alias("dataset"),
        "uploaded_at",
        "content",
    )


def read_sheet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Parse each workbook's first sheet into rows with ``cells`` and ``cell_types`` arrays indexed by column.

    Each file also produces one status row with a null ``row_no`` that indicates whether it is ``readable``. A file
    that fails partway through parsing produces only the status row.
    """
    return workbooks_df.select("workbook_id", "dataset", "content").mapInArrow(
        _parse_files, _SHEET_ROWS_SCHEMA
    )


def cells(rows: DataFrame) -> DataFrame:
    """Explode the output of ``read_sheet_rows`` into one row per non-empty cell."""
    exploded_df = rows.select(
        "workbook_id",
        "row_no",
        "cell_types",
        posexplode("cells").alias("col_no", "value"),
    )
    cell_type = get("cell_types", "col_no").alias("cell_type")
    return exploded_df.filter(isnotnull("value")).select(
        "workbook_id", "row_no", "col_no", cell_type, "value"
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (
            row
            for file in zip(*batch.columns)
            for row in _iter_file_rows(*[value.as_py() for value in file])
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield _to_record_batch(chunk)


def _iter_file_rows(
    workbook_id: int, dataset: str | None, content: bytes | None
) -> Iterator[tuple]:
    """Yield rows only after a full parse confirms the file is valid. Buffer one batch and re-read any other rows."""
    try:
        rows = iter_first_sheet_rows(content or b"")
        buffered_rows = list(islice(rows, _ROWS_PER_BATCH))
        remaining_count = sum(1 for _ in rows)
    except UNREADABLE:
        yield workbook_id, dataset, False, None, None, None
        return
    remaining_rows = (
        islice(iter_first_sheet_rows(content), len(buffered_rows), None)
        if remaining_count
        else ()
    )
    for row in chain([(None, None, None)], buffered_rows, remaining_rows):
        yield workbook_id, dataset, True, *row


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (
        pa.int64(),
        pa.string(),
        pa.bool_(),
        pa.int32(),
        pa.list_(pa.string()),
        pa.list_(pa.string()),
    )
    names = [column.split()[0] for column in _SHEET_ROWS_SCHEMA.split(", ")]
    return pa.record_batch(
        [pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)],
        names=names,
    )
