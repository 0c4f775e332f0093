"""Add columns to a wide materialized table without a row-level shuffle or sort.

A mandate row is several times larger in a shuffle than in Parquet. Joins and windows therefore run on only the columns
they need, plus a ``ROW_LOCATOR`` (file and row index). The results are joined back in a single shuffle, with the wide
rows serialized as compressed chunks of adjacent rows ("parcels"). Row locators are independent of the data's keys, so
the join cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.session import register_pickle_by_value
from riskweave.sources.storage import materialize

register_pickle_by_value(__name__)

ROW_LOCATOR = ("_file", "_line")
# Number of adjacent rows in a file that are reassembled as one block.
BLOCK_ROWS = 20_000
_BLOCK_KEY = ("_file", "_block")
_PARCELS_SCHEMA = "_file bigint, _block bigint, _line bigint, parcel binary"
# Chunks have few rows, so dictionary encoding is only worthwhile for small dictionaries.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "dictionary_pagesize_limit": 4096,
    "write_statistics": False,
}


def with_row_locator(rows: DataFrame) -> DataFrame:
    """Add the ``ROW_LOCATOR`` columns to a stored table, or to a filter or projection of one.

    Non-Parquet input is materialized first.
    """
    if not _has_row_index(rows):
        rows = materialize(rows)
    metadata = rows.metadataColumn("_metadata")
    return rows.select(
        "*",
        xxhash64(metadata["file_path"]).alias("_file"),
        metadata["row_index"].alias("_line"),
    )


def join_on_row_locator(wide_rows: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join the output of ``with_row_locator`` to ``results`` on ``ROW_LOCATOR``, then drop the locator columns.

    Adjacent rows stay together and in order. Column pruning does not apply, so select the required columns first.
    """
    schema = StructType(
        [*wide_rows.drop(*ROW_LOCATOR).schema, *results.drop(*ROW_LOCATOR).schema]
    )
    arrow_schema = to_arrow_schema(schema)

    def join_block(chunks: pa.Table, block_results: pa.Table) -> pa.Table:
        if not block_results.num_rows:
            return arrow_schema.empty_table()
        files = [
            pq.ParquetFile(pa.BufferReader(chunk.as_buffer()))
            for chunk in chunks.sort_by("_line")["parcel"]
        ]
        rows, block_results = pa.concat_tables(
            [file.read(use_threads=False) for file in files]
        ), block_results.sort_by("_line")
        if len(rows["_line"].unique()) < rows.num_rows:
            raise ValueError(
                "Several rows come from the same place in a file; store the table first"
            )
        if not rows["_line"].equals(block_results["_line"]):
            rows = rows.take(pc.index_in(block_results["_line"], rows["_line"]))
        columns = [
            column
            for table in (rows, block_results)
            for column in table.drop_columns([*ROW_LOCATOR, "_block"]).columns
        ]
        return pa.table(columns, schema=arrow_schema)

    block_id = expr(f"_line div {BLOCK_ROWS}")
    serialized = wide_rows.withColumn("_block", block_id).mapInArrow(
        _serialize_batches, _PARCELS_SCHEMA
    )
    results_by_block = results.withColumn("_block", block_id).groupBy(*_BLOCK_KEY)
    return (
        serialized.groupBy(*_BLOCK_KEY)
        .cogroup(results_by_block)
        .applyInArrow(join_block, schema)
    )


def _has_row_index(rows: DataFrame) -> bool:
    try:
        return (
            "row_index"
            in rows.select(rows.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        return False


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at block boundaries and serialize each chunk to Parquet, keyed by its first row's locator."""
    for batch in filter(len, batches):
        file_ids, block_ids = (batch[name].to_numpy() for name in _BLOCK_KEY)
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (block_ids[1:] != block_ids[:-1])
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            sink = pa.BufferOutputStream()
            pq.write_table(pa.table(batch[start:end]), sink, **_PARQUET_OPTIONS)
            payload = pa.array([sink.getvalue().to_pybytes()])
            yield batch.select([*_BLOCK_KEY, "_line"]).take([start]).append_column(
                "parcel", payload
            )
