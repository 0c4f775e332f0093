"""From raw documents to packed training sequences: clean, remove three kinds of repeats, and pack.

Each stage reads the full materialized output of the previous stage. All stages except the last preserve their input
columns, regardless of column names, and update ``n_chars`` when the text changes. IDs may be null or duplicated, text
may be of any length, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from riskweave import build_session
from riskweave.llm.documents import NON_SPACE, mangle_columns, restore_columns
from riskweave.llm.near_duplicates import drop_near_duplicates
from riskweave.llm.packing import pack_documents
from riskweave.llm.quality import clean_lines
from riskweave.llm.queries import WINDOW, packing_encoding
from riskweave.llm.repeated_lines import remove_repeated_lines
from riskweave.llm.scratch import materialize_with_cleanup
from riskweave.llm.substrings import remove_repeated_passages
from riskweave.sources.storage import write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including those with null or empty text."""
    return _restore_document_schema(
        clean_lines(mangle_columns(docs)).filter("kept"), docs
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of three or more lines. Drop a document only if this removes all its words."""
    return _restore_document_schema(
        remove_repeated_lines(mangle_columns(docs)).filter(
            _survives_removal("n_removed_lines")
        ),
        docs,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group (80% five-word shingle overlap) and all rows with no words."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated passage of 35 words or more. Drop a document only if this removes all its words."""
    return _restore_document_schema(
        remove_repeated_passages(mangle_columns(docs)).filter(
            _survives_removal("n_removed")
        ),
        docs,
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs and sequence position. Null text encodes as the EOS token."""
    return pack_documents(docs, packing_encoding(), WINDOW).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's ``documents.parquet`` through all stages, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _survives_removal(removed_count_col: str) -> Column:
    return (col(removed_count_col) == 0) | col("text").rlike(NON_SPACE)


def _restore_document_schema(rows: DataFrame, docs: DataFrame) -> DataFrame:
    restored = restore_columns(rows, docs)
    if "n_chars" not in docs.columns:
        return restored
    return restored.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder in which packed_pieces is saved")
    given = parser.parse_args()
    write_table(
        run(build_session("corpus pipeline"), given.input_dir),
        f"{given.output_dir}/packed_pieces",
    )
