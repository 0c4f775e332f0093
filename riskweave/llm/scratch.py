"""Intermediate tables for corpus jobs, written to shared cluster storage so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskweave.sources import storage

_MATERIALIZE_CONF = {
    # Upstream shuffle files are as large as the corpus and are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for actions within the context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, truncate its lineage, and clean up its upstream shuffle files."""
    with session_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return storage.materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    scratch_dir = storage.create_scratch_folder(spark)
    with storage.scratch_scope():
        df = build_df()
        with session_settings(spark, _MATERIALIZE_CONF):
            df.write.parquet(scratch_dir, mode="append")
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so downstream joins and aggregations on that key avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"riskweave_scratch_{uuid.uuid4().hex}"
    writer = (
        rows.write.format("parquet")
        .option("parquet.enable.dictionary", "false")
        .bucketBy(num_buckets, key)
    )
    with session_settings(spark, _MATERIALIZE_CONF):
        writer.saveAsTable(table_name, path=storage.create_scratch_folder(spark))
    bucketed_df = spark.table(table_name)
    # The catalog entry is only needed for bucketing metadata. The table is external, so dropping it keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
