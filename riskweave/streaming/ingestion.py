"""Streaming jobs that ingest mandates and uploaded workbooks."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    nullif,
    sha2,
    struct,
    xxhash64,
)

from riskweave.operators import cleaning, uploads
from riskweave.operators.skew import salted_lookup_join, spread
from riskweave.session import run_concurrently
from riskweave.sources.schemas import BANK_FEEDS, MANDATES, WORKBOOKS
from riskweave.sources.storage import materialize
from riskweave.sources.versioned import AppendTable
from riskweave.sources.workbooks import read_sheet_rows
from riskweave.sources.workspace import Workspace
from riskweave.streaming.runner import (
    TriggerConfig,
    first_arrivals,
    to_keyed_rows,
    read_stream,
    run_stream,
    count_key_occurrences,
)


def stream_ingest_mandates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean mandates as they arrive: append the first valid row per transaction and quarantine invalid rows."""
    workspace = Workspace(spark, input_dir, output_dir)
    clean_table = AppendTable(spark, workspace.path("streamed_mandates"))
    quarantine_table = AppendTable(
        spark, workspace.path("streamed_mandates_quarantine")
    )

    source_df = read_stream(workspace, MANDATES, pace)
    source_position = struct(
        xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    raw_df = cleaning.bind_mandates(source_df.withColumn("_place", source_position))
    columns = raw_df.drop("_place").columns
    typed_df = cleaning.cast_mandates(
        raw_df.withColumn("_text", struct(*MANDATES.required))
    )
    validated_df = typed_df.withColumn("reason", cleaning.defect())
    # The state store holds only a count per transaction. The wide rows bypass it.
    dedup_key = col("transactionid")
    key_counts_df = count_key_occurrences(
        validated_df.filter(isnull("reason")), dedup_key
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        valid_df = batch_df.filter("_seen is null and reason is null")
        counts_df = batch_df.select(*key_counts_df.columns).filter("_seen > 0")
        positions_df = to_keyed_rows(valid_df, dedup_key, ["tblid", "_place"])
        first_arrivals_df = first_arrivals(
            positions_df.unionByName(counts_df, allowMissingColumns=True)
        )
        # Duplicates are usually rare, so anti-joining against them avoids shuffling the wide rows.
        duplicates_df = materialize(
            valid_df.select("_place").join(first_arrivals_df, "_place", "left_anti")
        )
        accepted_df = valid_df.join(duplicates_df, "_place", "left_anti")
        rejected_df = batch_df.filter(isnotnull("reason"))
        rejected_df = rejected_df.withColumns(
            {name: col("_text")[name] for name in MANDATES.required}
        )
        run_concurrently(
            spark,
            partial(clean_table.write, accepted_df.select(*columns), version),
            partial(
                quarantine_table.write, rejected_df.select(*columns, "reason"), version
            ),
        )

    stream_df = validated_df.unionByName(key_counts_df, allowMissingColumns=True)
    return run_stream(stream_df, clean_table, process_batch, pace).select(
        *cleaning.TRANSACTION_COLUMNS, "usr_id"
    )


def stream_workbook_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate, validate and load uploaded workbooks, and return the intake log.

    Records from accepted files are appended as strings to one raw table per dataset. Invalid files are only logged.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    log_table = AppendTable(spark, workspace.path("intake_log"))
    raw_tables = {
        feed: AppendTable(spark, workspace.path(f"intake_{feed.table}"))
        for feed in BANK_FEEDS
    }

    def process_batch(batch_df: DataFrame, version: int) -> None:
        files_df = batch_df.filter(isnull("first_id")).drop("first_id")
        first_ids_df = batch_df.select("digest", "first_id").dropna()
        metadata_df = salted_lookup_join(
            files_df.drop("content"), first_ids_df, ["digest"]
        )
        metadata_df = materialize(
            metadata_df.withColumn(
                "duplicate_of", nullif("first_id", uploads.KEY)
            ).drop("first_id")
        )
        unique_files_df = files_df.join(
            metadata_df.filter(isnull("duplicate_of")), uploads.KEY, "left_semi"
        )
        sheet_rows_df = materialize(
            read_sheet_rows(spread(unique_files_df, uploads.KEY))
        )
        validation_df = materialize(uploads.validate(sheet_rows_df))
        records_by_table = {
            table: uploads.records(sheet_rows_df, validation_df, feed)
            for feed, table in raw_tables.items()
        }
        loaded_dfs = run_concurrently(
            spark,
            *[
                partial(table.write, df, version)
                for table, df in records_by_table.items()
            ],
        )
        counts_df = (
            reduce(DataFrame.union, [df.select(uploads.KEY) for df in loaded_dfs])
            .groupBy(uploads.KEY)
            .count()
        )
        log_entries_df = (
            metadata_df.join(
                validation_df.select(uploads.KEY, "status"), uploads.KEY, "left"
            )
            .join(counts_df.withColumnRenamed("count", "records"), uploads.KEY, "left")
            .fillna({"status": "DUPLICATE", "records": 0})
        )
        log_table.write(log_entries_df, version)

    digest = concat_ws(":", sha2("content", 256), "dataset")
    source_df = read_stream(workspace, WORKBOOKS, pace).withColumn("digest", digest)
    # The state store tracks the first upload of each digest, so deduplication never has to read the log.
    first_uploads_df = source_df.groupBy("digest").agg(
        F.min(uploads.KEY).alias("first_id")
    )
    stream_df = source_df.unionByName(first_uploads_df, allowMissingColumns=True)
    return run_stream(stream_df, log_table, process_batch, pace).select(
        uploads.KEY, "dataset", "status", "duplicate_of", "records"
    )
