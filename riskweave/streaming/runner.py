"""Shared streaming utilities: file sources, deduplication and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct

from riskweave.operators import cleaning
from riskweave.sources.schemas import MANDATES, Feed
from riskweave.sources.storage import materialize, scratch_scope
from riskweave.sources.versioned import AppendTable
from riskweave.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, int], object]

# State grows with the history, so keep it off the executor heap unless the session configures otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file stream. The default processes all available files in one batch and then stops.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch, oldest first.
        every: Processing-time interval, such as '1 minute'. If set, the stream keeps running and polls for new files.
    """

    files_per_batch: int | None = None
    every: str | None = None


def read_stream(workspace: Workspace, feed: Feed, trigger: TriggerConfig) -> DataFrame:
    """Read a raw table as a Parquet file stream with its declared schema."""
    reader = workspace.spark.readStream.schema(feed.ddl)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # A glob pattern allows the path to be either a single file or a directory.
    return reader.parquet(f"{workspace.input_dir}/{{{feed.table}.parquet}}")


def count_key_occurrences(stream: DataFrame, key: Column) -> DataFrame:
    """Return the running count (``_seen``) of each ``_key`` in a batch, including that batch's rows."""
    return stream.groupBy(key.alias("_key")).agg(count("*").alias("_seen"))


def to_keyed_rows(rows: DataFrame, key: Column, columns: Sequence[str]) -> DataFrame:
    """Convert each row to the ``_key`` and ``_row`` struct that ``first_arrivals`` expects."""
    return rows.select(key.alias("_key"), struct(*columns).alias("_row"))


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Return the minimum row of each new key, given the union of ``to_keyed_rows`` and ``count_key_occurrences``.

    A key is new if its count in the batch equals its running count, so no timestamp is needed. ``dropDuplicates``
    would keep an arbitrary row, and would shuffle all duplicates of a key to one task.
    """
    is_new = (count("_row") == F.max("_seen")).alias("is_new")
    # The aggregation is sort-based, which is slow for keys with a common prefix unless it sorts by a hash first.
    groups = batch.groupBy(F.hash("_key"), "_key")
    return (
        groups.agg(is_new, F.min("_row").alias("first"))
        .filter("is_new")
        .select("first.*")
    )


def read_valid_mandate_stream(
    workspace: Workspace, trigger: TriggerConfig
) -> DataFrame:
    """Read the stream of typed mandates that have an account, a timestamp and an amount, including duplicates."""
    typed = cleaning.cast_mandates(
        cleaning.bind_mandates(read_stream(workspace, MANDATES, trigger))
    )
    # The generator blocks predicate pushdown, which would otherwise parse every value twice.
    parsed = typed.select(
        *typed.drop(*MANDATES.required).columns,
        inline(array(struct(*MANDATES.required))),
    )
    return cleaning.drop_incomplete(parsed).select(*typed.columns)


def run_on_transactions(
    workspace: Workspace,
    sink: AppendTable,
    handler: BatchHandler,
    trigger: TriggerConfig,
) -> DataFrame:
    """Call ``run_stream`` on the first valid mandate to arrive for each transaction."""
    mandates = read_valid_mandate_stream(workspace, trigger)
    return run_deduplicated_stream(
        mandates,
        col("transactionid"),
        cleaning.TRANSACTION_COLUMNS,
        sink,
        handler,
        trigger,
    )


def run_deduplicated_stream(
    stream: DataFrame,
    key: Column,
    columns: Sequence[str],
    sink: AppendTable,
    handler: BatchHandler,
    trigger: TriggerConfig,
) -> DataFrame:
    """Call ``run_stream``, deduplicating by key with ``first_arrivals``."""
    combined = to_keyed_rows(stream, key, columns).unionByName(
        count_key_occurrences(stream, key), allowMissingColumns=True
    )
    return run_stream(combined, sink, handler, trigger, first_arrivals)


def run_stream(
    stream: DataFrame,
    sink: AppendTable,
    handler: BatchHandler,
    trigger: TriggerConfig,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Pass each preprocessed, materialized micro-batch and its ID to ``handler``, then return the contents of ``sink``.

    ``handler`` must write its tables with the batch ID as their version, and read them as of the previous version.
    This makes replaying a batch after a restart idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Read with the outer session, because the stream's own session has adaptive query execution disabled.
            handler(materialize(preprocess(batch), read_with=spark), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    with _override_state_settings(spark):
        query = writer.option("checkpointLocation", f"{sink.folder}_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    result = sink.read()
    if result is None:
        raise FileNotFoundError(f"No input has arrived yet for {sink.folder}")
    return result


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STATE_SETTINGS``. A query copies the session config, so they are only needed at startup."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
