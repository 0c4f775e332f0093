"""Manage a job's raw input tables and saved results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextvars import Context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from riskweave.functions.text import standard_name
from riskweave.operators.sequences import with_position
from riskweave.sources import storage
from riskweave.sources.csv_files import read_csv
from riskweave.sources.schemas import ACCOUNT_LINKS, BANK_FEEDS, MANDATES, Feed

log = logging.getLogger(__name__)

# Set this to false for CSV exports without line breaks inside values, so that large files can be split.
MULTI_LINE_SETTING = "spark.riskweave.csv.multiLine"


class Workspace:
    """The input and output directories of a job.

    A raw table is ``<input_dir>/<table>.parquet`` or ``<table>.csv``, either a file or a directory. Results are written
    as Parquet to ``<output_dir>/<name>``. ``output_dir`` defaults to a new path under the shared directory.

    Each result is tagged with the fingerprint of the bank's tables at job start. Any change to those tables
    invalidates the result, so a rerun produces the same output as a run in an empty directory.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = str(input_dir).rstrip("/")
        self.output_dir = (
            str(output_dir).rstrip("/")
            if output_dir
            else storage.new_shared_path(spark, "output")
        )
        self._raw: dict[Feed, DataFrame] = {}
        table_names = ",".join(feed.table for feed in (*BANK_FEEDS, ACCOUNT_LINKS))
        self._stamp = "_INPUT_" + storage.fingerprint(
            spark, [f"{self.input_dir}/{{{table_names}}}.{{parquet,csv}}"]
        )

    def input_path(self, feed: Feed) -> str:
        """Return the path of a raw table, preferring Parquet when both formats exist."""
        parquet_path, csv_path = (
            f"{self.input_dir}/{feed.table}.{extension}"
            for extension in ("parquet", "csv")
        )
        return (
            csv_path
            if storage.exists(self.spark, csv_path)
            and not storage.exists(self.spark, parquet_path)
            else parquet_path
        )

    def delivered(self, feed: Feed) -> DataFrame:
        """Read a raw table directly from its source files, without materializing a copy.

        Mandates without row numbers are assigned them, ordered by file path and position within the file.
        """
        path = self.input_path(feed)
        if path.endswith(".csv"):
            multi_line = (
                self.spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
            )
            df = read_csv(self.spark, path, feed.types, multi_line)
            block_start = col("_metadata.file_block_start")
            row_index = monotonically_increasing_id()
        else:
            df = self.spark.read.parquet(path)
            block_start = lit(0)
            row_index = col("_metadata.row_index")
        if feed != MANDATES or "tblid" in map(standard_name, df.columns):
            return df
        order_columns = {
            "_file": col("_metadata.file_path"),
            "_block": block_start,
            "_line": row_index,
        }
        return with_position(
            df.withColumns(order_columns), list(order_columns), "tblid"
        ).drop(*order_columns)

    def raw(self, feed: Feed) -> DataFrame:
        """Return the ``delivered`` table, memoized for repeated scans so files are listed and CSV is parsed once."""
        if feed not in self._raw:
            df = self.delivered(feed)
            # Materialize in a fresh context so that the copy outlives the first caller's scratch scope.
            is_csv = self.input_path(feed).endswith(".csv")
            self._raw[feed] = Context().run(storage.materialize, df) if is_csv else df
        return self._raw[feed]

    def path(self, name: str) -> str:
        """Return the output path of a result."""
        return f"{self.output_dir}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a result exists for the current input. Partial writes are ignored."""
        if not storage.is_complete(self.spark, self.path(name)):
            return False
        is_current = storage.exists(self.spark, f"{self.path(name)}/{self._stamp}")
        if not is_current:
            log.info("%s was made from other input, and is not used", self.path(name))
        return is_current

    def stamp(self, name: str) -> None:
        """Tag a newly written result with the current input fingerprint."""
        storage.write_marker(self.spark, f"{self.path(name)}/{self._stamp}")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a result, overwriting any existing one, and read it back."""
        storage.write_table(rows, self.path(name))
        self.stamp(name)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def build(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Build and ``save`` a result, then clean up the intermediate tables created by ``build_df``."""
        with storage.scratch_scope():
            return self.save(name, build_df())

    def load(self, name: str) -> DataFrame:
        """Load a result that was saved from the current input."""
        if not self.has(name):
            raise FileNotFoundError(
                f"No finished table from the present input at {self.path(name)}"
            )
        return self.spark.read.parquet(self.path(name))

    def saved(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Load the named result, building and saving it first if it is missing or stale."""
        return self.load(name) if self.has(name) else self.build(name, build_df)
