"""Utilities for the cluster's shared storage and for materializing intermediate tables."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_VARIABLE = "RISKWEAVE_LOCAL_DIR"
SUCCESS_MARKER = "_SUCCESS"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Extracts the path, size and modification time from a Hadoop FileStatus string.
_FILE_STATUS_PATTERN = re.compile(
    r"path=([^{]*?); isDirectory=false; length=(\d+);[^{]*? modification_time=(\d+)"
)

_scoped_scratch_tables: ContextVar[list | None] = ContextVar(
    "scratch tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured unless the session is local. Local sessions default to a unique subfolder of
    ``RISKWEAVE_LOCAL_DIR``, or of the Spark warehouse if that is unset, which is deleted on application exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    # Spark creates a uniquely named subfolder under the given path.
    sc.setCheckpointDir(
        os.environ.get(LOCAL_DIR_VARIABLE) or spark.conf.get("spark.sql.warehouse.dir")
    )
    file_system, path = _get_filesystem_and_path(spark, sc.getCheckpointDir())
    file_system.deleteOnExit(path)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/riskweave-{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` exits, or on application exit if unscoped."""
    folder = new_shared_path(spark, "scratch")
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    if (scratch_paths := _scoped_scratch_tables.get()) is None:
        file_system.deleteOnExit(path)
    else:
        scratch_paths.append((file_system, path))
    return folder


def materialize(
    rows: DataFrame, read_with: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Compute a DataFrame once and store it for reuse.

    Rows are written as Parquet to a folder from ``create_scratch_folder``, so they survive executor loss, readers can
    prune columns, and Spark has accurate size statistics for join planning. ``compact`` applies the same compression
    as output tables, which is worthwhile when the table has as many rows as the input.
    """
    return ScratchTable(rows, read_with, compact=compact).rows


class ScratchTable:
    """A materialized table that can be deleted early, as intermediate results of iterative algorithms should be."""

    def __init__(
        self,
        rows: DataFrame,
        read_with: SparkSession | None = None,
        partition_by: Sequence[str] = (),
        compact: bool = False,
    ):
        spark = read_with or rows.sparkSession
        self._folder = create_scratch_folder(spark)
        # Disabling dictionary encoding speeds up the write and gives equal-sized splits similar row counts.
        writer = rows.write.option("parquet.enable.dictionary", "false")
        if compact:
            writer = writer.option(
                "compression", _get_compression_codec(rows.sparkSession)
            )
        writer.parquet(
            self._folder, mode="append", partitionBy=list(partition_by) or None
        )
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)

    def free(self) -> None:
        """Delete the table's files. Any DataFrame derived from ``rows`` must already be materialized or saved."""
        file_system, path = _get_filesystem_and_path(
            self.rows.sparkSession, self._folder
        )
        file_system.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Results must be saved before the context exits."""
    scratch_paths: list = []
    token = _scoped_scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for file_system, path in scratch_paths:
            file_system.delete(path, True)


def write_table(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options: str
) -> None:
    """Write a table, overwriting previous Spark output. Raise ``FileExistsError`` if the folder holds anything else.

    Parquet is compressed with Zstandard unless the session configures a codec.
    """
    file_system, path = _get_filesystem_and_path(rows.sparkSession, folder)
    if file_system.exists(path):
        _, spark_output_glob = _get_filesystem_and_path(
            rows.sparkSession, f"{folder}/{{part-*,_*,.*.crc}}"
        )
        if len(file_system.globStatus(spark_output_glob)) != len(
            file_system.listStatus(path)
        ):
            raise FileExistsError(
                f"{folder} holds something other than an earlier result, so it is not replaced"
            )
    # The _SUCCESS marker is required even if the cluster configuration disables it.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if file_format == "parquet":
        writer = writer.option("compression", _get_compression_codec(rows.sparkSession))
    writer.save(folder, file_format, "overwrite", **options)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location, on any file system that Spark supports."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.create(path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to the folder completed, based on the ``_SUCCESS`` marker that Spark writes last."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def fingerprint(
    spark: SparkSession, patterns: Sequence[str], parameters: object = None
) -> str:
    """Hash the parameters and the path, size and modification time of every file at or under the matched paths.

    No file is opened. Each directory level is listed in one call, like Spark's own file listing before a read.
    """
    file_metadata = []
    for pattern in patterns:
        has_folders = True
        while has_folders:
            file_system, path = _get_filesystem_and_path(spark, pattern)
            statuses = file_system.globStatus(path)
            listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
            file_metadata += _FILE_STATUS_PATTERN.findall(listing)
            has_folders = "isDirectory=true" in listing
            pattern = f"{pattern}/*"
    return hashlib.sha256(
        repr((sorted(file_metadata), parameters)).encode()
    ).hexdigest()[:16]


def _get_compression_codec(spark: SparkSession) -> str:
    return spark.conf.get(CODEC_SETTING, None) or "zstd"


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
