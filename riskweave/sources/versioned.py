"""Versioned Parquet tables for merges and streaming sinks.

Plain Parquet has no MERGE, and overwriting a table that is being read loses its data if the job fails midway. Each
change is therefore written to a new numbered directory, which is committed only once Spark marks it complete. Merge
cost is proportional to the size of the change, commits are atomic, and writing a version is idempotent.

Concurrent writers are not supported. Old versions are never deleted here; that is left to the retention policy.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, row_number

from riskweave.functions.clock import micros, timestamp_ntz_literal
from riskweave.sources import storage

TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"
_MAX_EVENT_TIME_PREFIX = "_REACH_"
_EPOCH = datetime(1970, 1, 1)


class AppendTable:
    """An append-only versioned table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self, before: int | None = None) -> range:
        """Return the committed versions, below ``before`` if given. They are contiguous, so no listing is needed."""
        if before is not None and (before == 0 or self._is_complete(before - 1)):
            return range(before)
        upper_bound = 1
        while self._is_complete(upper_bound - 1):
            upper_bound *= 2
        return range(
            bisect_left(
                range(upper_bound),
                True,
                key=lambda version: not self._is_complete(version),
            )
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state before a given version. Return None if nothing had been written."""
        versions = self.versions(before)
        return self._assemble(versions) if versions else None

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version (the next by default) and return its stored rows. Committed versions are not overwritten."""
        prior_versions = self.versions(version)
        if version is None:
            version = len(prior_versions)
        elif version != len(prior_versions):
            raise ValueError(
                f"{self.folder} has {len(prior_versions)} versions, so version {version} can't come next"
            )
        if not self._is_complete(version):
            storage.write_table(
                self._stored_form(rows, version, prior_versions), self._path(version)
            )
        return self.spark.read.schema(rows.schema).parquet(self._path(version))

    def read_or_start(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it with ``build_initial_df`` if it has no versions yet."""
        if not self.versions():
            self.write(build_initial_df())
        return self.read()

    def merge(self, rows: DataFrame) -> DataFrame:
        """Write the rows as the next version and return the table. Empty changes to an existing table are skipped."""
        if not self.versions() or not rows.isEmpty():
            self.write(rows)
        return self.read()

    def _assemble(self, versions: Sequence[int]) -> DataFrame:
        return self._scan(versions)

    def _stored_form(
        self, rows: DataFrame, version: int, prior_versions: Sequence[int]
    ) -> DataFrame:
        return rows

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.parquet(*[self._path(version) for version in versions])

    def _is_complete(self, version: int) -> bool:
        return storage.is_complete(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:010d}"


class EventLog(AppendTable):
    """An ``AppendTable`` that supports reading a recent event-time range without a full scan.

    Each version has a marker with the running maximum event time, so a binary search finds the first version to read.
    """

    def __init__(self, spark: SparkSession, folder: str, time: str):
        super().__init__(spark, folder)
        self.time = time

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        version = len(self.versions()) if version is None else version
        written_df = super().write(rows, version)
        max_event_time = written_df.agg(
            greatest(F.max(micros(self.time)), lit(self._reach(version - 1)))
        ).first()[0]
        storage.write_marker(
            self.spark,
            f"{self._path(version)}/{_MAX_EVENT_TIME_PREFIX}{max_event_time}",
        )
        return written_df

    def read_since(self, since_micros: int, before: int) -> DataFrame:
        """Read rows at or after ``since_micros`` from versions below ``before``. At least one must exist."""
        start_version = bisect_left(range(before - 1), since_micros, key=self._reach)
        # Filter on a literal timestamp so that predicate pushdown also skips old row groups.
        lower_bound = _EPOCH + max(
            timedelta(microseconds=since_micros), datetime.min - _EPOCH
        )
        return self._scan(range(start_version, before)).filter(
            col(self.time) >= timestamp_ntz_literal(lower_bound)
        )

    def _reach(self, version: int) -> int:
        if version < 0:
            return -(2**63)
        return int(
            storage.glob_names(
                self.spark, f"{self._path(version)}/{_MAX_EVENT_TIME_PREFIX}*"
            )[0].removeprefix(_MAX_EVENT_TIME_PREFIX)
        )


class UpsertTable(AppendTable):
    """A table with one row per key, in which each version inserts, updates or deletes rows.

    Rows are upserted using null-safe key equality. A row whose optional ``TOMBSTONE_COLUMN`` is true deletes the
    stored row instead. Every ``snapshot_every``-th version is a full snapshot, which caps the number of directories a
    reader merges. Set ``grows`` for a table that grows with every version: the snapshot interval then doubles after
    each snapshot, keeping the amortized write cost proportional to the size of the change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        snapshot_every: int = 32,
        grows: bool = False,
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.grows = grows

    def _last_snapshot(self, version: int) -> int:
        periods = version // self.snapshot_every
        return self.snapshot_every * (
            (1 << periods.bit_length()) // 2 if self.grows else periods
        )

    def _assemble(self, versions: Sequence[int]) -> DataFrame:
        snapshot_version, *delta_versions = versions[
            self._last_snapshot(versions[-1]) :
        ]
        df = self._scan([snapshot_version])
        if delta_versions:
            latest_first_window = Window.partitionBy(*self.key).orderBy(
                desc(_VERSION_COLUMN)
            )
            changes_df = self._scan(delta_versions)
            if len(delta_versions) > 1:
                changes_df = (
                    changes_df.withColumn(
                        "_age", row_number().over(latest_first_window)
                    )
                    .filter("_age = 1")
                    .drop("_age")
                )
            df = self._apply(df, changes_df)
        return df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN, _VERSION_COLUMN)

    def _stored_form(
        self, rows: DataFrame, version: int, prior_versions: Sequence[int]
    ) -> DataFrame:
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, lit(False))
        if prior_versions and self._last_snapshot(version) == version:
            rows = self._apply(
                self._assemble(prior_versions).withColumn(TOMBSTONE_COLUMN, lit(False)),
                rows,
            )
        return rows.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))

    def _apply(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(
            *[col(name).alias(f"_changed_{name}") for name in self.key]
        )
        join_condition = reduce(
            and_, [col(name).eqNullSafe(col(f"_changed_{name}")) for name in self.key]
        )
        return rows.join(changed_keys_df, join_condition, "left_anti").unionByName(
            changes_df
        )
