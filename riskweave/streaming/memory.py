"""State stores that let a streaming micro-batch use earlier batches without scanning the full history.

Each table is written with the batch ID as its version and read as of the previous version, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from riskweave.functions.clock import DAY, micros
from riskweave.functions.numeric import zero_if_null
from riskweave.operators.on_arrival import amount_moments, merge_moments
from riskweave.operators.skew import salted_lookup_join
from riskweave.session import run_concurrently
from riskweave.sources.storage import materialize
from riskweave.sources.versioned import EventLog, UpsertTable
from riskweave.sources.workspace import Workspace

# Number of most recent transactions stored in each account's state row.
RECENT_ROWS = 32


class TimelineStore:
    """Stores transaction timestamps: the most recent in one state row per account, and the full history in an event log.

    The log is read only for high-volume accounts whose recent transactions don't cover the required lookback. For
    those accounts, scanning a short time range is enough.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.accounts = UpsertTable(
            workspace.spark, workspace.path(f"{name}_accounts"), ["account_id"]
        )
        self.log = EventLog(
            workspace.spark, workspace.path(f"{name}_events"), "credttm"
        )

    def advance(
        self, batch: DataFrame, version: int, rows: int, span: int = 0
    ) -> DataFrame | None:
        """Add a materialized batch to the store and return the relevant prior transactions, or None for the first batch.

        For each account, the result includes at least the transactions at or after ``first_new``, the preceding ``rows``
        transactions, and all those within ``span`` microseconds before the oldest of these.
        """
        recency_window = Window.partitionBy("account_id").orderBy(
            desc("credttm"), desc("tblid")
        )
        ranked = batch.withColumn("age", row_number().over(recency_window)).filter(
            col("age") <= RECENT_ROWS
        )
        latest = ranked.groupBy("account_id").agg(
            collect_list(struct("credttm", "tblid")).alias("latest")
        )
        batch_stats = batch.groupBy("account_id").agg(
            count("*").alias("added"), F.min("credttm").alias("first_new")
        )
        previous_state = self.accounts.read(before=version)
        if previous_state is None:
            previous_state = latest.selectExpr(
                "account_id", "0L as total", "latest as recent"
            ).limit(0)
        accounts = batch_stats.join(latest, "account_id").join(
            previous_state, "account_id", "left"
        )
        if version:
            accounts = materialize(accounts)

        merged = sort_array(coalesce(concat("recent", "latest"), "latest"), asc=False)
        total = (zero_if_null("total") + col("added")).alias("total")
        state = accounts.select(
            "account_id", total, F.slice(merged, 1, RECENT_ROWS).alias("recent")
        )
        events = batch.select("account_id", "credttm", "tblid")
        writes = partial(self.accounts.write, state, version), partial(
            self.log.write, events, version
        )
        run_concurrently(batch.sparkSession, *writes)
        return (
            self._context(accounts.filter("total > 0"), version, rows, span)
            if version
            else None
        )

    def _context(
        self, accounts: DataFrame, version: int, rows: int, span: int
    ) -> DataFrame:
        oldest_needed = get(
            F.filter("recent.credttm", lambda time: time < col("first_new")), rows - 1
        )
        accounts = accounts.withColumns(
            {"oldest_kept": array_min("recent.credttm"), "oldest_needed": oldest_needed}
        )
        covers_lookback = micros("oldest_kept") <= micros("oldest_needed") - span
        has_enough_history = (col("total") <= RECENT_ROWS) | coalesce(
            covers_lookback, lit(False)
        )
        context = accounts.filter(has_enough_history).select(
            "account_id", "first_new", inline("recent")
        )
        pending = accounts.filter(~has_enough_history).select(
            "account_id", "first_new", "total"
        )
        lookback = DAY
        while (
            earliest := pending.agg(F.min(micros("first_new"))).first()[0]
        ) is not None:
            start = earliest - lookback
            events = materialize(
                salted_lookup_join(
                    self.log.read_since(start - span, version),
                    pending,
                    ["account_id"],
                    "inner",
                )
            )
            prior_count = count_if(
                (micros("credttm") >= start) & (col("credttm") < col("first_new"))
            )
            is_resolved = (
                (prior_count >= rows) | (count("*") == F.max("total"))
            ).alias("is_served")
            resolved = materialize(
                events.groupBy("account_id").agg(is_resolved).filter("is_served")
            )
            context = context.unionByName(
                salted_lookup_join(events, resolved, ["account_id"], "left_semi").drop(
                    "total"
                )
            )
            pending = materialize(pending.join(resolved, "account_id", "left_anti"))
            lookback = 16 * lookback
        return context


class CountStore:
    """Stores a running ``count`` per key."""

    def __init__(self, workspace: Workspace, name: str, key: Sequence[str]):
        self.table = UpsertTable(workspace.spark, workspace.path(name), key)

    def advance(self, batch: DataFrame, version: int) -> DataFrame:
        """Add a batch to the running counts and return its keys, each with its previous count in ``before``."""
        batch_counts = batch.groupBy(*self.table.key).count()
        previous_counts = self.table.read(before=version)
        if previous_counts is None:
            return self.table.write(batch_counts, version).select(
                *self.table.key, lit(None).cast("bigint").alias("before")
            )
        joined = materialize(
            batch_counts.join(
                previous_counts.withColumnRenamed("count", "before"),
                self.table.key,
                "left",
            )
        )
        self.table.write(
            joined.withColumn("count", col("count") + zero_if_null("before")).drop(
                "before"
            ),
            version,
        )
        return joined.drop("count")


class MomentStore:
    """Stores the running ``amount_moments`` of each account."""

    def __init__(self, workspace: Workspace, name: str):
        self.table = UpsertTable(workspace.spark, workspace.path(name), ["account_id"])

    def advance(self, batch: DataFrame, version: int) -> DataFrame:
        """Merge a batch's amounts into the stored moments and return the previous moments of its accounts."""
        batch_moments = amount_moments(batch)
        stored = self.table.read(before=version)
        previous = (
            batch_moments.limit(0)
            if stored is None
            else materialize(stored.join(batch_moments, "account_id", "left_semi"))
        )
        self.table.write(merge_moments(previous, batch_moments), version)
        return previous
