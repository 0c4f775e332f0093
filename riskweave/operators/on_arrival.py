"""Incremental features for new transactions, using only the rows that arrived before each one.

Rows arrive in ``tblid`` order, but late-arriving rows are out of order in event time. A row's predecessors are the
latest rows by event time among earlier arrivals, so the lookup depends on both orderings. A self-join against all
earlier rows would be quadratic, so predecessors are found in two stages:

1. Each row scans a short lookback window in event time, skipping later arrivals. Most rows arrive in order, so this
   resolves nearly all of them. If only a few remain unresolved, they are retried with a longer lookback.
2. The remaining rows search all earlier arrivals. These are split into runs of 1, 2, 4... arrivals, one for each set
   bit of the row's arrival index. Every row in a run arrived before any row that probes it, so only event time
   matters within a run. In the worst case, this costs a factor of log n.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    isnull,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    var_pop,
    when,
)

from riskweave.config import Limits
from riskweave.functions.numeric import flag, zero_if_null
from riskweave.operators import features
from riskweave.operators.point_in_time import moment_terms, zscore
from riskweave.operators.sequences import (
    GroupWindows,
    over_busy_sequences,
    over_sequences,
    with_position_in_group,
)
from riskweave.operators.skew import find_skewed_keys, key_hash, salted_lookup_join
from riskweave.session import run_concurrently
from riskweave.sources.storage import materialize

# Number of later arrivals a row can skip in the first stage.
SPARE_NEIGHBOURS = 6
# Maximum lookback, in rows, when retrying unresolved rows.
FAR_NEIGHBOURS = 4_096
_EVENT_COLUMNS = ("account_id", "tblid", "credttm")
_RUN_KEY = ("account_id", "level", "run")
_ACCOUNT_AMOUNT_KEY = ("account_id", "colltnamt")
_IS_UNRESOLVED = "is_new and not is_certain"


class PriorState(NamedTuple):
    """State from previous batches for the accounts in a new batch.

    Attributes:
        moments: The ``amount_moments`` of each account.
        repeats: The prior occurrence count (``before``) of each ``account_id`` and ``colltnamt`` pair in the batch.
        events: Transactions from ``first_new`` onwards, plus as many earlier ones as the velocity rule needs.
    """

    moments: DataFrame
    repeats: DataFrame
    events: DataFrame | None


def amount_moments(transactions: DataFrame) -> DataFrame:
    """Compute the count, mean and sum of squared deviations of each account's amounts."""
    amount = col("colltnamt")
    # Special-case constant amounts so that rounding error in the mean cannot produce a nonzero variance.
    has_variance = F.min(amount) < F.max(amount)
    return transactions.groupBy("account_id").agg(
        F.count("*").alias("past_count"),
        when(has_variance, avg(amount)).otherwise(F.min(amount)).alias("past_mean"),
        when(has_variance, var_pop(amount) * F.count("*"))
        .otherwise(0.0)
        .alias("past_squares"),
    )


def merge_moments(prior_moments: DataFrame, new_moments: DataFrame) -> DataFrame:
    """Merge two sets of ``amount_moments``, returning only the accounts in ``new_moments``."""
    joined = new_moments.toDF("account_id", "count", "mean", "squares").join(
        prior_moments, "account_id", "left"
    )
    total_count = col("count") + zero_if_null("past_count")
    mean_delta = zero_if_null(col("past_mean") - col("mean"))
    prior_weight = zero_if_null("past_count") / total_count
    sum_squares = (
        col("squares")
        + zero_if_null("past_squares")
        + mean_delta * mean_delta * prior_weight * col("count")
    )
    return joined.select(
        "account_id", total_count, col("mean") + mean_delta * prior_weight, sum_squares
    ).toDF(*new_moments.columns)


def rule_features(
    new_rows: DataFrame, state: PriorState, limits: Limits = Limits()
) -> DataFrame:
    """Add rule features to a materialized batch of new transactions.

    Non-skewed accounts need a single shuffle for both the amount features and the first stage. Skewed accounts are
    repartitioned for each of the two orderings, which takes many small jobs, so the two paths run concurrently.
    """
    count = limits.velocity_count + 1
    recency_columns = features.recency_features("latest", limits)
    history = (
        new_rows.select(*_EVENT_COLUMNS).limit(0)
        if state.events is None
        else materialize(_lookback_candidates(state.events, count))
    )
    skewed_accounts = find_skewed_keys(
        new_rows.select(*_EVENT_COLUMNS).union(history), ["account_id"]
    )
    skewed_pairs = (
        find_skewed_keys(new_rows, _ACCOUNT_AMOUNT_KEY) if skewed_accounts else []
    )
    is_skewed = key_hash(["account_id"]).isin(skewed_accounts)

    def run_first_stage(
        account_filter: Column,
        apply_windows: Callable[..., DataFrame],
        skewed_keys: list[int],
    ) -> DataFrame:
        rows = salted_lookup_join(
            new_rows.filter(account_filter),
            state.repeats.filter("before > 0"),
            _ACCOUNT_AMOUNT_KEY,
            busy=skewed_keys,
        )
        rows = _with_running_amount_features(rows, state.moments, limits, apply_windows)
        rows = _latest_among_neighbours(
            rows, history.filter(account_filter), count, apply_windows
        )
        return materialize(rows.withColumns(recency_columns).drop("latest"))

    tasks = [partial(run_first_stage, ~is_skewed, partial(over_sequences, busy=[]), [])]
    if skewed_accounts:
        tasks.append(
            partial(
                run_first_stage,
                is_skewed,
                partial(over_busy_sequences, is_busy=is_skewed),
                skewed_pairs,
            )
        )
    first_pass = reduce(
        DataFrame.unionByName, run_concurrently(new_rows.sparkSession, *tasks)
    )
    unresolved_count = first_pass.filter(_IS_UNRESOLVED).count()
    # Cap the lookback so that the total number of neighbours scanned does not exceed the row count.
    if (
        unresolved_count
        and (reach := min(FAR_NEIGHBOURS, first_pass.count() // unresolved_count))
        > count + SPARE_NEIGHBOURS
    ):
        retried = materialize(
            _latest_with_extended_lookback(first_pass, count, reach)
            .withColumns(recency_columns)
            .drop("latest")
        )
        first_pass = first_pass.filter(~expr(_IS_UNRESOLVED)).unionByName(retried)
        unresolved_count = retried.filter(_IS_UNRESOLVED).count()
    rows = first_pass.filter("is_new and is_certain")
    if unresolved_count:
        second_pass = first_pass.filter(_IS_UNRESOLVED).join(
            _latest_among_all(first_pass, count), "tblid", "left"
        )
        rows = rows.unionByName(second_pass.withColumns(recency_columns).drop("latest"))
    return features.with_gap_features(
        rows.drop("is_new", "is_certain", "place"), limits
    )


def _with_running_amount_features(
    new_rows: DataFrame,
    moments: DataFrame,
    limits: Limits,
    apply_windows: Callable[..., DataFrame],
) -> DataFrame:
    """Add the amount z-score and recurrence flag over the account's history and its new rows up to the current one.

    ``new_rows`` must have a ``before`` column with the prior occurrence count of each amount.
    """
    amount = col("colltnamt")

    def add_running_stats(rows: DataFrame, accounts: GroupWindows) -> DataFrame:
        rows = accounts.totals(rows, {"first_amount": min_by(amount, "tblid")})
        shifted_amount = amount - coalesce("past_mean", "first_amount")
        rows = accounts.running(
            accounts.attach(rows, moments), sums=moment_terms(shifted_amount)
        ).withColumns(
            {
                "_count": col("_count") + zero_if_null("past_count"),
                "_squares": col("_squares") + zero_if_null("past_squares"),
            }
        )
        rows = rows.withColumn("amount_zscore", zscore(shifted_amount))
        return accounts.running(rows, sums={"repeats": lit(1)}, within=["colltnamt"])

    rows = apply_windows(new_rows, ["account_id"], ["tblid"], add_running_stats)
    recurring_flag = flag(
        col("repeats") + zero_if_null("before") > limits.recurring_count
    )
    return rows.select(
        *new_rows.drop("before").columns,
        "amount_zscore",
        recurring_flag.alias("recurring_amount_flag"),
    )


def _lookback_candidates(history: DataFrame, count: int) -> DataFrame:
    """Return the historical transactions that could be among the ``count`` predecessors of a new one."""
    newest_first = Window.partitionBy("account_id").orderBy(
        desc("credttm"), desc("tblid")
    )
    older = history.filter("credttm < first_new").withColumn(
        "age", row_number().over(newest_first)
    )
    return (
        history.filter("credttm >= first_new")
        .union(older.filter(col("age") <= count).drop("age"))
        .select(*_EVENT_COLUMNS)
    )


def _latest_among_neighbours(
    new_rows: DataFrame,
    history: DataFrame,
    count: int,
    apply_windows: Callable[..., DataFrame],
) -> DataFrame:
    """Run the first stage: union new rows with historical candidates and add their ``latest`` predecessor timestamps.

    ``is_certain`` is true if enough timestamps were found or the lookback window covers the account's first row.
    ``place`` is the 1-based row number within the account, ordered by event time.
    """
    prior_events = history.withColumn("is_new", lit(False))
    events = new_rows.withColumn("is_new", lit(True)).unionByName(
        prior_events, allowMissingColumns=True
    )
    reach = count + SPARE_NEIGHBOURS
    arrival_key = struct("is_new", "tblid", "credttm")

    def add_neighbours(rows: DataFrame, accounts: GroupWindows) -> DataFrame:
        return accounts.preceding(
            accounts.running(rows, sums={"place": lit(1)}),
            arrival_key,
            reach,
            "neighbours",
        )

    rows = apply_windows(
        events, ["account_id"], ["credttm", "is_new", "tblid"], add_neighbours
    )
    earlier_arrivals = F.filter("neighbours", lambda neighbour: neighbour < arrival_key)
    rows = rows.withColumn("latest", F.slice(earlier_arrivals["credttm"], 1, count))
    is_resolved = (size("latest") == count) | isnull(get("neighbours", reach - 1))
    return rows.select(
        *events.columns, "place", "latest", is_resolved.alias("is_certain")
    )


def _latest_with_extended_lookback(
    first_pass: DataFrame, count: int, reach: int
) -> DataFrame:
    """Retry the first stage for unresolved rows only, with a lookback of ``reach`` rows."""
    unresolved = first_pass.filter(_IS_UNRESOLVED)
    lookup_keys = unresolved.selectExpr(
        "account_id",
        "tblid as seeker",
        f"explode(sequence(greatest(place - {reach}, 1), place - 1)) as place",
    )
    matches = lookup_keys.join(first_pass, ["account_id", "place"]).filter(
        "not is_new or tblid < seeker"
    )
    timestamps = matches.groupBy(col("seeker").alias("tblid")).agg(_latest_times(count))
    is_resolved = size("latest").eqNullSafe(count) | (col("place") <= reach + 1)
    return unresolved.join(timestamps, "tblid", "left").withColumn(
        "is_certain", is_resolved
    )


def _latest_among_all(first_pass: DataFrame, count: int) -> DataFrame:
    """Run the second stage: return the ``latest`` predecessor timestamps of each unresolved row that has any."""
    events = first_pass.select(
        *_EVENT_COLUMNS, "is_new", expr(_IS_UNRESOLVED).alias("is_open")
    )
    events = salted_lookup_join(
        events,
        events.filter("is_open").select("account_id").distinct(),
        ["account_id"],
        "left_semi",
    )
    indexed = materialize(
        with_position_in_group(
            materialize(events), ["account_id"], ["is_new", "tblid"], "arrival"
        )
    )
    num_levels = indexed.agg(F.max("arrival")).first()[0].bit_length()
    # At each level, arrivals form runs of 2^level rows, and every second run probes the preceding one.
    exploded = indexed.selectExpr(
        "*", f"explode(sequence(0, {num_levels - 1})) as level"
    ).selectExpr(
        *_EVENT_COLUMNS,
        "is_open",
        "level",
        "shiftright(arrival, level + 1) as run",
        "getbit(arrival, level) = 1 as seeks",
    )
    probes = exploded.filter("is_open and seeks")
    candidates = salted_lookup_join(
        exploded.filter("not seeks"),
        probes.select(*_RUN_KEY).distinct(),
        _RUN_KEY,
        "left_semi",
    )
    ranked = over_sequences(
        materialize(probes.unionByName(candidates)),
        _RUN_KEY,
        ["credttm", "seeks", "tblid"],
        lambda rows, runs: runs.running(rows, sums={"rank": flag(~col("seeks"))}),
    )
    ranked = materialize(ranked)
    lookup_keys = ranked.filter("seeks and rank > 0").selectExpr(
        *_RUN_KEY,
        "tblid",
        f"explode(sequence(greatest(rank - {count - 1}, 1), rank)) as rank",
    )
    matches = salted_lookup_join(
        lookup_keys,
        ranked.filter("not seeks").select(*_RUN_KEY, "rank", "credttm"),
        [*_RUN_KEY, "rank"],
        "inner",
    )
    # Each row matches at most ``count`` timestamps per level, which bounds the collected list.
    return matches.groupBy("tblid").agg(_latest_times(count))


def _latest_times(count: int) -> Column:
    return F.slice(sort_array(collect_list("credttm"), asc=False), 1, count).alias(
        "latest"
    )
