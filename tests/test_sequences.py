"""Tests that windows and joins over skewed keys match reference results and split hot keys across partitions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from riskweave.operators import skew
from riskweave.operators.sequences import (
    SlicedGroupWindows,
    over_sequences,
    with_position,
)
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: about half share one key, and about half of those share one timestamp."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["busy", f"k{rng.randrange(40)}"]),
            rng.choice([50, rng.randrange(100)]),
            number,
            rng.randrange(5),
        )
        for number in range(1_200)
    ]
    return spark.createDataFrame(
        rows, "key string, time bigint, number bigint, value bigint"
    )


def test_window_operations_match_brute_force(events, any_group_size):
    def add_window_columns(df, windows):
        sparse_col = when(col("number") % 97 == 0, col("number"))
        df = windows.count_equal(
            windows.totals(df, {"total": F.sum("value")}), "value", "equal"
        )
        df = windows.trailing(df, {"short": 1, "long": 30}, weight=col("value"))
        df = windows.previous(
            windows.running(df, {"so_far": col("value")}, {"top": sparse_col}),
            {"before": sparse_col},
        )
        return windows.running(df, sums={"nth": lit(1)}, within=["value"])

    groups, expected = defaultdict(list), []
    for row in sorted(
        collect_rows(events), key=lambda row: (row["time"], row["number"])
    ):
        groups[row["key"]].append(row)
    for group in groups.values():
        sparse_values = [
            row["number"] if row["number"] % 97 == 0 else None for row in group
        ]
        for i, row in enumerate(group):
            frame = group[: i + 1]
            derived = {
                "total": sum(other["value"] for other in group),
                "equal": sum(other["value"] == row["value"] for other in group),
                "short": sum(
                    other["value"] for other in frame if other["time"] > row["time"] - 1
                ),
                "long": sum(
                    other["value"]
                    for other in frame
                    if other["time"] > row["time"] - 30
                ),
                "so_far": sum(other["value"] for other in frame),
                "top": max(
                    (number for number in sparse_values[: i + 1] if number is not None),
                    default=None,
                ),
                "before": sparse_values[i - 1] if i else None,
                "nth": sum(other["value"] == row["value"] for other in frame),
            }
            expected.append(row | derived)
    assert_rows_equal(
        over_sequences(events, ["key"], ["time", "number"], add_window_columns),
        expected,
    )


def test_window_partition_size_is_bounded_with_tied_timestamps(
    events, split_small_groups
):
    def add_partition_label(df, windows):
        return df.withColumn("window", concat_ws("/", *windows.partition))

    partition_sizes = Counter(
        row["window"]
        for row in collect_rows(
            over_sequences(events, ["key"], ["time", "number"], add_partition_label)
        )
    )
    assert max(partition_sizes.values()) <= 1_200 / 8


@pytest.mark.parametrize("time", ["0L", "id"], ids=["one instant", "one burst"])
def test_rows_expiring_together_do_not_skew_window_partitions(
    spark, split_small_groups, monkeypatch, time
):
    partition_sizes = []
    original_running = SlicedGroupWindows.running

    def running_spy(windows, df, **aggregates):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(*windows.partition).count().collect()
        )
        return original_running(windows, df, **aggregates)

    monkeypatch.setattr(SlicedGroupWindows, "running", running_spy)
    events_df = spark.range(1_200).selectExpr("'busy' as key", f"{time} as time", "id")
    spans = {"day": 10**6, "week": 7 * 10**6}
    counts_df = over_sequences(
        events_df,
        ["key"],
        ["time", "id"],
        lambda df, windows: windows.trailing(df, spans, lit(1)),
    )
    assert counts_df.filter("day = id + 1 and week = id + 1").count() == 1_200
    assert max(partition_sizes) <= 1_200 / 8


def test_positions_follow_global_sort_order(events):
    sorted_rows = sorted(
        collect_rows(events), key=lambda row: (row["key"], row["time"], row["number"])
    )
    offsets = np.cumsum([0, *[row["value"] for row in sorted_rows]])
    sort_keys = ["key", "time", "number"]
    assert_rows_equal(
        with_position(events, sort_keys, "at"),
        [row | {"at": pos} for pos, row in enumerate(sorted_rows)],
    )
    assert_rows_equal(
        with_position(events, sort_keys, "at", "value"),
        [row | {"at": pos} for pos, row in zip(offsets, sorted_rows)],
    )


def test_only_skewed_keys_are_detected(events, split_small_groups):
    assert skew.find_skewed_keys(events, ["key"]) == [
        events.filter("key = 'busy'").select(skew.key_hash(["key"])).first()[0]
    ]
    assert skew.find_skewed_keys(events, ["number"]) == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(
    spark, events, split_small_groups, how
):
    df = events.withColumn("key", when(col("number") % 3 > 0, col("key")))
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("k1", 2), (None, 3), ("absent", 4)], "key string, extra int"
    )
    assert_rows_equal(
        skew.salted_lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_salted_lookup_join_supports_mixed_int_and_bigint_keys(
    spark, events, split_small_groups
):
    lookup_df = spark.createDataFrame([(50, "busy")], "time int, extra string")
    assert_rows_equal(
        skew.salted_lookup_join(events, lookup_df, ["time"]),
        events.join(lookup_df, "time", "left"),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_many_to_many_join_matches_unsalted_join(
    events, split_small_groups, how
):
    left_df = events.filter("number < 100").union(
        events.filter("number < 20").withColumn("key", lit("left only"))
    )
    right_df = events.filter("number >= 1100").selectExpr("key", "number as other")
    assert_rows_equal(
        skew.salted_many_to_many_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )
