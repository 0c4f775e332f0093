"""Skew-aware window calculations over ordered groups of any size.

A standard window sends each group to one task. ``over_sequences`` does this for non-skewed groups, with one shuffle
for all operations. Skewed groups are instead range-partitioned into slices of consecutive rows. Each slice is its own
window partition, and state from earlier slices, such as their sum or last row, is joined from a table with one row
per slice. Slice boundaries use the full sort key, so even rows that share a timestamp can be split.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from riskweave.functions.numeric import flag, zero_if_null
from riskweave.operators import skew
from riskweave.sources.storage import materialize

Columns = Mapping[str, Column]
_SLICE = "_slice"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class GroupWindows:
    """Window operations for groups that fit in one task. Each method returns its input with additional columns."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self.partition = self.keys

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup table that has at most one row per group."""
        return rows.join(lookup, self.keys, "left")

    def totals(self, rows: DataFrame, aggregates: Columns) -> DataFrame:
        """Add aggregates computed over each row's entire group."""
        group_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )

    def count_equal(
        self, rows: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add the number of rows in the group that share this row's value in ``column``, which must be non-null."""
        return rows.withColumn(
            output_column, count("*").over(Window.partitionBy(*self.keys, column))
        )

    def running(
        self,
        rows: DataFrame,
        sums: Columns | None = None,
        maxima: Columns | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add running sums and maxima per group, including the current row; ``within`` adds partition columns."""
        running_window = self._window(within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {
                name: agg.over(running_window)
                for name, agg in _aggregates(sums, maxima).items()
            }
        )

    def previous(self, rows: DataFrame, values: Columns) -> DataFrame:
        """Add values from the previous row in the group, or nulls for the first row."""
        return rows.withColumns(
            {name: lag(value).over(self._window()) for name, value in values.items()}
        )

    def preceding(
        self, rows: DataFrame, value: Column, num_lags: int, output_column: str
    ) -> DataFrame:
        """Add an array of ``value`` from the previous ``num_lags`` rows, nearest first and padded with nulls."""
        window = self._window()
        return rows.withColumn(
            output_column,
            array(
                *[lag(value, offset).over(window) for offset in range(1, num_lags + 1)]
            ),
        )

    def trailing(
        self, rows: DataFrame, durations: Mapping[str, int], weight: Column
    ) -> DataFrame:
        """Add a rolling sum of ``weight`` per duration, over rows up to this one that are less than that much older.

        The first order column is the time. Each sum is the running total minus the expired total. Both are expanding
        frames, whereas Spark would re-aggregate a sliding frame for every row.
        """
        time_window = Window.partitionBy(*self.keys).orderBy(self.order[0])
        expired_frames = {
            name: time_window.rangeBetween(Window.unboundedPreceding, -duration)
            for name, duration in durations.items()
        }
        rolling_sums = {
            name: col("_so_far") - zero_if_null(F.sum(weight).over(frame))
            for name, frame in expired_frames.items()
        }
        return (
            self.running(rows, sums={"_so_far": weight})
            .withColumns(rolling_sums)
            .drop("_so_far")
        )

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.partition, *within).orderBy(*self.order)


class SlicedGroupWindows(GroupWindows):
    """Window operations for skewed groups that are split into slices.

    State carried between slices is materialized so that later operations don't recompute it. Broadcast tables have
    one row per skewed group or per slice, and ``skew.MAX_TASKS`` bounds both counts.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        boundaries: SliceBoundaries,
        is_busy: Column,
    ):
        super().__init__(keys, order)
        self.slicing = boundaries
        self.is_busy = is_busy
        self.partition = [*keys, _SLICE]

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        return super().attach(rows, broadcast(lookup.filter(self.is_busy)))

    def totals(self, rows: DataFrame, aggregates: Columns) -> DataFrame:
        totals = materialize(rows.groupBy(*self.keys).agg(*_alias_columns(aggregates)))
        return rows.join(
            broadcast(_declare_unique_keys(totals, self.keys)), self.keys, "left"
        )

    def count_equal(
        self, rows: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        total_count = F.sum("count").over(Window.partitionBy(*self.keys, column))
        counts = (
            rows.groupBy(*self.partition, column)
            .count()
            .withColumn(output_column, total_count)
            .drop("count")
        )
        return rows.join(materialize(counts), [*self.partition, column], "left")

    def running(
        self,
        rows: DataFrame,
        sums: Columns | None = None,
        maxima: Columns | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        sums, maxima = sums or {}, maxima or {}
        partition_keys = [*self.partition, *within]
        slice_totals = rows.groupBy(*partition_keys).agg(
            *_alias_columns(_aggregates(sums, maxima))
        )
        merge_aggs = _aggregates(
            {name: col(name) for name in sums}, {name: col(name) for name in maxima}
        )
        prefix_aggs = {
            f"_earlier_{name}": agg.over(self._earlier_slices(within))
            for name, agg in merge_aggs.items()
        }
        carryover = _declare_unique_keys(
            materialize(
                slice_totals.select(*partition_keys, *_alias_columns(prefix_aggs))
            ),
            partition_keys,
        )
        # With ``within``, the number of subgroups is unbounded, so let Spark choose the join strategy by size.
        joined = (
            super()
            .running(rows, sums, maxima, within)
            .join(carryover if within else broadcast(carryover), partition_keys, "left")
        )
        merged = {name: col(name) + zero_if_null(f"_earlier_{name}") for name in sums}
        merged |= {name: greatest(name, f"_earlier_{name}") for name in maxima}
        return joined.withColumns(merged).drop(*prefix_aggs)

    def previous(self, rows: DataFrame, values: Columns) -> DataFrame:
        previous_row = col("_previous")[0]
        rows = self.preceding(rows, struct(*_alias_columns(values)), 1, "_previous")
        return rows.withColumns({name: previous_row[name] for name in values}).drop(
            "_previous"
        )

    def preceding(
        self, rows: DataFrame, value: Column, num_lags: int, output_column: str
    ) -> DataFrame:
        reverse_rank = row_number().over(
            Window.partitionBy(*self.partition).orderBy(*map(desc, self.order))
        )
        ranked = rows.select(
            *self.partition, reverse_rank.alias("_back"), value.alias("_value")
        )
        tail = sort_array(collect_list(struct("_back", "_value")))["_value"]
        slice_tails = (
            ranked.filter(col("_back") <= num_lags)
            .groupBy(*self.partition)
            .agg(tail.alias("_tail"))
        )
        # Every slice in this table is non-empty, so looking back ``num_lags`` slices covers enough rows.
        lookback_window = (
            Window.partitionBy(*self.keys)
            .orderBy(desc(_SLICE))
            .rowsBetween(1, num_lags)
        )
        carryover = materialize(
            slice_tails.withColumn(
                "_tail", flatten(collect_list("_tail").over(lookback_window))
            )
        )
        slice_lags = super().preceding(
            rows.withColumn("_place", row_number().over(self._window())),
            value,
            num_lags,
            output_column,
        )
        lag_exprs = [
            f"if(_place > {offset}, {output_column}[{offset - 1}], get(_tail, {offset} - _place))"
            for offset in range(1, num_lags + 1)
        ]
        joined = slice_lags.join(
            broadcast(_declare_unique_keys(carryover, self.partition)),
            self.partition,
            "left",
        )
        return joined.withColumn(
            output_column, expr(f"array({', '.join(lag_exprs)})")
        ).drop("_place", "_tail")

    def trailing(
        self, rows: DataFrame, durations: Mapping[str, int], weight: Column
    ) -> DataFrame:
        """Add rolling sums, using expiry markers that subtract each timestamp's weight once the duration has elapsed.

        A marker's only non-null order column is the time. Nulls sort first, so it precedes data rows at that time.
        """
        time_column = self.order[0]
        negated_weight = -col("_weight")
        markers = [
            struct(
                (col(time_column) + duration).alias(time_column),
                *[
                    (negated_weight * int(other == name)).alias(other)
                    for other in durations
                ],
            )
            for name, duration in durations.items()
        ]
        weights_by_time = (
            rows.filter(weight != 0)
            .groupBy(*self.keys, time_column)
            .agg(F.sum(weight).alias("_weight"))
        )
        expiry_rows = weights_by_time.select(
            *self.keys, inline(array(*markers)), lit(True).alias("_marker")
        )
        combined = rows.withColumns(dict.fromkeys(durations, weight)).unionByName(
            expiry_rows, allowMissingColumns=True
        )
        combined = self.slicing.repeated_after(time_column, durations.values()).assign(
            combined
        )
        running_totals = self.running(
            combined, sums={name: col(name) for name in durations}
        )
        return running_totals.filter(col("_marker").isNull()).drop("_marker")

    def _earlier_slices(self, within: Sequence[str] = ()) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys, *within)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted range boundaries (``cuts``) for skewed groups. Each is a row's sort key (``place``) encoded as JSON."""

    place: Column
    cuts: Sequence[str]
    cuts_type: ArrayType

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID, the number of boundaries at or before it, with a binary search Spark can compile."""
        rows = rows.withColumns({"_sought": self.place, _SLICE: lit(0)})
        node_index = col(_SLICE)
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots_json = ",".join(self.cuts[(1 << bit) - 1 :: 2 << bit])
            pivot = get(
                from_json(
                    lit(f"[{pivots_json}]"), self.cuts_type, _LOSSLESS_JSON_OPTIONS
                ),
                node_index,
            )
            rows = rows.withColumn(
                _SLICE, node_index * 2 + flag(pivot <= col("_sought"))
            )
        return rows.drop("_sought")

    def repeated_after(
        self, time_column: str, offsets: Collection[int]
    ) -> SliceBoundaries:
        """Return these boundaries plus a copy shifted by each time offset, so shifted rows are also spread evenly."""
        boundaries = [json.loads(bound) for bound in self.cuts]
        shifted = [
            {"_group": bound["_group"], time_column: bound[time_column] + offset}
            for bound in boundaries
            for offset in offsets
        ]
        # Relies on a stable sort: at equal times, a shifted boundary must come first because its other fields are null.
        merged = sorted(shifted + boundaries, key=itemgetter("_group", time_column))
        return replace(self, cuts=[json.dumps(bound) for bound in merged])


def over_sequences(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    derive: Callable[[DataFrame, GroupWindows], DataFrame],
    busy: Sequence[int] | None = None,
    unread: Sequence[str] = (),
) -> DataFrame:
    """Add window columns by calling ``derive`` with the rows and a ``GroupWindows`` suited to their group sizes.

    Key and order columns must be non-null and together uniquely identify a row. Pass the skewed key hashes as ``busy``
    if they are already known, and list large columns that ``derive`` doesn't need in ``unread``.

    Sliced operations scan their input more than once, so the rows of skewed groups (and only those) are materialized
    without the ``unread`` columns, which are joined back at the end.
    """
    if busy is None:
        busy = skew.find_skewed_keys(rows, keys)
    if not busy:
        return derive(rows, GroupWindows(keys, order))
    is_skewed = skew.key_hash(keys).isin(list(busy))
    skewed = over_busy_sequences(rows.drop(*unread), keys, order, derive, is_skewed)
    if unread:
        skewed = skewed.join(
            rows.filter(is_skewed).select(*keys, *order, *unread), [*keys, *order]
        )
    non_skewed = derive(rows.filter(~is_skewed), GroupWindows(keys, order))
    # Slice tasks vary more in size, so put them first in the union to schedule them first.
    return skewed.select(*non_skewed.columns).union(non_skewed)


def over_busy_sequences(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    derive: Callable[[DataFrame, GroupWindows], DataFrame],
    is_busy: Column,
) -> DataFrame:
    """Run the skewed path of ``over_sequences`` for groups matching ``is_busy``, evaluating ``rows`` only once."""
    skewed_rows = materialize(rows.filter(is_busy))
    sample = skew.sample_for_skew(skewed_rows.select(*keys, *order), min_rows=2)
    boundaries = _compute_slice_boundaries(
        skewed_rows, sample, skew.key_hash(keys), order
    )
    return derive(
        boundaries.assign(skewed_rows),
        SlicedGroupWindows(keys, order, boundaries, is_busy),
    )


def with_position(
    rows: DataFrame, order: Sequence[str], output_column: str, weight: str | None = None
) -> DataFrame:
    """Add each row's zero-based position in the global sort order, or the total ``weight`` of the preceding rows.

    Each slice of the sort order is numbered independently, then offset by the total of the preceding slices.
    """
    increment = col(weight) if weight else lit(1)
    sample = skew.sample_for_skew(rows.select(*order), min_rows=2)
    sliced = _compute_slice_boundaries(rows, sample, lit(0), order).assign(rows)
    slice_totals = dict(sliced.groupBy(_SLICE).agg(F.sum(increment)).collect())
    offsets = [0]
    for slice_id in range(max(slice_totals, default=0)):
        offsets.append(offsets[-1] + slice_totals.get(slice_id, 0))
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col(_SLICE))
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.withColumn(
        output_column, offset + F.sum(increment).over(running_window) - increment
    ).drop(_SLICE)


def with_position_in_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add each row's zero-based position within its group."""
    numbered = over_sequences(
        rows,
        keys,
        order,
        lambda df, windows: windows.running(df, sums={output_column: lit(1)}),
    )
    return numbered.withColumn(output_column, col(output_column) - 1)


def _compute_slice_boundaries(
    rows: DataFrame, sample: skew.TaskSample | None, group: Column, order: Sequence[str]
) -> SliceBoundaries:
    """Pick evenly spaced sample rows as each group's boundaries. No sample means there are too few rows to split."""
    sort_key, boundaries_by_group = struct(group.alias("_group"), *order), {}
    if sample:
        # Slices are hash-partitioned across tasks, which only balances the load if each task gets several.
        stride = max(1, sample.per_task // 4)
        sorted_keys = sort_array(collect_list("place"))
        boundaries = F.filter(sorted_keys, lambda _, index: (index + 1) % stride == 0)
        grouped = sample.rows.select(sort_key.alias("place")).groupBy("place._group")
        boundaries_by_group = dict(
            grouped.agg(
                transform(
                    boundaries, lambda bound: to_json(bound, _LOSSLESS_JSON_OPTIONS)
                )
            ).collect()
        )
    sorted_boundaries = [
        bound
        for group_id in sorted(boundaries_by_group)
        for bound in boundaries_by_group[group_id]
    ]
    return SliceBoundaries(
        sort_key, sorted_boundaries, ArrayType(rows.select(sort_key).schema[0].dataType)
    )


def _declare_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tell the optimizer that ``keys`` are unique, so it can eliminate a join to ``df`` whose columns are unused."""
    return df.dropDuplicates(list(keys))


def _aggregates(sums: Columns | None, maxima: Columns | None) -> dict[str, Column]:
    sum_aggs = {
        name: F.sum(zero_if_null(value)) for name, value in (sums or {}).items()
    }
    return sum_aggs | {name: F.max(value) for name, value in (maxima or {}).items()}


def _alias_columns(columns: Columns) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
