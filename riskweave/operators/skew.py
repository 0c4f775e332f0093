"""Skewed key detection and salted joins.

A pooled account, a kiosk device or the null user can make up a large fraction of a table. A key is *skewed* when it
has more rows than one task should process. Skewed keys are detected from a sample sized by the task count rather than
the table, so they never outnumber the tasks. The sample only affects how work is distributed, never the results.

These functions scan their input an extra time, so pass materialized tables or cheap projections of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from riskweave.sources.storage import materialize

# Groups up to this size are never split. The session setting overrides the default.
MIN_SKEW_ROWS_SETTING = "spark.riskweave.minBusyRows"
MIN_SKEW_ROWS = 25_000
MAX_TASKS = 16_384
# Expected number of sampled rows for a key at the skew threshold.
SAMPLES_PER_TASK = 64
# Rows from each side that one task processes in a many-to-many join.
BLOCK_ROWS = 2_000
# Number of narrow rows that one task can sort and join in about 100 MB of memory.
SORT_ROWS = 200_000
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SEED = 7


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    shuffle_partitions = spark.conf.get(PARTITIONS_SETTING)
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    return min(
        MAX_TASKS,
        max(
            int(initial_partitions or shuffle_partitions),
            spark.sparkContext.defaultParallelism,
        ),
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily configure at least one shuffle partition per ``SORT_ROWS`` input rows.

    With a fixed partition count, every sort spills once the table is large enough. This overrides the session config
    and restores it on exit, because a ``repartition`` would prevent map-side reduction of skewed keys.
    """
    conf = rows.sparkSession.conf
    min_partitions = min(MAX_TASKS, ceil(rows.count() / SORT_ROWS))
    partition_counts = {
        name: conf.get(name)
        for name in (PARTITIONS_SETTING, INITIAL_PARTITIONS_SETTING)
    }
    overrides = {
        name: str(min_partitions)
        for name, count in partition_counts.items()
        if count and int(count) < min_partitions
    }
    if min_partitions > 1 and conf.get(ADVISORY_PARTITION_SIZE_SETTING, None) is None:
        # Sorting narrow rows takes about 10x their shuffle size, so Spark's default coalesces too many partitions.
        overrides[ADVISORY_PARTITION_SIZE_SETTING] = "8m"
    with ExitStack() as stack:
        for name, value in overrides.items():
            if (original_value := conf.get(name, None)) is None:
                stack.callback(conf.unset, name)
            else:
                stack.callback(conf.set, name, original_value)
            conf.set(name, value)
        yield


def get_min_skew_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(spark.conf.get(MIN_SKEW_ROWS_SETTING, str(MIN_SKEW_ROWS)))


@dataclass(frozen=True)
class TaskSample:
    """A table sample in which ``per_task`` rows represent the maximum load for one task."""

    rows: DataFrame
    per_task: int


def sample_for_skew(rows: DataFrame, min_rows: int | None = None) -> TaskSample | None:
    """Sample about ``SAMPLES_PER_TASK`` rows per task, or return None if the table has at most ``min_rows`` rows.

    A task should process at most one core's share of the table. For large tables, it is also capped at the average
    shuffle partition size; for medium-sized ones, partitions can be far too small to be worth splitting.
    """
    spark = rows.sparkSession
    total_rows = rows.count()
    min_rows = min_rows or get_min_skew_rows(spark)
    partition_rows = max(total_rows // get_shuffle_task_count(spark), 40 * min_rows)
    max_task_rows = max(
        min_rows,
        min(
            partition_rows,
            total_rows // min(spark.sparkContext.defaultParallelism, MAX_TASKS),
        ),
    )
    if total_rows <= max_task_rows:
        return None
    samples_per_task = min(max_task_rows, SAMPLES_PER_TASK)
    return TaskSample(
        rows.sample(fraction=samples_per_task / max_task_rows, seed=_SEED),
        samples_per_task,
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. A collision only causes a non-skewed key to be treated as skewed."""
    return xxhash64(*keys)


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``key_hash`` of each skewed key."""
    sample = sample_for_skew(rows.select(*keys))
    if sample is None:
        return []
    key_counts = sample.rows.groupBy(key_hash(keys).alias("key")).count()
    return [
        row.key for row in key_counts.filter(col("count") > sample.per_task).collect()
    ]


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    busy: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting any skewed join keys.

    A skewed key's rows are salted across all tasks, and its lookup rows are replicated for each salt. Adaptive query
    execution (AQE) isn't enough: it skips skew join optimization when one side is an aggregate. ``how`` is 'left',
    'inner', 'left_semi' or 'left_anti'. Pass the skewed key hashes of ``rows`` as ``busy`` if they are already known.
    """
    if busy is None:
        busy = find_skewed_keys(rows, keys)
    if not busy:
        return rows.join(table, list(keys), how)
    # Cast to the key types of ``rows``, since equal values only hash the same when their types match.
    join_key_hash = xxhash64(
        *[col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys]
    )
    num_salts = when(
        join_key_hash.isin(list(busy)), get_shuffle_task_count(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", _deterministic_salt(num_salts, rows))
    return salted.join(
        table.withColumn("_salt", _explode_salts(num_salts)), [*keys, "_salt"], how
    ).drop("_salt")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an 'inner' or 'left' join in which both sides may have many distinct rows per key.

    Both sides are salted to split a large key's output into a grid of blocks, each produced by a separate task.
    """
    block_rows = min(BLOCK_ROWS, get_min_skew_rows(left.sparkSession))
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        F.ceil(count_if("_left") / block_rows).cast("int").alias("_height"),
        F.ceil(count_if(~col("_left")) / block_rows).cast("int").alias("_width"),
    )
    grid_sizes = grid_sizes.filter("_height > 1 or _width > 1")
    if grid_sizes.isEmpty():
        return left.join(right, list(keys), how)
    grid_sizes = materialize(grid_sizes)
    height, width = (greatest(name, lit(1)) for name in ("_height", "_width"))
    left = (
        salted_lookup_join(left, grid_sizes, keys)
        .withColumn("_row", _deterministic_salt(height, left))
        .withColumn("_column", _explode_salts(width))
    )
    right = (
        salted_lookup_join(right, grid_sizes, keys)
        .withColumn("_column", _deterministic_salt(width, right))
        .withColumn("_row", _explode_salts(height))
    )
    right = right.drop("_height", "_width").withColumn("_matched", lit(True))
    # Blocks have small inputs but large outputs, so repartition explicitly to stop AQE coalescing them by input size.
    block_keys = [*keys, "_row", "_column"]
    num_partitions = get_shuffle_task_count(left.sparkSession)
    joined = left.repartition(num_partitions, *block_keys).join(
        right.repartition(num_partitions, *block_keys), block_keys, how
    )
    return joined.filter(col("_matched") | (width == 1)).drop(
        "_height", "_width", "_row", "_column", "_matched"
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized table with fewer files than cores, so expensive per-row work uses every core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if len(rows.inputFiles()) >= num_cores
        else rows.repartition(num_cores, *keys)
    )


def _deterministic_salt(count: Column, rows: DataFrame) -> Column:
    """Return a salt in [0, ``count``), hashed from the row's values so that it is stable across task retries."""
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return when(
        count > 1, pmod(xxhash64(*atomic_columns), count).cast("int")
    ).otherwise(0)


def _explode_salts(count: Column) -> Column:
    """Replicate the row once for each salt in [0, ``count``)."""
    return explode(sequence(lit(0), count - 1))
