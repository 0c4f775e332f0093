"""Pack a corpus into training sequences with little padding, splitting only documents that exceed the context window."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from riskweave.llm.best_fit import Placement, plan_best_fit
from riskweave.llm.scratch import materialize
from riskweave.llm.tokenizing import Encoding, token_pieces
from riskweave.operators.skew import get_shuffle_task_count


def pack_documents(
    docs: DataFrame, encoding: Encoding, window: int = 2048
) -> DataFrame:
    """Split documents with ``token_pieces`` and assign each piece a position in a sequence; see ``pack_pieces``.

    A null or empty text yields one piece containing only the end-of-text token. Rows are not deduplicated, null and
    duplicate ids are passed through, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    return pack_pieces(token_pieces(docs, encoding, window), window)


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Assign each row with a ``length`` a ``sequence_id`` (contiguous, from 0) and an ``offset`` within that sequence.

    The packing is identical to best-fit decreasing over the whole DataFrame. Only piece counts per length are collected
    to the driver, so the sizes of the plan and both broadcasts are bounded by the window and the number of tasks.
    Pieces of equal length are ordered by hash. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    num_tasks = get_shuffle_task_count(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    tiebreaker = shiftrightunsigned(xxhash64("*"), 1)
    hashed_df = materialize(
        pieces.select(
            col("length").cast("long"),
            tiebreaker.alias("tie"),
            struct("*").alias("piece"),
        )
    )
    counts_by_length = dict(hashed_df.groupBy("length").count().collect())
    plan = plan_best_fit(counts_by_length, window)

    # Lengths can be heavily skewed, so split each length into task-sized hash ranges before assigning row numbers.
    rows_per_partition = max(1, sum(counts_by_length.values()) // (2 * num_tasks))
    range_widths = [
        (length, (2**63 - 1) // -(-count // rows_per_partition))
        for length, count in counts_by_length.items()
    ]
    partitioned_df = hashed_df.join(
        _broadcast_rows(spark, range_widths, "length", "step"), "length"
    ).withColumn("part", expr("tie div step"))
    partition_offsets, running_total = [], 0
    partition_sizes = partitioned_df.groupBy("length", "part").count().collect()
    for length, partition_id, size in sorted(
        partition_sizes, key=lambda row: (-row.length, row.part)
    ):
        partition_offsets.append((length, partition_id, running_total))
        running_total += size
    global_index = (
        col("base")
        + row_number().over(Window.partitionBy("length", "part").orderBy("tie"))
        - 1
    )
    with_offsets_df = partitioned_df.join(
        _broadcast_rows(spark, partition_offsets, "length", "part", "base"),
        ["length", "part"],
    )

    placements_df = with_offsets_df.withColumn("number", global_index).join(
        _broadcast_rows(spark, plan, *Placement._fields), "length"
    )
    return placements_df.filter(
        "number >= first and number < first + count"
    ).selectExpr(
        "piece.*",
        "sequence + (number - first) div each as sequence_id",
        "offset + (number - first) % each * length as offset",
    )


def _broadcast_rows(
    spark: SparkSession, rows: list[tuple], *column_names: str
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return broadcast(spark.createDataFrame(pa.table(columns)))
