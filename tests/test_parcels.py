"""Tests for joining wide rows to results computed from a subset of their columns."""

import pytest
from pyspark.errors import PythonException

from riskweave.operators import parcels
from riskweave.operators.parcels import (
    ROW_LOCATOR,
    join_on_row_locator,
    with_row_locator,
)
from riskweave.sources.storage import CODEC_SETTING, materialize, write_table
from tests.support import assert_rows_equal

COLUMNS = (
    "id",
    "if(id % 3 = 0, null, repeat('₹', id % 4)) as text",
    "string(null) as blank",
    "timestamp_ntz'2025-03-09 02:30:00.000001' as wall_clock",
    "timestamp_seconds(id) as instant",
    "cast(id / 7 as decimal(9, 3)) as exact",
    "array(id, null) as list",
    "named_struct('day', date'0001-01-01') as record",
)


@pytest.mark.parametrize("is_stored", [True, False])
def test_row_locator_join_matches_each_result_to_its_source_row(
    spark, monkeypatch, is_stored
):
    monkeypatch.setattr(parcels, "BLOCK_ROWS", 7)
    df = spark.range(0, 120, 1, 3).selectExpr("id div 2 as id").selectExpr(*COLUMNS)
    indexed_df = with_row_locator(materialize(df) if is_stored else df)
    predicate = "id % 5 > 0 and id not between 20 and 35"
    derived_expr = "id * 2 as twice"
    results_df = (
        indexed_df.filter(predicate)
        .selectExpr(*ROW_LOCATOR, derived_expr)
        .repartition(4)
    )
    assert_rows_equal(
        join_on_row_locator(indexed_df, results_df),
        df.filter(predicate).selectExpr("*", derived_expr),
    )


def test_row_locator_join_rejects_duplicate_locators(spark):
    indexed_df = with_row_locator(materialize(spark.range(3))).selectExpr(
        "*", "explode(array(1, 2))"
    )
    with pytest.raises(PythonException, match="same place"):
        join_on_row_locator(indexed_df, indexed_df.select(*ROW_LOCATOR)).collect()


def test_write_table_uses_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    write_table(session.range(1), f"{tmp_path}/default")
    session.conf.set(CODEC_SETTING, "snappy")
    write_table(session.range(1), f"{tmp_path}/named")
    assert list(tmp_path.glob("default/*.zstd.parquet")) and list(
        tmp_path.glob("named/*.snappy.parquet")
    )
