"""Isolation forest persistence. A model is stored as a node table and a single-row metadata table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from riskweave.operators.forest import Forest
from riskweave.sources.storage import is_complete, write_table


def save_forest(forest: Forest, folder: str) -> None:
    """Save the model, overwriting any existing one.

    The metadata is written last, inside the node table's folder, so it can never be out of sync with the nodes.
    """
    write_table(forest.nodes, folder)
    metadata_df = forest.nodes.sparkSession.range(0, 1, 1, 1).select(
        lit(list(forest.features)).alias("features"),
        lit(forest.sample_size).alias("sample_size"),
        lit(forest.cutoff).cast("double").alias("cutoff"),
    )
    write_table(metadata_df, _metadata_folder(folder))


def load_forest(spark: SparkSession, folder: str) -> Forest:
    """Load a model written by ``save_forest``."""
    if not is_complete(spark, _metadata_folder(folder)):
        raise FileNotFoundError(f"There is no finished forest at {folder}")
    features, sample_size, cutoff = spark.read.parquet(_metadata_folder(folder)).first()
    return Forest(spark.read.parquet(folder), tuple(features), sample_size, cutoff)


def _metadata_folder(folder: str) -> str:
    # Spark skips names that begin with an underscore when it reads the node table.
    return f"{folder}/_model/description"
