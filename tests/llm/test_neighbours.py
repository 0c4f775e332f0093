"""Test LSH forest nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from riskweave.llm import queries
from riskweave.llm.neighbours import ForestSearchConfig, HashForest, nearest_neighbours
from tests.support import collect_rows


def recall(result: list[dict], vectors: np.ndarray) -> float:
    """Return the mean recall@20 and assert that ranks and scores are exact. IDs must be row indices into ``vectors``."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        expected_ids = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:20]
        actual = sorted(
            (row["rank"], -row["score"], row["vec_id"])
            for row in result
            if row["query_id"] == query_id
        )
        ranks, negated_scores, ids = zip(*actual)
        assert (
            ranks == tuple(range(1, 21))
            and actual == sorted(actual, key=lambda x: x[1:])
            and query_id not in ids
        )
        assert negated_scores == pytest.approx(-scores[list(ids)], rel=1e-12)
        recalls.append(len(set(ids) & set(expected_ids)) / 20)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    result = collect_rows(queries.embedding_neighbours(spark, sample_dir))
    assert recall(result, np.array(embeddings["embedding"].to_pylist())) >= 0.9


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 40)) * rng.lognormal(0, 0.7, (4000, 1))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(4000), "embedding": list(vectors)})
    )
    result = nearest_neighbours(
        df,
        col("vec_id") % 20 == 0,
        ForestSearchConfig(shard_rows=1500, block_queries=150),
    )
    assert recall(collect_rows(result), vectors) >= 0.9


def test_longest_prefix_matches_come_from_query_cluster():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((100, 64)), 30, axis=0
    ) + 0.3 * rng.standard_normal((3000, 64))
    forest = HashForest(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), trees=32, seed=1
    )
    query_hashes = forest.query_strings(vectors[:1])[0]
    narrow, wide, exhaustive = (
        set(forest.candidates(query_hashes, budget)) for budget in (40, 400, 10**6)
    )
    assert (
        narrow <= set(range(30)) <= wide and len(wide) < 300 and len(exhaustive) == 3000
    )
    min_budgets = forest.effort_to_meet(query_hashes, np.arange(3000))
    assert set(forest.candidates(query_hashes, min_budgets[77])) == set(
        np.flatnonzero(min_budgets <= min_budgets[77])
    )


def test_handles_invalid_vectors_ties_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors, 100)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (1, [5.0, 0.0]),
        (50, [1.0] * 3),
        (60, [-2.0] * 3),
    ]
    rows += [(vec_id, [2.0, 1.0]) for vec_id in range(2, 40)]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    vectors = vectors.withColumns(
        dict.fromkeys(["vector", "is_query", "shard", "score", "rank"], lit("extra"))
    )
    config = ForestSearchConfig(neighbours=3, shard_rows=16)
    is_query = col("vec_id").isin(0, 50) | (col("vec_id") >= 100)
    result = sorted(map(tuple, nearest_neighbours(vectors, is_query, config).collect()))
    assert result == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, 2.0), (50, 1, 60, -6.0)]
    assert nearest_neighbours(vectors.limit(0), is_query).collect() == []
