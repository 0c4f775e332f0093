"""Approximate maximum inner product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Vectors are hash-partitioned by id into shards, and queries into blocks. Each task indexes one shard and runs one block
of queries, so dense regions and duplicate vectors cannot cause skew. The per-shard results are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from riskweave.llm.arrays import concat_ranges
from riskweave.llm.scratch import materialize

_BITS = 32


@dataclass(frozen=True)
class ForestSearchConfig:
    """Configuration for an LSH forest search.

    Each task measures its recall against brute force on a sample of ``probe_queries`` queries, and tunes the number of
    candidates per query to reach ``target_recall`` on that sample. Clustered vectors need fewer than uniform ones.
    """

    neighbours: int = 20
    trees: int = 128
    target_recall: float = 0.96
    probe_queries: int = 128
    shard_rows: int = 16_384
    block_queries: int = 1_024
    seed: int = 1


class HashForest:
    """An LSH forest over a matrix of vectors. Each tree is a sorted array of hashes with one sign bit per hyperplane."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        # Add a coordinate that gives all vectors the same norm, so ranking by angle matches ranking by inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        augmented = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, augmented.shape[1], _BITS), np.float32
        )
        if augmented.shape[1] >= _BITS:
            self.planes = np.linalg.qr(self.planes).Q
        # Prefix each hash with its tree index so that one binary search covers all trees.
        self.tree_bits = np.arange(trees, dtype=np.int64) << _BITS
        self.strings = self._strings(augmented)
        hashes_by_tree = np.ascontiguousarray(self.strings.T)
        order = np.argsort(hashes_by_tree, axis=1)
        self.rows = order.reshape(-1)
        self.sorted = np.take_along_axis(hashes_by_tree, order, axis=1).reshape(-1)

    def query_strings(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's hash for every tree."""
        return self._strings(
            np.pad(
                queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
            )
        )

    def candidates(self, query_hashes: np.ndarray, leaf_budget: int) -> np.ndarray:
        """Collect rows by ascending all trees in lockstep from the longest prefix match until ``leaf_budget`` is reached."""
        _, starts, ends, visited_counts = self._ascent(query_hashes)
        level, last_tree = divmod(
            min(
                np.searchsorted(visited_counts.reshape(-1), leaf_budget),
                visited_counts.size - 1,
            ),
            len(query_hashes),
        )
        trees = np.arange(len(query_hashes))
        tree_levels = level - (trees > last_tree)
        is_candidate = np.zeros(len(self.strings), bool)
        is_candidate[
            self.rows[
                concat_ranges(
                    starts[tree_levels, trees],
                    ends[tree_levels, trees] - starts[tree_levels, trees],
                )
            ]
        ] = True
        return np.flatnonzero(is_candidate)

    def effort_to_meet(self, query_hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the minimum leaf budget at which each row appears in the query's ``candidates``."""
        min_unmatched_bits, _, _, visited_counts = self._ascent(query_hashes)
        unmatched_bits = _bit_lengths(self.strings[rows] ^ query_hashes)
        return visited_counts[
            unmatched_bits.min(axis=1) - min_unmatched_bits + 1,
            unmatched_bits.argmin(axis=1),
        ]

    def _ascent(
        self, query_hashes: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of bits left after the longest prefix match in any tree and, per level and tree, the start
        and end of the prefix's leaf range and the cumulative leaf count. Level 0 has no leaves; the last has them all.
        """
        positions = np.searchsorted(self.sorted, query_hashes)
        min_unmatched_bits = min(
            _bit_lengths(
                (
                    self.sorted.take([positions - 1, positions], mode="clip")
                    ^ query_hashes
                ).min()
            ),
            _BITS,
        )
        shifts = np.arange(min_unmatched_bits, _BITS + 1)
        prefixes = query_hashes[:, None] >> shifts << shifts
        starts, ends = (
            np.vstack(
                [positions, self.sorted.searchsorted(prefixes + (bound << shifts)).T]
            )
            for bound in (0, 1)
        )
        return (
            min_unmatched_bits,
            starts,
            ends,
            np.diff(ends - starts, axis=0, prepend=0).cumsum().reshape(starts.shape),
        )

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        vectors_f32 = vectors.astype(np.float32)
        sign_bits = [
            np.packbits(vectors_f32 @ planes > 0).view(">u4") for planes in self.planes
        ]
        return np.column_stack(sign_bits).astype(np.int64) + self.tree_bits


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Find each ``is_query`` row's nearest other rows. Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``vectors`` must have ``vec_id`` and ``embedding``; other columns are used only to evaluate ``is_query``. The score
    is the exact inner product in double precision, and ties go to the smaller id. Rows are dropped if the id is null,
    or the vector is null, empty, zero, or has a null or non-finite component. Duplicate ids are resolved by keeping the
    lexicographically smallest vector. Only vectors of the same dimension are compared. A query with fewer candidates
    than requested returns all of them. Empty input returns an empty DataFrame.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_df = vectors.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    prepared_df = valid_df.select(
        col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("is_query")
    )
    prepared_df = materialize(
        prepared_df.groupBy("vec_id").agg(
            F.min("vector").alias("vector"), bool_or("is_query").alias("is_query")
        )
    )
    num_vectors, num_queries = prepared_df.agg(count("*"), count_if("is_query")).first()
    num_shards = num_vectors // config.shard_rows + 1
    num_blocks = num_queries // config.block_queries + 1

    def assign_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, config, num_shards)

    index_df = prepared_df.withColumns(
        {
            "is_query": lit(False),
            "shard": assign_bucket(num_shards),
            "block": explode_buckets(num_blocks),
        }
    )
    queries_df = prepared_df.filter("is_query").withColumns(
        {"shard": explode_buckets(num_shards), "block": assign_bucket(num_blocks)}
    )
    tile_keys = ["shard", "block", "width"]
    # Tiles are small but expensive to search, so repartition explicitly to stop Spark coalescing them by input size.
    tiles = index_df.unionByName(queries_df).withColumn("width", size("vector"))
    tiles = tiles.repartition(
        min(2 * num_shards * num_blocks, 1 << 16), *tile_keys
    ).groupBy(*tile_keys)
    shard_results = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= config.neighbours)


def _search_tile(
    tile: pa.Table, config: ForestSearchConfig, num_shards: int
) -> pa.Table:
    tile = tile.sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    all_ids = tile["vec_id"].to_numpy()
    matrix = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    ids = all_ids[~is_query]
    vectors = matrix[~is_query]
    query_ids = all_ids[is_query]
    queries = matrix[is_query]
    if not len(ids) or not len(query_ids):
        return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
    forest = HashForest(vectors, config.trees, config.seed)
    query_hashes = forest.query_strings(queries)

    def select_top_k(
        query_index: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[ids[rows] != query_ids[query_index]]
        # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), queries[query_index])
        if len(rows) > config.neighbours:
            is_top_k = (
                scores >= np.partition(scores, -config.neighbours)[-config.neighbours]
            )
            rows, scores = rows[is_top_k], scores[is_top_k]
        order = np.argsort(-scores, kind="stable")[: config.neighbours]
        return rows[order], scores[order]

    # Calibrate on this shard's share of the top k: only those rows survive the merge, and they are the easiest to find.
    neighbours_per_shard = -(-config.neighbours // num_shards)
    probe_indices = np.random.default_rng(config.seed).permutation(len(queries))[
        : config.probe_queries
    ]
    required_budgets = []
    for probe_index, scores in zip(probe_indices, queries[probe_indices] @ vectors.T):
        scores[ids == query_ids[probe_index]] = -np.inf
        required_budgets.append(
            forest.effort_to_meet(
                query_hashes[probe_index], np.argsort(-scores)[:neighbours_per_shard]
            )
        )
    # Each row appears once per tree, so the lower bound on the budget guarantees enough distinct candidates.
    leaf_budget = max(
        np.quantile(np.concatenate(required_budgets), config.target_recall),
        (config.neighbours + 1) * config.trees,
    )

    rows, scores = zip(
        *[
            select_top_k(
                query_index, forest.candidates(query_hashes[query_index], leaf_budget)
            )
            for query_index in range(len(queries))
        ]
    )
    result_query_ids = np.repeat(query_ids, list(map(len, rows)))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": ids[np.concatenate(rows)],
            "score": np.concatenate(scores),
        }
    )
