"""Connected components and shortest paths in an undirected graph, given as an edge list (a, b).

Both use the same code path at any scale. Each pass materializes the graph and frees the previous one, which keeps
lineage short and scratch usage low. Losing an executor requires recomputing at most one pass.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskweave.operators.skew import (
    key_hash,
    salted_lookup_join,
    get_min_skew_rows,
    get_shuffle_task_count,
)
from riskweave.session import register_pickle_by_value
from riskweave.sources.storage import ScratchTable

register_pickle_by_value(__name__)

# Maximum number of edges in a cluster searched by a single task.
MAX_CLUSTER_EDGES = 200_000


class _ContractionPass(NamedTuple):
    """The result of one contraction pass: a (node, into, degree) merge table and the key hashes of high-degree nodes."""

    merges: ScratchTable
    hubs: list[int]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a representative node of its ``component``."""
    passes = _contract(edges)
    mappings = [
        contraction.merges.rows.select("node", "into", col("into").alias("component"))
        for contraction in passes
    ]
    labels = ScratchTable(_resolve_final_labels(mappings, passes))
    _free_tables(*[contraction.merges for contraction in passes])
    return labels.rows


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``. Node ids must be strings.

    ``sources`` has one row per start node, with its name in ``source``. Ties are broken by the smallest name.

    The graph is partitioned to keep neighbourhoods together. Each pass searches all partitions in parallel from the
    frontier (nodes whose path just improved), so a path can advance many hops along a chain in a single pass.
    """
    partitioned_edges = _partition_edges(edges)
    partition_nodes = ScratchTable(
        partitioned_edges.rows.select(
            "piece", explode(array("a", "b")).alias("node")
        ).distinct()
    )
    initial_route = struct(lit(0).alias("hops"), "source").alias("route")
    routes = ScratchTable(
        sources.select("node", initial_route, lit(True).alias("improved"))
    )
    while not routes.rows.filter("improved").isEmpty():
        frontier = (
            routes.rows.filter("improved")
            .join(partition_nodes.rows, "node")
            .selectExpr("piece as woken", "node", "route")
        )
        cogrouped = partitioned_edges.rows.groupBy("piece").cogroup(
            frontier.groupBy("woken")
        )
        candidates = cogrouped.applyInArrow(
            _search_partition, "node string, offer struct<hops:int,source:string>"
        )
        routes_by_node = routes.rows.unionByName(
            candidates, allowMissingColumns=True
        ).groupBy("node")
        best_route = F.min(least("route", "offer"))
        is_improved = ~best_route.eqNullSafe(F.min("route"))
        previous_routes = routes
        routes = ScratchTable(
            routes_by_node.agg(is_improved.alias("improved"), best_route.alias("route"))
        )
        _free_tables(previous_routes)
    _free_tables(partitioned_edges, partition_nodes)
    return routes.rows.select("node", "route.*")


def _contract(
    edges: DataFrame, max_passes: int | None = None
) -> list[_ContractionPass]:
    """Run randomised contraction until no edges remain, up to ``max_passes``. Takes O(log n) passes, even for a chain."""
    spark, passes = edges.sparkSession, []
    graph = ScratchTable(edges.select("a", "b").filter("a != b"))
    while ((edge_count := graph.rows.count()) or not passes) and len(
        passes
    ) != max_passes:
        # The graph shrinks quickly, so scale the file count down with it.
        num_files = max(
            spark.sparkContext.defaultParallelism, edge_count // MAX_CLUSTER_EDGES
        )
        adjacency = graph.rows.selectExpr("stack(2, a, b, b, a) as (node, other)")
        merge_targets = adjacency.groupBy("node").agg(
            _merge_target(len(passes)).alias("into"), count("*").alias("degree")
        )
        merges = ScratchTable(merge_targets.coalesce(num_files))
        skew_threshold = max(
            get_min_skew_rows(spark), edge_count // get_shuffle_task_count(spark)
        )
        hubs = (
            merges.rows.filter(col("degree") > skew_threshold)
            .select(key_hash(["node"]))
            .collect()
            if edge_count > skew_threshold
            else []
        )
        passes.append(_ContractionPass(merges, [hub for hub, in hubs]))
        merged = _join_node_attribute(
            graph.rows, merges.rows, "into", passes[-1].hubs
        ).filter("a_into != b_into")
        canonical_edge = least("a_into", "b_into").alias("a"), greatest(
            "a_into", "b_into"
        ).alias("b")
        previous_graph = graph
        graph = ScratchTable(
            merged.select(*canonical_edge).distinct().coalesce(num_files)
        )
        _free_tables(previous_graph)
    _free_tables(graph)
    return passes


def _merge_target(pass_index: int) -> Column:
    """Select a node's merge target: the node or neighbour with the lowest hash, reseeded on each pass.

    To collapse star graphs, the first pass orders by node id and later even passes merge leaves into their neighbour.
    """
    if pass_index == 0:
        return F.min(least("node", "other"))
    node_hash, neighbour_hash = (
        xxhash64(endpoint, lit(pass_index)) for endpoint in ("node", "other")
    )
    min_hash_node = min_by(
        when(node_hash < neighbour_hash, col("node")).otherwise(col("other")),
        least(node_hash, neighbour_hash),
    )
    return (
        when(count("*") == 1, F.min("other")).otherwise(min_hash_node)
        if pass_index % 2 == 0
        else min_hash_node
    )


def _resolve_final_labels(
    mappings: Sequence[DataFrame], passes: Sequence[_ContractionPass]
) -> DataFrame:
    """Resolve each node to the last non-null ``component`` in its chain of merges."""
    labels = mappings[-1].select("node", "component")
    for mapping, contraction in reversed(list(zip(mappings[:-1], passes))):
        joined = salted_lookup_join(
            mapping, labels.toDF("into", "later"), ["into"], busy=contraction.hubs
        )
        labels = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels


def _partition_edges(edges: DataFrame) -> ScratchTable:
    """Assign each edge a partition id, ``piece``. This affects only the number of search passes, never the result.

    Each node belongs to the last cluster in its contraction that fits within the per-core edge limit. Edges are
    partitioned by the cluster of one endpoint, and edges between hubs are hashed individually.
    """
    graph = ScratchTable(edges.select("a", "b").filter("a != b"))
    edge_count = graph.rows.count()
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    edge_limit = min(MAX_CLUSTER_EDGES, edge_count // max(num_cores, 2) + 1)
    passes = _contract(graph.rows, edge_limit.bit_length())
    # A cluster's weight is the sum of its nodes' degrees.
    clusters, mappings = [], []
    weights = passes[0].merges.rows.selectExpr("node", "degree as weight")
    for contraction in passes:
        merges = contraction.merges.rows.select("node", "into")
        clusters.append(
            ScratchTable(
                merges.join(weights, "node")
                .groupBy("into")
                .agg(F.sum("weight").alias("weight"))
            )
        )
        weights = clusters[-1].rows.toDF("node", "weight")
        small_clusters = (
            clusters[-1]
            .rows.filter(col("weight") <= 2 * edge_limit)
            .selectExpr("into", "into as component")
        )
        mappings.append(
            salted_lookup_join(merges, small_clusters, ["into"], busy=contraction.hubs)
        )
    labels = ScratchTable(_resolve_final_labels(mappings, passes))
    labelled_edges = _join_node_attribute(
        graph.rows, labels.rows, "component", passes[0].hubs
    )
    partition_key = coalesce("a_component", "b_component", concat("a", "b"))
    partitioned_edges = ScratchTable(
        labelled_edges.select(
            "a",
            "b",
            pmod(xxhash64(partition_key), edge_count // edge_limit + 2).alias("piece"),
        )
    )
    _free_tables(
        graph, labels, *clusters, *[contraction.merges for contraction in passes]
    )
    return partitioned_edges


def _join_node_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, hubs: Sequence[int]
) -> DataFrame:
    """Join a node attribute onto both endpoints of each edge, as ``a_<column>`` and ``b_<column>``."""
    for endpoint in "ab":
        attributes = nodes.select(
            col("node").alias(endpoint), col(column).alias(f"{endpoint}_{column}")
        )
        edges = salted_lookup_join(edges, attributes, [endpoint], busy=hubs)
    return edges


def _free_tables(*tables: ScratchTable) -> None:
    for table in tables:
        table.free()


def _search_partition(edges: pa.Table, news: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra on one partition from the frontier in ``news``, omitting unchanged frontier routes."""
    frontier = {
        row["node"]: (row["route"]["hops"], row["route"]["source"])
        for row in news.to_pylist()
    }
    neighbours = defaultdict(list)
    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()) if frontier else ():
        neighbours[a].append(b)
        neighbours[b].append(a)
    best_routes = {}
    heap = sorted((*route, node) for node, route in frontier.items())
    while heap:
        hops, source, node = heapq.heappop(heap)
        if node not in best_routes:
            best_routes[node] = hops, source
            for neighbour in neighbours[node]:
                if neighbour not in best_routes:
                    heapq.heappush(heap, (hops + 1, source, neighbour))
    candidates = {
        node: route
        for node, route in best_routes.items()
        if route != frontier.get(node)
    }
    route_type = pa.struct({"hops": pa.int32(), "source": pa.string()})
    return pa.table(
        {
            "node": pa.array(list(candidates), pa.string()),
            "offer": pa.array(list(candidates.values()), route_type),
        }
    )
