"""Tests comparing graph algorithms and fuzzy name matching with brute-force results on synthetic data."""

import itertools
import random
from collections import defaultdict

import pytest

from riskweave.operators import graph, matching
from tests.support import assert_rows_equal, collect_rows


def hop_distances(edges: list[tuple], start) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def find_nearest_sources(edges: list[tuple], sources) -> dict:
    nearest = {}
    for source in sources:
        for node, hops in hop_distances(edges, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    return nearest


def make_path_graph(prefix: str, length: int) -> list[tuple]:
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def make_mixed_graph() -> list[tuple]:
    """Return the edges of a star graph and a random graph, plus a self-loop and a duplicate edge."""
    rng = random.Random(2)
    random_edges = [
        (f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(70)
    ]
    return (
        [("hub", f"s{n}") for n in range(150)]
        + random_edges
        + [("x", "x"), ("y", "z"), ("z", "y")]
    )


def test_connected_components_handles_long_paths_and_stars(spark, any_group_size):
    edges = make_path_graph("c", 300) + make_mixed_graph()
    members = defaultdict(set)
    for node, component in graph.connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    ).collect():
        members[component].add(node)
    expected = {frozenset(hop_distances(edges, a)) for a, b in edges if a != b}
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in members.items())


def test_nearest_source_has_no_hop_limit_and_breaks_ties_by_smallest_source(
    spark, any_group_size
):
    edges = (
        make_path_graph("long", 90)
        + make_path_graph("short", 20)
        + make_path_graph("both", 16)
        + make_path_graph("none", 5)
        + make_mixed_graph()
    )
    sources = ["long0", "short0", "both0", "both16", "s7", "s3", "r1", "alone"]
    sources_df = spark.createDataFrame(
        [(node, node) for node in sources], ["node", "source"]
    )
    expected = [
        {"node": node, "hops": hops, "source": source}
        for node, (hops, source) in find_nearest_sources(edges, sources).items()
    ]
    assert_rows_equal(
        graph.nearest_source(spark.createDataFrame(edges, ["a", "b"]), sources_df),
        expected,
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize(
    "crowded_names", [1, 10_000], ids=["by deletions", "by thirds"]
)
def test_name_matching_finds_all_pairs_within_edit_distance(spark, crowded_names):
    rng = random.Random(4)
    alphabet = "ABÉ\U0001d400"
    names = []
    for length in (
        1,
        2,
        3,
        5,
        12,
        20,
        *range(matching.LONG_NAME_LENGTH - 2, matching.LONG_NAME_LENGTH + 3),
        150,
    ):
        original = rng.choices(alphabet, k=length)
        for _ in range(14):
            name = list(original)
            for _ in range(rng.randrange(4)):
                position = rng.choice([0, len(name), rng.randrange(len(name) + 1)])
                name[position : position + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            names.append("".join(name) or "A")
    columns = [
        "linked_fino_a_c_cif",
        "linked_fino_a_c_customer_name",
        "linked_fino_a_c_customer_dob",
    ]
    customers = [(f"{i:03d}", name, "1900-01-01") for i, name in enumerate(names)]
    expected = [
        {"cif_a": a[0], "cif_b": b[0], "name_distance": distance}
        for a, b in itertools.combinations(customers, 2)
        if abs(len(a[1]) - len(b[1])) <= 2
        and (distance := edit_distance(a[1], b[1])) <= 2
    ]
    assert_rows_equal(
        collect_rows(
            matching.find_duplicate_customers(
                spark.createDataFrame(customers, columns), crowded_names
            )
        ),
        expected,
    )
