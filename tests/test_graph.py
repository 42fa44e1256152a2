"""Tests comparing the graph algorithms with a reference breadth-first search."""

import random
from itertools import pairwise

import pytest

from riverstage.operators.graph import (
    connected_components,
    nearest_source,
    shortest_paths,
)
from tests.building import collect_rows, table

draw = random.Random(4)
CHAIN_EDGES = list(pairwise([0, *draw.sample(range(100, 400), 140)]))
GRAPHS = {
    "long chain": CHAIN_EDGES,
    "cycles, loops and repeats": [
        (draw.randrange(45), draw.randrange(45)) for _ in range(60)
    ]
    * 2,
    "hub below a chain": [
        *CHAIN_EDGES[:6],
        *[(CHAIN_EDGES[5][1], 1000 + n) for n in range(40)],
        *[(1000 + n, 999) for n in range(40)],
        *[(999, 2000 + n) for n in range(40)],
    ],
    "equally near sources": [(7, 20), (20, 21), (3, 22), (22, 21), (21, 7), (5, 5)],
}
SOURCE_NODES = [0, 3, 7]


def shortest_distances(edges, start) -> dict:
    distances, frontier, hops = {start: 0}, {start}, 0
    while frontier:
        hops += 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


def make_edge_table(edges):
    return table("origin INT, target INT", edges)


def test_shortest_paths(edges):
    assert collect_rows(shortest_paths(make_edge_table(edges))) == sorted(
        (start, end, hops)
        for start in {a for a, _ in edges}
        for end, hops in shortest_distances(edges, start).items()
        if hops
    )


def test_nearest_source(edges):
    expected = {}
    for source in SOURCE_NODES:
        for node, hops in shortest_distances(edges, source).items():
            expected[node] = min((hops, source), expected.get(node, (hops, source)))
    nearest_df = nearest_source(
        make_edge_table(edges), table("node INT", [(s,) for s in SOURCE_NODES])
    )
    assert collect_rows(nearest_df, "node", "hops", "source") == sorted(
        (n, *e) for n, e in expected.items()
    )


def test_connected_components(edges):
    undirected_edges = [
        (a, b) for edge in edges for a, b in (edge, edge[::-1]) if a != b
    ]
    expected = {
        (node, min(shortest_distances(undirected_edges, node)))
        for node, _ in undirected_edges
    }
    assert collect_rows(connected_components(make_edge_table(edges))) == sorted(
        expected
    )
