"""Components, clusters and swap rounds on small made-up graphs."""

from __future__ import annotations

import random

import pytest

from quarry.operators import components


def joined(edges: list[tuple]) -> dict[tuple, int]:
    """The smallest vertex connected with each (graph, vertex), one edge after the other."""
    smallest = {(g, x): x for g, u, v in edges if u != v for x in (u, v)}
    for _ in smallest:
        before = dict(smallest)
        for g, u, v in edges:
            if u != v:
                smallest[g, u] = smallest[g, v] = min(smallest[g, u], smallest[g, v])
        if smallest == before:
            return smallest
    return smallest


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(1, 301), 300)
    edges = [(1, a, b) for a, b in zip(path, path[1:])]
    edges += [(2, 50, v) for v in range(40, 90)] + [(2, 7, 7), (2, 1, 2), (2, 2, 1), (2, 1, 2)]
    edges += [(3, rng.randrange(1, 200), rng.randrange(1, 200)) for _ in range(110)]
    found = components.connected_components(spark.createDataFrame(edges, "graph_id long, u long, v long")).collect()
    want = joined(edges)
    assert {(r.graph_id, r.vertex): r.component for r in found} == want and len(found) == len(want)
    sizes = {}
    for (g, _), c in want.items():
        sizes[g, c] = sizes.get((g, c), 0) + 1
    assert all(r["size"] == sizes[r.graph_id, r.component] for r in found)


def test_no_edges_have_no_components(spark):
    assert components.connected_components(spark.createDataFrame([(1, 4, 4)], "graph_id long, u long, v long")).collect() == []


@pytest.fixture(scope="module")
def rings(spark):
    """A ring whose neighbours differ in colour, and a clique-like graph whose colours lie together."""
    ring = [(1, v, [(v - 2) % 80 + 1, v % 80 + 1]) for v in range(1, 81)]
    blocks = [(2, v, [w for w in range(1, 41) if w != v and w % 4 == v % 4]) for v in range(1, 41)]
    return spark.createDataFrame(ring + blocks, "graph_id long, vertex long, neighbors array<long>").cache()
