"""Laws of the seeded operators, on small made-up graphs and texts."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from quarry.operators import  triangles


@pytest.fixture(scope="module")
def stream(spark):
    """Operations on two made-up graphs: a dense one with late deletes, and a single edge."""
    rng = random.Random(4)
    edges = rng.sample(list(itertools.combinations(range(1, 26), 2)), 180)
    ops = [(1, u, v, "+") for u, v in edges] + [(1, u, v, "-") for u, v in edges[:20]] + [(2, 1, 2, "+")]
    rows = [(seq, *op) for seq, op in enumerate(ops)]
    return spark.createDataFrame(rows, "seq long, graph_id long, u long, v long, op string").cache()


def count_triangles(edges: set[tuple[int, int]]) -> int:
    return sum({(a, b), (a, c), (b, c)} <= edges for a, b, c in itertools.combinations(range(1, 26), 3))


def test_kappa_is_the_chance_of_three_live_edges_in_the_sample(stream):
    got = {r.graph_id: r for r in triangles.sample_size_kappa(stream, M=6).collect()}
    s, d = got[1].s, got[1].d
    assert (s, d, got[1].omega) == (160, 20, 6)
    fewer = sum(math.comb(s, j) * math.comb(d, 6 - j) for j in range(3)) / math.comb(s + d, 6)
    assert got[1].kappa == pytest.approx(1 - fewer)
    assert (got[2].s, got[2].d, got[2].kappa) == (1, 0, 0.0)


def test_estimates_are_exact_when_the_sample_holds_everything(stream):
    exact = {r.graph_id: r.triangles for r in triangles.triangle_count(stream).collect()}
    live = {(r.u, r.v) for r in triangles.live_edges(stream).where("graph_id = 1").collect()}
    assert exact == {1: count_triangles(live), 2: 0}
    per_graph, per_vertex = triangles.triangle_estimates(stream, M=1000)
    assert {r.graph_id: r.estimate for r in per_graph.collect()} == pytest.approx(exact)
    local = {(r.graph_id, r.vertex): r.triangles for r in triangles.local_triangle_counts(triangles.live_edges(stream)).collect()}
    assert {(r.graph_id, r.vertex): r.estimate for r in per_vertex.collect()} == pytest.approx(local)
    assert {r.graph_id: r.estimate for r in triangles.triangle_fixed_rate(stream, p=1.0).collect()} == pytest.approx(exact)


def test_edge_sample_is_bounded_live_and_repeatable(stream):
    live = {tuple(r) for r in triangles.live_edges(stream).select("graph_id", "u", "v").collect()}
    samples = [{tuple(r) for r in triangles.edge_sample(stream, M=40, seed=seed).collect()} for seed in (1, 1, 2)]
    assert samples[0] == samples[1] != samples[2]
    for sample in samples:
        assert sample <= live and 20 <= sum(graph == 1 for graph, *_ in sample) <= 40


@pytest.fixture(scope="module")
def ring(spark):
    """A made-up ring of 200 vertices with chords, and a graph of three vertices."""
    near = lambda v: [(v + step - 1) % 200 + 1 for step in (-7, -1, 1, 7)]
    rows = [(1, v, near(v)) for v in range(1, 201)] + [(2, 1, [2]), (2, 2, [1]), (2, 3, [])]
    return spark.createDataFrame(rows, "graph_id long, vertex long, neighbors array<long>").cache()


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: two equal but for blanks, a near copy, two others, and a null."""
    rng = random.Random(12)
    words = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(150))
    first = words()
    rows = [(1, first), (2, first.replace(" ", "  ")), (3, first[:-12] + "zzzzzz"), (4, words()), (5, words()), (6, None)]
    return spark.createDataFrame(rows, "doc_id long, content string")
