"""Influence scores against the exact solution of their linear equations."""

import numpy as np
import pytest

from kestrel.operators.graph import hero_pagerank
from kestrel.operators.hubs import every_salt, salt_count, salt_of
from kestrel.plans import graph

ADJACENCY = "line_no long, hero_id long, neighbor_ids array<long>"


def exact(edges, vertices, reset):
    at = {v: i for i, v in enumerate(sorted(vertices))}
    passed, out = np.zeros((len(at), len(at))), {}
    for src, _ in edges:
        out[src] = out.get(src, 0) + 1
    for src, dst in edges:
        passed[at[dst], at[src]] += (1 - reset) / out[src]
    return dict(zip(sorted(vertices), np.linalg.solve(np.eye(len(at)) - passed, np.full(len(at), reset))))


@pytest.mark.parametrize("lists, reset", [
    ({1: [2, 3], 2: [1]}, 0.15),
    ({1: [2], 2: [3], 3: [1]}, 0.15),
    ({1: [1, 1, 2, 2, 2], 2: [3], 4: [], 5: [1] * 7 + [6]}, 0.15),
    ({i: [0, (i * 7) % 50] for i in range(1, 60)} | {0: list(range(1, 60, 5))}, 0.3),
    ({1: []}, 0.15),
])
def test_small_graphs(spark, lists, reset):
    adjacency = spark.createDataFrame(list(zip(range(99), lists, lists.values())), ADJACENCY)
    names = spark.createDataFrame([(1, "ONE"), (77, "ALONE")], "hero_id long, name string")
    edges = [(src, dst) for src, to in lists.items() for dst in to]
    expected = exact(edges, {v for e in edges for v in e} | {1, 77}, reset)
    found = {r.hero_id: r for r in hero_pagerank(adjacency, names, reset).collect()}
    assert found.keys() == expected.keys() and found[77].name == "ALONE"
    for hero, score in expected.items():
        assert abs(found[hero].score - score) <= 1e-3 * score


def test_table(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    edges = [tuple(r) for r in graph.graph_edges(spark, tables).collect()]
    vertices = {r.hero_id for r in graph.graph_vertices(spark, tables).collect()}
    found = {r.hero_id: r.score for r in graph.hero_pagerank(spark, tables).collect()}
    expected = exact(edges, vertices, 0.15)
    assert found.keys() == expected.keys()
    assert max(abs(found[v] - s) / s for v, s in expected.items()) <= 1e-3
    assert min(found.values()) >= 0.15 and sum(found.values()) <= len(found) * 1.0005


def test_only_hubs_are_spread(spark):
    """A vertex with few edges needs its score in one place only; a hub's edges lie in several."""
    edges = spark.createDataFrame([(1, i) for i in range(50)] + [(i, 1) for i in range(2, 9)], "src long, dst long")
    count = salt_count(edges, "src", 8, most=1)
    salts = {}
    for src, salt in edges.select("src", salt_of("dst", count)).collect():
        salts.setdefault(src, set()).add(salt)
    assert len(salts[1]) > 1 and all(salts[i] == {0} for i in range(2, 9))
    copies = spark.createDataFrame([(1,), (2,), (3,)], "src long").select("src", every_salt(count)).collect()
    assert sorted(map(tuple, copies)) == [*((1, salt) for salt in range(8)), (2, 0), (3, 0)]
