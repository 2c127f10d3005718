import pytest

from kestrel.operators import graph as ops

LINES = [(1, 1, [2]), (2, 1, [3]), (3, 2, [4, 4]), (4, 3, [4, 1]), (5, 4, [5]), (6, 6, [])]
NAMES = [(1, " ONE "), (2, "TWO"), (3, "THREE"), (4, "FOUR"), (6, "SIX")]


@pytest.fixture(scope="module")
def adjacency(spark):
    return spark.createDataFrame(LINES, "line_no long, hero_id long, neighbor_ids array<long>")


@pytest.fixture(scope="module")
def named(spark):
    from kestrel.sources.loaders import named_heroes

    return named_heroes(spark.createDataFrame(NAMES, "hero_id long, name string"))


def test_edges_keep_repeats(adjacency):
    edges = sorted(tuple(r) for r in ops.graph_edges(adjacency).collect())
    assert len(edges) == 7 and edges.count((2, 4)) == 2


def test_vertices_get_default_name(adjacency, named):
    got = dict(ops.graph_vertices(adjacency, named).collect())
    assert got == {1: "ONE", 2: "TWO", 3: "THREE", 4: "FOUR", 5: "Nobody", 6: "SIX"}


def test_connection_counts(adjacency):
    assert dict(ops.connection_counts(adjacency).collect()) == {1: 2, 2: 2, 3: 2, 4: 1, 6: 0}


def test_most_and_least_connected(adjacency, named):
    most = ops.most_connected(adjacency, named).collect()
    assert [(r["rank"], r.hero_id, r.name, r.connections) for r in most] == [(1, 3, "THREE", 2)]
    least = ops.least_connected(adjacency, named, k=2).collect()
    assert [(r["rank"], r.hero_id) for r in least] == [(1, 6), (2, 4)]


def test_top_degrees_skip_unnamed_and_isolated(adjacency, named):
    rows = ops.top_degree_heroes(adjacency, named).collect()
    assert [(r.hero_id, r.degree) for r in rows] == [(4, 4), (1, 3), (2, 3), (3, 3)]


def test_neighbours(adjacency):
    assert [r.hero_id for r in ops.direct_neighbors(adjacency, 1).collect()] == [3]
    assert [r.hero_id for r in ops.second_degree_neighbors(adjacency, 1).collect()] == [4]


@pytest.mark.parametrize("target,expected", [(4, (2, 3)), (5, (3, 1)), (1, (2, 1)), (6, None)])
def test_degrees_of_separation(adjacency, target, expected):
    rows = ops.degrees_of_separation(adjacency, 1, target).collect()
    assert [tuple(r) for r in rows] == ([expected] if expected else [])


def test_hop_distances(adjacency, named):
    got = {r.hero_id: r.distance for r in ops.hop_distances(adjacency, named, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 6: None}


def test_distance_to_unnamed_vertex_and_depth_cap(adjacency, named):
    assert [tuple(r) for r in ops.distance_to(adjacency, named, 1, 5).collect()] == [(5, 3)]
    assert [tuple(r) for r in ops.distance_to(adjacency, named, 1, 5, max_depth=2).collect()] == [(5, None)]
    assert ops.distance_to(adjacency, named, 1, 99).collect() == []


def test_undirected_distances(adjacency, named):
    got = {r.hero_id: r.distance for r in ops.hop_distances(adjacency, named, 6, directed=False).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 6: 0}
    got = {r.hero_id: r.distance for r in ops.hop_distances(adjacency, named, 4, directed=False).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 0, 6: None}


def test_histogram_sums_to_vertex_count(adjacency, named):
    got = dict(ops.hop_distance_histogram(adjacency, named, 1).collect())
    assert got == {0: 1, 1: 2, 2: 1, 3: 1, None: 1}


def test_search_agrees_with_distance(adjacency, named):
    degrees = ops.degrees_of_separation(adjacency, 1, 5).first()["degrees"]
    assert degrees == ops.distance_to(adjacency, named, 1, 5).first()["distance"]
