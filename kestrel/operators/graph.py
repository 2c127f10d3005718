"""The hero co-appearance graph: edges, vertices, degrees, neighbours and hop distances.

The graph comes as a listing ``(line_no, hero_id, neighbor_ids)`` where one hero may span
several lines.  Edges are directed, one per listed neighbour, repeats and self-loops kept.

Breadth-first search runs as a short driver loop over DataFrames: the pre-aggregated edges are
laid out once, hash-partitioned by source and a destination salt and persisted, and each level
semi-joins the frontier to them on those keys, so only the frontier moves while the edges stay
put (a hub's edges are spread over several partitions by the salt; other vertices have one salt).  Each level's newly reached vertices are checkpointed to the shared folder, so every
vertex is written once, the visited set is a union of flat checkpoints, and a lost executor
costs one level, not the whole search.
Only one small number per level (a hit count, or whether the frontier is empty) reaches the
driver.  Hubs linked from everywhere are hot ``dst`` keys; every aggregate over edges is a
partial aggregate, so they are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.hubs import every_salt, salt_count, salt_of
from kestrel.operators.ranking import top_k
from kestrel.session import shared_dir

DEFAULT_NAME = "Nobody"
# Partitions a hub's out-edges are spread over during a search (see _search_edges).
DEFAULT_SALTS = 8

_VISITED_SCHEMA = T.StructType([
    T.StructField("hero_id", T.LongType(), False),
    T.StructField("distance", T.IntegerType(), False),
])


def graph_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one edge per listed neighbour."""
    return adjacency.select(F.col("hero_id").alias("src"), F.explode("neighbor_ids").alias("dst"))


def graph_vertices(adjacency: DataFrame, named: DataFrame, default: str = DEFAULT_NAME) -> DataFrame:
    """``(hero_id, name)`` for named heroes and every edge endpoint; unnamed ones get
    ``default``.  ``named`` is ``(hero_id, name)`` with trimmed non-null names."""
    edges = graph_edges(adjacency)
    ids = (
        edges.select(F.col("src").alias("hero_id"))
        .unionByName(edges.select(F.col("dst").alias("hero_id")))
        .unionByName(named.select("hero_id"))
        .distinct()
    )
    return ids.join(named, "hero_id", "left").select(
        "hero_id", F.coalesce(F.col("name"), F.lit(default)).alias("name")
    )


def connection_counts(adjacency: DataFrame) -> DataFrame:
    """``(hero_id, connections)``: listed neighbours summed over a hero's lines (out-degree,
    zeros included; ids only seen inside lists get no row)."""
    return adjacency.groupBy("hero_id").agg(
        F.sum(F.size("neighbor_ids")).cast("long").alias("connections")
    )


def connection_histogram(adjacency: DataFrame) -> DataFrame:
    """``(connections, heroes)``: how many heroes have each listed-connection count."""
    return (
        connection_counts(adjacency)
        .groupBy("connections")
        .agg(F.count(F.lit(1)).alias("heroes"))
        .orderBy("connections")
    )


def _ranked_connections(adjacency: DataFrame, named: DataFrame, k: int, order) -> DataFrame:
    top = top_k(connection_counts(adjacency), order, k)
    return top.join(named, "hero_id", "left").select("rank", "hero_id", "name", "connections").orderBy("rank")


def most_connected(adjacency: DataFrame, named: DataFrame, k: int = 1) -> DataFrame:
    """``(rank, hero_id, name, connections)``: most connections first; a tie goes to the
    larger id.  Heroes without a name keep a null name."""
    return _ranked_connections(adjacency, named, k, [F.desc("connections"), F.desc("hero_id")])


def least_connected(adjacency: DataFrame, named: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, hero_id, name, connections)``: fewest connections first (zeros included),
    ties by smaller id."""
    return _ranked_connections(adjacency, named, k, [F.asc("connections"), F.asc("hero_id")])


def degrees(adjacency: DataFrame) -> DataFrame:
    """``(hero_id, degree)``: in-degree plus out-degree over the edge list, repeats counted,
    a self-loop counting twice.  Out-degree comes from list sizes, with no explode."""
    out_degree = adjacency.select("hero_id", F.size("neighbor_ids").cast("long").alias("d"))
    in_degree = graph_edges(adjacency).select(F.col("dst").alias("hero_id"), F.lit(1).cast("long").alias("d"))
    return out_degree.unionByName(in_degree).groupBy("hero_id").agg(F.sum("d").alias("degree"))


def top_degree_heroes(adjacency: DataFrame, named: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, hero_id, name, degree)``: named heroes with the highest total degree."""
    candidates = degrees(adjacency).filter(F.col("degree") >= 1).join(named, "hero_id")
    top = top_k(candidates, [F.desc("degree"), F.asc("hero_id")], k)
    return top.select("rank", "hero_id", "name", "degree").orderBy("rank")


def direct_neighbors(adjacency: DataFrame, source: int) -> DataFrame:
    """``(hero_id)`` of every listing line that names ``source``: its in-neighbours, once per
    line."""
    return adjacency.filter(F.array_contains("neighbor_ids", F.lit(source))).select("hero_id")


def second_degree_neighbors(adjacency: DataFrame, source: int) -> DataFrame:
    """Distinct ids listed by heroes that list ``source``, minus ``source`` and those heroes."""
    listers = direct_neighbors(adjacency, source).distinct()
    reached = (
        adjacency.join(listers, "hero_id", "left_semi")
        .select(F.explode("neighbor_ids").alias("hero_id"))
        .distinct()
    )
    return reached.filter(F.col("hero_id") != F.lit(source)).join(listers, "hero_id", "left_anti")


def edge_multiset(adjacency: DataFrame) -> DataFrame:
    """``(src, dst, m)``: distinct directed edges with their multiplicity."""
    return graph_edges(adjacency).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))


def _search_edges(edges: DataFrame, salts: Column) -> DataFrame:
    """Edges laid out once for a search: hash-partitioned by ``(src, salt)`` and persisted,
    where ``salt`` comes from the destination, so a hub's edges spread over several
    partitions.  A level then joins on ``(src, salt)``: the edges keep their partitioning and
    only the frontier (one row per vertex and salt) moves."""
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.select("*", salt_of("dst", salts)).repartition(partitions, "src", "salt").persist()


def _frontier(vertices: DataFrame, salts: Column, *columns: str) -> DataFrame:
    return vertices.select(*columns, F.col("hero_id").alias("src")).select("*", every_salt(salts))


def _level(edges: DataFrame, frontier: DataFrame, salts: Column) -> DataFrame:
    """Edges leaving the frontier, aggregated per destination and checkpointed."""
    step = edges.join(_frontier(frontier, salts), ["src", "salt"], "left_semi")
    return step.groupBy("dst").agg(F.sum("m").alias("m")).checkpoint(eager=True)


def _union(levels: list[DataFrame]) -> DataFrame:
    visited = levels[0]
    for level in levels[1:]:
        visited = visited.unionByName(level)
    return visited


def _new_level(reached: DataFrame, levels: list[DataFrame], depth: int) -> DataFrame:
    """Vertices first reached at ``depth``, checkpointed.  Every vertex is written once, in
    the level that finds it; the visited set is the union of the level checkpoints."""
    fresh = reached.join(_union(levels), "hero_id", "left_anti")
    return fresh.select("hero_id", F.lit(depth).cast("int").alias("distance")).checkpoint(eager=True)


def degrees_of_separation(
    adjacency: DataFrame, source: int, target: int, max_depth: int = 10, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """``(degrees, directions)``: the first BFS level from ``source`` whose edges reach
    ``target``, and how many edges (repeats counted) do.  No row when no level within
    ``max_depth`` does.  With ``source == target`` this is the shortest cycle."""
    spark = adjacency.sparkSession
    shared_dir(spark)
    spread = salt_count(graph_edges(adjacency), "src", salts)
    edges = _search_edges(edge_multiset(adjacency), spread)
    levels = [spark.createDataFrame([(source, 0)], _VISITED_SCHEMA)]
    result = None
    try:
        for depth in range(1, max_depth + 1):
            reached = _level(edges, levels[-1].select("hero_id"), spread)
            hits = reached.filter(F.col("dst") == F.lit(target)).agg(F.sum("m")).first()[0]
            if hits:
                result = (depth, int(hits))
                break
            fresh = _new_level(reached.select(F.col("dst").alias("hero_id")), levels, depth)
            if fresh.isEmpty():
                break
            levels.append(fresh)
    finally:
        edges.unpersist()
    schema = "degrees int, directions bigint"
    return spark.createDataFrame([result] if result else [], schema)


def hop_levels(
    adjacency: DataFrame, source: int, max_depth: int = 10, directed: bool = True, salts: int = DEFAULT_SALTS,
    target: int | None = None,
) -> DataFrame:
    """``(hero_id, distance)`` for every vertex reached from ``source`` within
    ``max_depth`` hops (the source at 0); with ``directed=False`` every edge also counts in
    the reverse direction.  Unreached vertices have no row.  With a ``target`` the search stops at
    the level that reaches it."""
    spark = adjacency.sparkSession
    shared_dir(spark)
    listed, edges = graph_edges(adjacency), edge_multiset(adjacency).select("src", "dst")
    if not directed:
        listed, edges = (e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) for e in (listed, edges))
        edges = edges.distinct()
    spread = salt_count(listed, "src", salts)
    edges = _search_edges(edges, spread)
    levels = [spark.createDataFrame([(source, 0)], _VISITED_SCHEMA)]
    try:
        for depth in range(1, max_depth + 1):
            step = edges.join(_frontier(levels[-1], spread), ["src", "salt"], "left_semi")
            step = step.select(F.col("dst").alias("hero_id")).distinct()
            fresh = _new_level(step, levels, depth)
            if fresh.isEmpty():
                break
            levels.append(fresh)
            if target is not None and not fresh.filter(F.col("hero_id") == target).isEmpty():
                break
    finally:
        edges.unpersist()
    return _union(levels)


def hop_distances(
    adjacency: DataFrame, named: DataFrame, source: int, max_depth: int = 10, directed: bool = True
) -> DataFrame:
    """``(hero_id, name, distance)`` for every named hero; null distance when unreached."""
    levels = hop_levels(adjacency, source, max_depth, directed)
    return named.join(levels, "hero_id", "left").select("hero_id", "name", "distance")


def distance_to(
    adjacency: DataFrame, named: DataFrame, source: int, target: int, max_depth: int = 10
) -> DataFrame:
    """``(hero_id, distance)`` for ``target`` when it is a vertex (named or an edge
    endpoint); no row otherwise."""
    vertices = graph_vertices(adjacency, named).filter(F.col("hero_id") == F.lit(target)).select("hero_id")
    levels = hop_levels(adjacency, source, 0 if source == target else max_depth, target=target)
    return vertices.join(levels, "hero_id", "left").select("hero_id", "distance")


def hop_distance_histogram(
    adjacency: DataFrame, named: DataFrame, source: int, max_depth: int = 10
) -> DataFrame:
    """``(distance, n)``: vertices per hop distance from ``source``; unreached as null."""
    vertices = graph_vertices(adjacency, named).select("hero_id")
    levels = hop_levels(adjacency, source, max_depth)
    return (
        vertices.join(levels, "hero_id", "left")
        .groupBy("distance")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("distance")
    )


def pagerank(
    adjacency: DataFrame, reset: float = 0.15, tolerance: float = 5e-4, steps: int = 5, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """``(hero_id, score)`` for every vertex with incoming edges; all others score ``reset``.

    The scores solve ``score(v) = reset + (1 - reset) * S(v)``, where ``S(v)`` sums ``score(u) / out(u)`` over the
    edges u->v, repeated edges and self-loops included.  If one more step changes no score by more than
    ``tolerance * reset``, every score is within the share ``tolerance`` of the solution: the error solves the same
    equations with the change in the place of ``reset``.  The search stops there, whatever came before.

    ``steps`` steps run as one job and are checkpointed.  In a well-connected graph the remaining error then shrinks
    by nearly the same factor at every vertex, so the next job starts from where that shrinking would end.  Where this
    does not at least halve the change (the error may swing instead), the search goes on in plain steps, which always settle.
    """
    if not 0 < reset <= 1:
        raise ValueError("reset must be above 0 and at most 1")
    shared_dir(adjacency.sparkSession)
    multiset = edge_multiset(adjacency)
    out = multiset.groupBy("src").agg(F.sum("m").alias("out"))
    shares = multiset.join(out, "src").select("src", "dst", (F.col("m") / F.col("out")).alias("share"))
    spread = salt_count(graph_edges(adjacency), "src", salts)
    edges = _search_edges(shares, spread)
    scores = edges.select(F.col("dst").alias("hero_id")).distinct().withColumn("score", F.lit(1.0))
    leap, previous = True, float("inf")
    try:
        while True:
            for _ in range(steps):
                before = scores.select("hero_id", F.col("score").alias("before"))
                known = _frontier(scores, spread, "score")
                passed = edges.join(known, ["src", "salt"], "left").groupBy(F.col("dst").alias("hero_id")).agg(
                    F.sum(F.col("share") * F.coalesce("score", F.lit(reset))).alias("passed"))
                scores = passed.select("hero_id", (reset + (1 - reset) * F.col("passed")).alias("score"))
            change = F.col("score") - F.col("before")
            last = scores.join(before, "hero_id").withColumn("change", change).checkpoint()
            largest = last.agg(F.max(F.abs("change"))).first()[0] or 0.0
            if largest <= tolerance * reset:
                return last.select("hero_id", "score")
            leap, previous = leap and largest < previous / 2, largest
            ahead = (1 - reset) / reset if leap else 0.0
            scores = last.select("hero_id", (F.col("score") + F.col("change") * ahead).alias("score"))
    finally:
        edges.unpersist()


def hero_pagerank(adjacency: DataFrame, named: DataFrame, reset: float = 0.15, default: str = DEFAULT_NAME) -> DataFrame:
    """``(hero_id, name, score)``: every vertex with its influence, see :func:`pagerank`."""
    scores = pagerank(adjacency, reset)
    return graph_vertices(adjacency, named, default).join(scores, "hero_id", "left").select(
        "hero_id", "name", F.coalesce("score", F.lit(reset)).alias("score"))
