"""Jobs over the hero co-appearance graph.

Search jobs take ``source`` (and ``target``) as required arguments.  The SQL constants state the
results for DuckDB; searches use a recursive CTE over ``(vertex, depth)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import graph as ops
from kestrel.session import output_dir
from kestrel.sources import loaders
from kestrel.sources.sinks import mark_complete
from kestrel.sources.tables import read_table


def adjacency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hero_adjacency")


def named_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.named_heroes(read_table(spark, tables_dir, "hero_names"))


_NAMED = (
    "named AS (SELECT hero_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name "
    "FROM hero_names WHERE name IS NOT NULL)"
)
_EDGES = "edges AS (SELECT hero_id AS src, unnest(neighbor_ids) AS dst FROM hero_adjacency)"


def load_hero_adjacency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one consolidated neighbour list per hero."""
    path = output_dir(spark, "load_hero_adjacency", out_dir)
    ops_table = loaders.consolidate_adjacency(adjacency_table(spark, tables_dir))
    ops_table.write.parquet(path)
    mark_complete(spark, path)
    return spark.read.parquet(path)


LOAD_HERO_ADJACENCY_SQL = "SELECT hero_id, flatten(list(neighbor_ids)) AS neighbor_ids FROM hero_adjacency GROUP BY hero_id"


def load_hero_names(spark: SparkSession, tables_dir: str, id_below: int | None = None) -> DataFrame:
    """Named heroes, trimmed; optionally only ids below ``id_below``."""
    return loaders.named_heroes(read_table(spark, tables_dir, "hero_names"), id_below)


LOAD_HERO_NAMES_SQL = f"WITH {_NAMED} SELECT hero_id, name FROM named"


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_edges(adjacency_table(spark, tables_dir))


GRAPH_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst FROM edges"


def graph_vertices(spark: SparkSession, tables_dir: str, default: str = ops.DEFAULT_NAME) -> DataFrame:
    return ops.graph_vertices(adjacency_table(spark, tables_dir), named_table(spark, tables_dir), default)


_VERTICES = (
    "vertices AS (SELECT src AS hero_id FROM edges UNION SELECT dst FROM edges UNION SELECT hero_id FROM named)"
)

GRAPH_VERTICES_SQL = f"""
WITH {_NAMED}, {_EDGES}, {_VERTICES}
SELECT v.hero_id, coalesce(n.name, '{{default}}') AS name FROM vertices v LEFT JOIN named n USING (hero_id)
"""


def connection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.connection_counts(adjacency_table(spark, tables_dir))


_COUNTS = "counts AS (SELECT hero_id, CAST(sum(len(neighbor_ids)) AS BIGINT) AS connections FROM hero_adjacency GROUP BY hero_id)"

CONNECTION_COUNTS_SQL = f"WITH {_COUNTS} SELECT hero_id, connections FROM counts"


def connection_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many heroes have each listed-connection count (the degree distribution)."""
    return ops.connection_histogram(adjacency_table(spark, tables_dir))


CONNECTION_HISTOGRAM_SQL = f"WITH {_COUNTS} SELECT connections, count(*) AS heroes FROM counts GROUP BY connections"


def most_connected_heroes(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return ops.most_connected(adjacency_table(spark, tables_dir), named_table(spark, tables_dir), k)


def least_connected_heroes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.least_connected(adjacency_table(spark, tables_dir), named_table(spark, tables_dir), k)


def _ranked_counts_sql(order: str) -> str:
    return f"""
WITH {_NAMED}, {_COUNTS},
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank FROM counts)
SELECT r.rank, r.hero_id, n.name, r.connections FROM ranked r LEFT JOIN named n USING (hero_id)
WHERE r.rank <= {{k}}
"""


MOST_CONNECTED_SQL = _ranked_counts_sql("connections DESC, hero_id DESC")
LEAST_CONNECTED_SQL = _ranked_counts_sql("connections ASC, hero_id ASC")


def top_degree_heroes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.top_degree_heroes(adjacency_table(spark, tables_dir), named_table(spark, tables_dir), k)


TOP_DEGREE_SQL = f"""
WITH {_NAMED}, {_EDGES},
ends AS (SELECT src AS hero_id FROM edges UNION ALL SELECT dst FROM edges),
deg AS (SELECT hero_id, count(*) AS degree FROM ends GROUP BY hero_id),
ranked AS (
  SELECT d.hero_id, n.name, CAST(d.degree AS BIGINT) AS degree,
         CAST(row_number() OVER (ORDER BY d.degree DESC, d.hero_id) AS INTEGER) AS rank
  FROM deg d JOIN named n USING (hero_id)
)
SELECT rank, hero_id, name, degree FROM ranked WHERE rank <= {{k}}
"""


def direct_neighbors(spark: SparkSession, tables_dir: str, *, source: int) -> DataFrame:
    return ops.direct_neighbors(adjacency_table(spark, tables_dir), source)


DIRECT_NEIGHBORS_SQL = "SELECT hero_id FROM hero_adjacency WHERE list_contains(neighbor_ids, {source})"


def second_degree_neighbors(spark: SparkSession, tables_dir: str, *, source: int) -> DataFrame:
    return ops.second_degree_neighbors(adjacency_table(spark, tables_dir), source)


SECOND_DEGREE_NEIGHBORS_SQL = """
WITH d AS (SELECT DISTINCT hero_id FROM hero_adjacency WHERE list_contains(neighbor_ids, {source})),
reached AS (SELECT DISTINCT unnest(neighbor_ids) AS hero_id FROM hero_adjacency WHERE hero_id IN (SELECT hero_id FROM d))
SELECT hero_id FROM reached WHERE hero_id <> {source} AND hero_id NOT IN (SELECT hero_id FROM d)
"""


def degrees_of_separation(
    spark: SparkSession, tables_dir: str, *, source: int, target: int, max_depth: int = 10
) -> DataFrame:
    return ops.degrees_of_separation(adjacency_table(spark, tables_dir), source, target, max_depth)


# Shortest distances from the source by a recursive walk over (vertex, depth) pairs.
_DIST = """
bfs(hero_id, d) AS (
  SELECT CAST({source} AS BIGINT), 0
  UNION
  SELECT e.dst, b.d + 1 FROM bfs b JOIN (SELECT DISTINCT src, dst FROM edges) e ON e.src = b.hero_id
  WHERE b.d < {max_depth}
),
dist AS (SELECT hero_id, CAST(min(d) AS INTEGER) AS distance FROM bfs GROUP BY hero_id)"""

DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {_EDGES}, {_DIST},
hits AS (
  SELECT dist.distance + 1 AS degrees, count(*) AS directions
  FROM edges JOIN dist ON edges.src = dist.hero_id
  WHERE edges.dst = {{target}} AND dist.distance < {{max_depth}}
  GROUP BY dist.distance
)
SELECT CAST(degrees AS INTEGER) AS degrees, CAST(directions AS BIGINT) AS directions
FROM hits ORDER BY degrees LIMIT 1
"""


def hop_distances(spark: SparkSession, tables_dir: str, *, source: int, max_depth: int = 10) -> DataFrame:
    return ops.hop_distances(adjacency_table(spark, tables_dir), named_table(spark, tables_dir), source, max_depth)


HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {_NAMED}, {_EDGES}, {_DIST}
SELECT n.hero_id, n.name, dist.distance FROM named n LEFT JOIN dist USING (hero_id)
"""


def hop_distances_undirected(spark: SparkSession, tables_dir: str, *, source: int, max_depth: int = 10) -> DataFrame:
    """Hop distance from ``source`` to every named hero when co-appearance links count both
    ways; compare with :func:`hop_distances` on the mostly symmetric listing."""
    return ops.hop_distances(
        adjacency_table(spark, tables_dir), named_table(spark, tables_dir), source, max_depth, directed=False
    )


HOP_DISTANCES_UNDIRECTED_SQL = HOP_DISTANCES_SQL.replace(
    _EDGES,
    "edges AS (SELECT src, dst FROM (SELECT hero_id AS src, unnest(neighbor_ids) AS dst FROM hero_adjacency) "
    "UNION SELECT dst, src FROM (SELECT hero_id AS src, unnest(neighbor_ids) AS dst FROM hero_adjacency))",
)


def distance_to_hero(
    spark: SparkSession, tables_dir: str, *, source: int, target: int, max_depth: int = 10
) -> DataFrame:
    return ops.distance_to(adjacency_table(spark, tables_dir), named_table(spark, tables_dir), source, target, max_depth)


DISTANCE_TO_HERO_SQL = f"""
WITH RECURSIVE {_NAMED}, {_EDGES}, {_VERTICES}, {_DIST}
SELECT v.hero_id, dist.distance FROM vertices v LEFT JOIN dist USING (hero_id) WHERE v.hero_id = {{target}}
"""


def hop_distance_histogram(spark: SparkSession, tables_dir: str, *, source: int, max_depth: int = 10) -> DataFrame:
    return ops.hop_distance_histogram(
        adjacency_table(spark, tables_dir), named_table(spark, tables_dir), source, max_depth
    )


HOP_DISTANCE_HISTOGRAM_SQL = f"""
WITH RECURSIVE {_NAMED}, {_EDGES}, {_VERTICES}, {_DIST}
SELECT dist.distance, count(*) AS n FROM vertices v LEFT JOIN dist USING (hero_id) GROUP BY dist.distance
"""


def hero_pagerank(spark: SparkSession, tables_dir: str, reset: float = 0.15) -> DataFrame:
    """Influence of every hero: links from influential heroes weigh more than a plain connection count."""
    return ops.hero_pagerank(adjacency_table(spark, tables_dir), named_table(spark, tables_dir), reset)
