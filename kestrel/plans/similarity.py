"""Item-to-item similarity jobs: co-rating pairs, the similarity matrix, and lookups.

The lookup jobs take the item as a required argument: without one they compute nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import similarity
from kestrel.plans.ratings import ratings_table, titles_table
from kestrel.session import output_dir
from kestrel.sources.sinks import mark_complete, write_table


def co_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of two items rated by one user (item_a < item_b), with both ratings."""
    return similarity.co_rating_pairs(ratings_table(spark, tables_dir))


_PAIRS_CTE = """
rated AS (SELECT user_id, item_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
pairs AS (
  SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id < b.item_id
)"""

CO_RATING_PAIRS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT user_id, item_a, item_b, x AS rating_a, y AS rating_b FROM pairs
"""

_SIMILARITIES_CTE = f"""{_PAIRS_CTE},
sums AS (
  SELECT item_a, item_b, sum(x * y) AS sxy, sum(x * x) AS sxx, sum(y * y) AS syy, count(*) AS strength
  FROM pairs GROUP BY item_a, item_b
),
sims AS (
  SELECT item_a, item_b,
         CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
         CAST(strength AS BIGINT) AS strength
  FROM sums
)"""


def item_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine score and co-rater count for every co-rated item pair."""
    return similarity.item_similarities(ratings_table(spark, tables_dir))


ITEM_SIMILARITIES_SQL = f"WITH {_SIMILARITIES_CTE} SELECT item_a, item_b, score, strength FROM sims"


def similar_items(
    spark: SparkSession, tables_dir: str, *, item_id: int,
    min_score: float = 0.97, min_strength: int = 50, k: int = 10,
) -> DataFrame:
    """The ``k`` items most similar to ``item_id`` above both thresholds, with titles."""
    return similarity.similar_items(
        ratings_table(spark, tables_dir), titles_table(spark, tables_dir),
        item_id, min_score, min_strength, k,
    )


SIMILAR_ITEMS_SQL = f"""
WITH {_SIMILARITIES_CTE},
titles AS (
  SELECT item_id, arg_max(title, line_no) AS title
  FROM movie_catalog WHERE title IS NOT NULL GROUP BY item_id
),
hits AS (
  SELECT CASE WHEN item_a = {{item_id}} THEN item_b ELSE item_a END AS item_id, score, strength
  FROM sims
  WHERE (item_a = {{item_id}} OR item_b = {{item_id}}) AND score > {{min_score}} AND strength > {{min_strength}}
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, strength DESC, item_id) AS INTEGER) AS rank FROM hits
)
SELECT r.rank, r.item_id, t.title, r.score, r.strength
FROM ranked r LEFT JOIN titles t USING (item_id) WHERE r.rank <= {{k}} ORDER BY r.rank
"""


def similar_items_for_user(
    spark: SparkSession, tables_dir: str, *, user_id: int, min_rating: float = 4.0,
    min_score: float = 0.97, min_strength: int = 50, k: int = 10,
) -> DataFrame:
    """Unrated items most similar to the items ``user_id`` rated highly, with titles."""
    return similarity.similar_items_for_user(
        ratings_table(spark, tables_dir), titles_table(spark, tables_dir),
        user_id, min_rating, min_score, min_strength, k,
    )


SIMILAR_ITEMS_FOR_USER_SQL = f"""
WITH {_SIMILARITIES_CTE},
titles AS (
  SELECT item_id, arg_max(title, line_no) AS title
  FROM movie_catalog WHERE title IS NOT NULL GROUP BY item_id
),
seeds AS (SELECT DISTINCT item_id FROM movie_ratings WHERE user_id = {{user_id}} AND rating >= {{min_rating}}),
mine AS (SELECT DISTINCT item_id FROM movie_ratings WHERE user_id = {{user_id}}),
links AS (
  SELECT item_b AS item_id, score FROM sims WHERE item_a IN (SELECT item_id FROM seeds)
    AND score > {{min_score}} AND strength > {{min_strength}}
  UNION ALL
  SELECT item_a AS item_id, score FROM sims WHERE item_b IN (SELECT item_id FROM seeds)
    AND score > {{min_score}} AND strength > {{min_strength}}
),
candidates AS (
  SELECT item_id, max(score) AS score, count(*) AS seeds FROM links
  WHERE item_id NOT IN (SELECT item_id FROM mine) GROUP BY item_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, seeds DESC, item_id) AS INTEGER) AS rank FROM candidates
)
SELECT r.rank, r.item_id, t.title, r.score, r.seeds
FROM ranked r LEFT JOIN titles t USING (item_id) WHERE r.rank <= {{k}}
"""


def similar_items_large(
    spark: SparkSession, tables_dir: str, *, item_id: int,
    min_score: float = 0.97, min_strength: int = 1000, k: int = 50, out_dir: str | None = None,
) -> DataFrame:
    """The cluster-scale lookup: the same rules as :func:`similar_items` with stricter
    defaults; reads the tables under ``tables_dir`` and writes the ranked list to ``out_dir``."""
    path = output_dir(spark, "similar_items_large", out_dir)
    ranked = similarity.similar_items(
        ratings_table(spark, tables_dir), titles_table(spark, tables_dir),
        item_id, min_score, min_strength, k,
    )
    write_table(ranked, path, sort_by=["rank"])
    mark_complete(spark, path)
    return spark.read.parquet(path)


def similar_items_all(
    spark: SparkSession, tables_dir: str, min_score: float = 0.97, min_strength: int = 50, k: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Write, for every item, its top ``k`` similar items (the neighbours table)."""
    path = output_dir(spark, "similar_items_all", out_dir)
    table = similarity.similar_items_table(
        similarity.item_similarities(ratings_table(spark, tables_dir)), min_score, min_strength, k
    )
    write_table(table, path, sort_by=["item_id", "rank"])
    mark_complete(spark, path)
    return spark.read.parquet(path)


SIMILAR_ITEMS_ALL_SQL = f"""
WITH {_SIMILARITIES_CTE},
q AS (SELECT * FROM sims WHERE score > {{min_score}} AND strength > {{min_strength}}),
both_ways AS (
  SELECT item_a AS item_id, item_b AS similar_item_id, score, strength FROM q
  UNION ALL
  SELECT item_b AS item_id, item_a AS similar_item_id, score, strength FROM q
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, strength DESC, similar_item_id)
                 AS INTEGER) AS rank
  FROM both_ways
)
SELECT item_id, rank, similar_item_id, score, strength FROM ranked WHERE rank <= {{k}}
"""


def write_item_similarities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole similarity matrix sorted by item pair into a new run folder."""
    path = output_dir(spark, "write_item_similarities", out_dir)
    write_table(similarity.item_similarities(ratings_table(spark, tables_dir)), path, sort_by=["item_a", "item_b"])
    mark_complete(spark, path)
    return spark.read.parquet(path)


def saved_similarities(spark: SparkSession, path: str) -> DataFrame:
    """The similarity matrix that :func:`update_item_similarities` saved in ``path``."""
    return spark.read.parquet(path).select("item_a", "item_b", "score", "strength")


def update_item_similarities(
    spark: SparkSession, tables_dir: str, since: str = "2025-12-01 00:00:00+00:00", until: str | None = None,
    saved: str | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Add the ratings from ``since`` on, and before ``until``, to a saved similarity matrix, and return the item
    pairs they change, with score and strength before and after.

    ``saved`` is the folder ``matrix`` of an earlier run that covers all ratings before ``since``.  Without one,
    that matrix is computed and saved first.  The updated matrix is in the folder ``matrix`` of this run.
    """
    path = output_dir(spark, "update_item_similarities", out_dir)
    ratings, start = ratings_table(spark, tables_dir), F.lit(since).cast("timestamp")
    old, new = ratings.filter(F.col("rated_at") < start), ratings.filter(F.col("rated_at") >= start)
    if until:
        new = new.filter(F.col("rated_at") < F.lit(until).cast("timestamp"))
    if saved is None:
        saved = f"{path}/before"
        write_table(similarity.similarity_sums(old), saved)
    updated = similarity.updated_similarities(spark.read.parquet(saved), old, new)
    write_table(updated, f"{path}/matrix", sort_by=["item_a", "item_b"])
    mark_complete(spark, path)
    return spark.read.parquet(f"{path}/matrix").filter(F.col("old_strength").isNotNull()).select(
        "item_a", "item_b", "score", "strength", "old_score", "old_strength")


UPDATE_ITEM_SIMILARITIES_SQL = """
WITH rated AS (
  SELECT user_id, item_id, rating, rated_at >= TIMESTAMPTZ '{since}' AS fresh FROM movie_ratings WHERE rating IS NOT NULL
),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y, a.fresh OR b.fresh AS fresh
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id < b.item_id
),
sums AS (
  SELECT item_a, item_b, sqrt(sum(x * x)) * sqrt(sum(y * y)) AS norm, sum(x * y) AS sxy, count(*) AS strength,
         sqrt(sum(x * x) FILTER (NOT fresh)) * sqrt(sum(y * y) FILTER (NOT fresh)) AS old_norm,
         sum(x * y) FILTER (NOT fresh) AS old_sxy, count(*) FILTER (NOT fresh) AS old_strength
  FROM pairs GROUP BY item_a, item_b
)
SELECT item_a, item_b, CASE WHEN norm = 0 THEN 0 ELSE sxy / norm END AS score, strength,
       CASE WHEN old_norm = 0 THEN 0 ELSE old_sxy / old_norm END AS old_score, old_strength
FROM sums WHERE strength > old_strength
"""


def report_lines(ranked: DataFrame, item_title: str | None, item_id: int) -> list[str]:
    """A titled text report of a :func:`similar_items` result (at most ``k`` rows)."""
    header = f"Top similar items for {item_title if item_title is not None else item_id}:"
    rows = ranked.orderBy("rank").collect()
    body = [f"{r['rank']:>3}. {r['title']}  score {r['score']:.4f}  strength {r['strength']}" for r in rows]
    return [header, *body] if body else [header, "  (no item passes both thresholds)"]


def item_title(spark: SparkSession, tables_dir: str, item_id: int) -> str | None:
    row = titles_table(spark, tables_dir).filter(F.col("item_id") == item_id).first()
    return row["title"] if row else None
