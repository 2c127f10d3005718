"""Jobs over the rating events and the title catalog.

Each job reads the raw tables from ``tables_dir`` with their declared schemas.  The SQL
constants state the same results for DuckDB over views named after the raw tables; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import item_scores, popularity
from kestrel.session import output_dir
from kestrel.sources import loaders
from kestrel.sources.sinks import mark_complete
from kestrel.sources.tables import read_table


def ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings")


def titles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(item_id, title)`` by the latest-listing rule."""
    return loaders.item_titles(read_table(spark, tables_dir, "movie_catalog"))


def load_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate rating events (rating present and within 1..5) and write the clean table and a
    quarantine with a reason into a new run folder.  Returns the clean rows."""
    path = output_dir(spark, "load_ratings", out_dir)
    tagged = loaders.check_ratings(ratings_table(spark, tables_dir))
    loaders.write_checked(tagged, loaders.RATING_COLUMNS, path)
    mark_complete(spark, path)
    return loaders.read_valid(spark, path, loaders.RATING_COLUMNS)


LOAD_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM movie_ratings
WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
"""


def load_item_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the item dimension: one row per item, from its latest listing with a title."""
    path = output_dir(spark, "load_item_catalog", out_dir)
    items = loaders.latest_titles(read_table(spark, tables_dir, "movie_catalog"))
    items.write.parquet(path)
    mark_complete(spark, path)
    return spark.read.parquet(path)


LATEST_TITLE_SQL = """
SELECT item_id, arg_max(title, line_no) AS title, arg_max_null(release_date, line_no) AS release_date
FROM movie_catalog WHERE title IS NOT NULL GROUP BY item_id
"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per rating value."""
    return popularity.rating_histogram(ratings_table(spark, tables_dir))


RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM movie_ratings GROUP BY rating ORDER BY rating"


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per item, least rated first."""
    return popularity.item_popularity(ratings_table(spark, tables_dir))


ITEM_POPULARITY_SQL = "SELECT item_id, count(*) AS n FROM movie_ratings GROUP BY item_id ORDER BY n, item_id"


def popular_items_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per item with titles, least rated first."""
    return popularity.popular_items_named(ratings_table(spark, tables_dir), titles_table(spark, tables_dir))


_TITLES_CTE = """
titles AS (
  SELECT item_id, arg_max(title, line_no) AS title
  FROM movie_catalog WHERE title IS NOT NULL GROUP BY item_id
)"""

POPULAR_ITEMS_NAMED_SQL = f"""
WITH {_TITLES_CTE},
counts AS (SELECT item_id, count(*) AS n FROM movie_ratings GROUP BY item_id)
SELECT c.item_id, t.title, c.n FROM counts c LEFT JOIN titles t USING (item_id)
ORDER BY c.n, c.item_id
"""


def most_rated_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated items with titles."""
    return popularity.most_rated_items(ratings_table(spark, tables_dir), titles_table(spark, tables_dir), k)


MOST_RATED_ITEMS_SQL = f"""
WITH {_TITLES_CTE},
counts AS (SELECT item_id, count(*) AS n FROM movie_ratings GROUP BY item_id),
ranked AS (SELECT item_id, n, CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank FROM counts)
SELECT r.rank, r.item_id, t.title, r.n FROM ranked r LEFT JOIN titles t USING (item_id)
WHERE r.rank <= {{k}} ORDER BY r.rank
"""


def user_rating_history(spark: SparkSession, tables_dir: str, *, user_id: int) -> DataFrame:
    """Every rating line of ``user_id`` with titles."""
    return popularity.user_rating_history(
        ratings_table(spark, tables_dir), titles_table(spark, tables_dir), user_id
    )


def rating_stats_by_item(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    """Count, mean, lowest and highest valid rating per item with titles, best mean first."""
    return popularity.rating_stats_by_item(ratings_table(spark, tables_dir), titles_table(spark, tables_dir), min_count)


def fair_item_ranking(spark: SparkSession, tables_dir: str, reg: float = 10.0) -> DataFrame:
    """Items by how well they are liked, whatever habits their raters have; few ratings move a score less."""
    valid = loaders.valid_rows(loaders.check_ratings(ratings_table(spark, tables_dir)), loaders.RATING_COLUMNS)
    return item_scores.fair_item_ranking(valid, titles_table(spark, tables_dir), reg)


RATING_STATS_BY_ITEM_SQL = f"""
WITH {_TITLES_CTE},
stats AS (
  SELECT item_id, count(*) AS n, sum(rating) / count(*) AS mean_rating, min(rating) AS min_rating,
         max(rating) AS max_rating
  FROM movie_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id HAVING count(*) >= {{min_count}}
)
SELECT s.item_id, t.title, s.n, s.mean_rating, s.min_rating, s.max_rating
FROM stats s LEFT JOIN titles t USING (item_id) ORDER BY mean_rating DESC, n DESC, item_id
"""


USER_RATING_HISTORY_SQL = f"""
WITH {_TITLES_CTE}
SELECT r.item_id, t.title, r.rating, r.rated_at
FROM movie_ratings r LEFT JOIN titles t USING (item_id) WHERE r.user_id = {{user_id}}
"""
