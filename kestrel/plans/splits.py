"""Split jobs: per-user hold-out, k contiguous folds, random halves of the points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import splits as ops
from kestrel.operators.regression import complete_points
from kestrel.session import output_dir, shared_dir
from kestrel.sources.sinks import mark_complete
from kestrel.sources.tables import read_table, read_table_with_position

SORT = ["user_id", "item_id"]


def holdout_split(
    spark: SparkSession, tables_dir: str, start: int = 1, stop: int = 10, max_test: int = 100_000,
    out_dir: str | None = None,
) -> DataFrame:
    """Label every rating 'test' or 'base' and write both sets, each sorted by user then
    item, in one job: the labelled rows are range-sorted by (split, user, item) and written
    partitioned by split, so each set's part files list its rows in order."""
    path = output_dir(spark, "holdout_split", out_dir)
    ratings = read_table_with_position(spark, tables_dir, "movie_ratings")
    labelled = ops.holdout_split(ratings, start, stop, max_test, row_key=["_file", "_row"])
    labelled.orderBy("split", *SORT).write.partitionBy("split").parquet(path)
    mark_complete(spark, path)
    schema = labelled.select(*ops.RATING_COLUMNS, "split").schema
    return spark.read.schema(schema).parquet(path).select(*ops.RATING_COLUMNS, "split")


HOLDOUT_SPLIT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, user_id, item_id, rating NULLS FIRST) AS p
  FROM movie_ratings
),
c AS (
  SELECT *, row_number() OVER (ORDER BY rated_at NULLS FIRST, user_id, item_id, rating NULLS FIRST) AS g
  FROM r WHERE p BETWEEN {start} AND {stop}
)
SELECT user_id, item_id, rating, rated_at, 'test' AS split FROM c WHERE {max_test} <= 0 OR g <= {max_test}
UNION ALL
SELECT user_id, item_id, rating, rated_at, 'base' FROM c WHERE NOT ({max_test} <= 0 OR g <= {max_test})
UNION ALL
SELECT user_id, item_id, rating, rated_at, 'base' FROM r WHERE p NOT BETWEEN {start} AND {stop}
"""


def kfold_split(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Assign every rating to one of ``k`` contiguous folds of the global order and write the
    ``k`` test/base pairs, each sorted by user then item, under ``set=test_<i>`` and
    ``set=base_<i>``.

    All ``2k`` sets are written by one job: rows are range-partitioned by user and item once, then copied inside each
    task into the ``k`` sets they belong to (their own test set and the other folds' base sets) and sorted there, so
    every set's part files list its rows in order.
    """
    path = output_dir(spark, "kfold_split", out_dir)
    shared_dir(spark)
    # The global numbering inside is already checkpointed; the folds re-read it cheaply.
    folds = ops.kfold_split(read_table(spark, tables_dir, "movie_ratings"), k)
    member_of = F.array(*[
        F.when(F.col("fold") == i, F.lit(f"test_{i}")).otherwise(F.lit(f"base_{i}")) for i in range(1, k + 1)
    ])
    # The range also takes the time, so that a user who rated one item very often is split.
    ranged = folds.repartitionByRange(*SORT, "rated_at")
    sets = ranged.select(*ops.RATING_COLUMNS, F.explode(member_of).alias("set"))
    sets.sortWithinPartitions("set", *SORT).write.partitionBy("set").parquet(path)
    mark_complete(spark, path)
    return folds


KFOLD_SPLIT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY rated_at NULLS FIRST, user_id, item_id, rating NULLS FIRST) AS pos,
         count(*) OVER () AS n
  FROM movie_ratings
)
SELECT user_id, item_id, rating, rated_at, CAST(floor((pos - 1) * {k} / n) + 1 AS INTEGER) AS fold FROM r
"""


def points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regression_points")


def random_split_points(
    spark: SparkSession, tables_dir: str, weights: tuple[float, float] = (0.5, 0.5), seed: int = 42
) -> DataFrame:
    """Complete points with a random, seeded, partition-independent 'train'/'test' split."""
    return ops.random_split(complete_points(points_table(spark, tables_dir)), weights, seed)
