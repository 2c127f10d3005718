"""Counts over rating lines: the rating histogram and item popularity reports.

All counts are ``groupBy().count()``: a partial count per task, then one shuffle of at most one
row per key per task, so a blockbuster item holding a tenth of all rows costs no more than any
other key.  Titles are attached after counting, to one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import top_k


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``(rating, n)``: rows per rating value (null and off-scale values included)."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy("rating")


def item_counts(ratings: DataFrame) -> DataFrame:
    """``(item_id, n)``: rating lines per item, every row counting."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def item_popularity(ratings: DataFrame) -> DataFrame:
    """``(item_id, n)`` least rated first, ties by item id."""
    return item_counts(ratings).orderBy("n", "item_id")


def popular_items_named(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """``(item_id, title, n)`` least rated first; items without a title keep a null title."""
    return (
        item_counts(ratings)
        .join(titles, "item_id", "left")
        .select("item_id", "title", "n")
        .orderBy("n", "item_id")
    )


def most_rated_items(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, item_id, title, n)`` for the ``k`` most rated items, ties by item id."""
    top = top_k(item_counts(ratings), [F.desc("n"), F.asc("item_id")], k)
    return top.join(titles, "item_id", "left").select("rank", "item_id", "title", "n").orderBy("rank")


def user_rating_history(ratings: DataFrame, titles: DataFrame, user_id: int) -> DataFrame:
    """``(item_id, title, rating, rated_at)`` for every rating line of one user."""
    mine = ratings.filter(F.col("user_id") == F.lit(user_id))
    return mine.join(titles, "item_id", "left").select("item_id", "title", "rating", "rated_at")


def rating_stats_by_item(ratings: DataFrame, titles: DataFrame, min_count: int = 1) -> DataFrame:
    """``(item_id, title, n, mean_rating, min_rating, max_rating)`` over valid ratings (1 to 5)
    of items with at least ``min_count`` of them, best mean first, then more ratings, then id.

    All four statistics are partial aggregates, so a blockbuster item costs one row per task.
    """
    valid = ratings.filter(F.col("rating").between(1.0, 5.0))
    stats = valid.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("rating") / F.count(F.lit(1))).alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ).filter(F.col("n") >= min_count)
    return (
        stats.join(titles, "item_id", "left")
        .select("item_id", "title", "n", "mean_rating", "min_rating", "max_rating")
        .orderBy(F.desc("mean_rating"), F.desc("n"), F.asc("item_id"))
    )
