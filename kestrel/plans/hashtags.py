"""Batch jobs over the post feed: hashtags, sliding-window counts, trending tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import hashtags as ops
from kestrel.sources.tables import read_table


def posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts, redelivered copies included."""
    return read_table(spark, tables_dir, "social_posts")


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags of every post, one copy per ``post_id``."""
    return ops.extract_hashtags(posts_table(spark, tables_dir))


_TAGS = """
tags AS (
  SELECT post_id, received_at, unnest(string_split(text, ' ')) AS hashtag
  FROM (SELECT DISTINCT post_id, received_at, text FROM social_posts)
)"""

EXTRACT_HASHTAGS_SQL = f"WITH {_TAGS} SELECT post_id, received_at, hashtag FROM tags WHERE starts_with(hashtag, '#')"


def hashtag_window_counts(
    spark: SparkSession, tables_dir: str, length_seconds: int = 300, slide_seconds: int = 1
) -> DataFrame:
    return ops.window_counts(extract_hashtags(spark, tables_dir), length_seconds, slide_seconds)


# Brute force: every occurrence copied into each window that covers it.
_COUNTS = f"""
{_TAGS},
occ AS (SELECT hashtag, epoch_us(received_at) AS t FROM tags WHERE starts_with(hashtag, '#')),
win AS (
  SELECT hashtag, unnest(generate_series(
      CAST(floor((t - {{length_seconds}} * 1000000) / ({{slide_seconds}} * 1000000)) AS BIGINT) + 1,
      CAST(floor(t / ({{slide_seconds}} * 1000000)) AS BIGINT))) AS k
  FROM occ
),
counts AS (
  SELECT make_timestamp(k * {{slide_seconds}} * 1000000) AS window_start,
         make_timestamp(k * {{slide_seconds}} * 1000000 + {{length_seconds}} * 1000000) AS window_end,
         hashtag, count(*) AS n
  FROM win GROUP BY k, hashtag
)"""

HASHTAG_WINDOW_COUNTS_SQL = f"WITH {_COUNTS} SELECT window_start, window_end, hashtag, n FROM counts"


def trending_hashtags(
    spark: SparkSession, tables_dir: str, k: int = 10, length_seconds: int = 300, slide_seconds: int = 1
) -> DataFrame:
    return ops.trending_from_tags(extract_hashtags(spark, tables_dir), k, length_seconds, slide_seconds)


TRENDING_HASHTAGS_SQL = f"""
WITH {_COUNTS},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS INTEGER) AS rank
  FROM counts
)
SELECT window_start, window_end, rank, hashtag, n FROM ranked WHERE rank <= {{k}}
"""
