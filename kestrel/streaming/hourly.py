"""Hourly reports on the hashtags of a post stream: which rise, and which a single account floods.

Each micro-batch drops redelivered posts, counts its hashtags by hour in Spark and adds the counts to the state
folder.  An hour is complete once a post has arrived that is later by the allowed delay; its report is then made from
the counts and written.  Counts and reports carry the number of their batch or hour in their folder's name and count only
when Spark has marked them complete, so a batch that is replayed after a failure adds nothing twice, and neither a
restart nor the cut into batches changes a row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import hashtag_tokens
from kestrel.operators.hashtags import flooded, rising
from kestrel.session import output_dir
from kestrel.sources.sinks import glob_paths
from kestrel.sources.tables import table_path
from kestrel.streaming.hashtags import DEFAULT_DELAY_SECONDS, read_post_stream

HOUR_SECONDS = 3600


class HourlyReport(NamedTuple):
    """What a report counts, and how it is made from the counts.

    A batch holds ``(hour, hashtag, user_id, post_id)``, one row per occurrence.  Counts have the columns ``keys`` and
    ``n``; the report has a column ``hour``, in hours since 1970, and may look one hour back.
    """

    keys: list[str]
    amount: Callable
    make: Callable[[DataFrame], DataFrame]
    count_schema: str
    schema: str


def rising_report(k: int) -> HourlyReport:
    return HourlyReport(
        ["hour", "hashtag"], lambda: F.count(F.lit(1)), lambda counts: rising(counts, k), "hour long, hashtag string, n long, newest long",
        "hour_start timestamp, rank int, hashtag string, n bigint, previous bigint, rise bigint")


def flooded_report(min_posts: int, min_share: float) -> HourlyReport:
    return HourlyReport(
        ["hour", "hashtag", "user_id"], lambda: F.countDistinct("post_id"), lambda counts: flooded(counts, min_posts, min_share),
        "hour long, hashtag string, user_id long, n long, newest long",
        "hour_start timestamp, hashtag string, user_id bigint, user_posts bigint, n bigint, share double")


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """One committed attempt of every folder that matches ``pattern``."""
    chosen = {}
    for marker in glob_paths(spark, f"{pattern}/attempt=*/_SUCCESS"):
        attempt = marker.rsplit("/", 1)[0]
        chosen.setdefault(attempt.rsplit("/", 1)[0], attempt)
    return sorted(chosen.values())


def _reported_hour(spark: SparkSession, out_dir: str) -> int | None:
    """The last hour (since 1970) that is reported, or None."""
    hours = [int(path.split("/hours-to=")[1].split("/")[0]) for path in _committed(spark, f"{out_dir}/hours-to=*")]
    return max(hours, default=None)


def report_hours(spark: SparkSession, report: HourlyReport, out_dir: str, state_dir: str, delay_seconds: int | None) -> None:
    """Write the report of all complete hours without one; if no delay is given every hour counts as complete."""
    parts = _committed(spark, f"{state_dir}/counts/batch=*")
    if not parts:
        return
    counts = spark.read.schema(report.count_schema).parquet(*parts)
    newest = counts.agg(F.max("newest")).first()[0]
    if newest is None:
        return
    complete = newest // HOUR_SECONDS if delay_seconds is None else (newest - delay_seconds) // HOUR_SECONDS - 1
    reported = _reported_hour(spark, out_dir)
    if reported is not None and complete <= reported:
        return
    first = -(1 << 40) if reported is None else reported
    made = report.make(counts.filter(F.col("hour").between(first, complete)).drop("newest"))
    hours = made.filter((F.col("hour") > first) & (F.col("hour") <= complete))
    start = F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_start")
    hours.select(start, *[c for c in made.columns if c != "hour"]).write.parquet(f"{out_dir}/hours-to={complete}/attempt={uuid.uuid4().hex}")


def read_report(spark: SparkSession, report: HourlyReport, out_dir: str) -> DataFrame:
    """Every hour's rows written so far."""
    parts = _committed(spark, f"{out_dir}/hours-to=*")
    return spark.read.schema(report.schema).parquet(*parts) if parts else spark.createDataFrame([], report.schema)


def run_report(
    spark: SparkSession, report: HourlyReport, source_dir: str, *, out_dir: str, state_dir: str, glob: str | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS, max_files_per_trigger: int | None = None, follow: bool = False, ends: bool = True,
) -> DataFrame:
    """Read the posts under ``source_dir`` that earlier runs with this ``state_dir`` have not read, and return
    the report in ``out_dir``.

    With ``follow`` the stream waits for more posts until it is stopped.  ``ends`` says that the feed ends with the
    posts present: the hours still open are then reported too, and posts that arrive for them later are not.
    """
    posts = read_post_stream(spark, source_dir, glob, max_files_per_trigger).withWatermark("received_at", f"{delay_seconds} seconds")
    tags = posts.dropDuplicates(["post_id", "received_at"]).select(
        "post_id", "user_id", F.unix_seconds("received_at").alias("second"), F.explode(hashtag_tokens(F.col("text"))).alias("hashtag"))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        if not _committed(spark, f"{state_dir}/counts/batch={batch_id}"):
            hourly = batch.withColumn("hour", F.floor(F.col("second") / HOUR_SECONDS))
            counts = hourly.groupBy(*report.keys).agg(report.amount().alias("n"), F.max("second").alias("newest"))
            counts.write.parquet(f"{state_dir}/counts/batch={batch_id}/attempt={uuid.uuid4().hex}")
        report_hours(spark, report, out_dir, state_dir, delay_seconds)

    query = (
        tags.writeStream.outputMode("append").option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(add_batch)
        .trigger(**({"processingTime": "10 seconds"} if follow else {"availableNow": True})).start()
    )
    query.awaitTermination()
    if ends and not follow:
        report_hours(spark, report, out_dir, state_dir, None)
    return read_report(spark, report, out_dir)


def rising_hashtags_stream(
    spark: SparkSession, source_dir: str, *, out_dir: str, state_dir: str, k: int = 10, follow: bool = False, ends: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The ``k`` hashtags that gained most on the hour before, for every hour of a feed; see :func:`run_report`."""
    return run_report(spark, rising_report(k), source_dir, out_dir=out_dir, state_dir=state_dir, follow=follow, ends=ends,
                      max_files_per_trigger=max_files_per_trigger)


def flooded_hashtags_stream(
    spark: SparkSession, source_dir: str, *, out_dir: str, state_dir: str, min_posts: int = 5, min_share: float = 0.25,
    follow: bool = False, ends: bool = True, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Accounts behind a large share of a hashtag's posts, for every hour of a feed; see :func:`run_report`."""
    return run_report(spark, flooded_report(min_posts, min_share), source_dir, out_dir=out_dir, state_dir=state_dir, follow=follow,
                      ends=ends, max_files_per_trigger=max_files_per_trigger)


def _over_table(spark: SparkSession, tables_dir: str, report: HourlyReport, root: str) -> DataFrame:
    """Run the stream over the whole table ``social_posts``, which may be one file or a folder of part files."""
    table = table_path(tables_dir, "social_posts")
    is_folder = bool(glob_paths(spark, f"{table}/*"))
    source, glob = (table, None) if is_folder else (tables_dir, "social_posts.parquet")
    return run_report(spark, report, source, out_dir=f"{root}/report", state_dir=f"{root}/state", glob=glob)


def rising_hashtags(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Every hour's fastest rising hashtags in the table of posts."""
    return _over_table(spark, tables_dir, rising_report(k), output_dir(spark, "rising_hashtags", out_dir))


RISING_HASHTAGS_SQL = """
WITH p AS (SELECT DISTINCT post_id, received_at, text FROM social_posts),
t AS (SELECT date_trunc('hour', received_at) AS hour_start, unnest(string_split(text, ' ')) AS hashtag FROM p),
c AS (SELECT hour_start, hashtag, count(*) AS n FROM t WHERE starts_with(hashtag, '#') GROUP BY ALL),
r AS (
  SELECT c.*, coalesce(b.n, 0) AS previous, c.n - coalesce(b.n, 0) AS rise
  FROM c LEFT JOIN c b ON b.hashtag = c.hashtag AND b.hour_start = c.hour_start - INTERVAL 1 HOUR
),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, hashtag) AS INTEGER) AS rank FROM r WHERE rise > 0)
SELECT hour_start, rank, hashtag, n, previous, rise FROM k WHERE rank <= {k}
"""


def flooded_hashtags(
    spark: SparkSession, tables_dir: str, min_posts: int = 5, min_share: float = 0.25, out_dir: str | None = None
) -> DataFrame:
    """Every hour's accounts that flood a hashtag in the table of posts."""
    return _over_table(spark, tables_dir, flooded_report(min_posts, min_share), output_dir(spark, "flooded_hashtags", out_dir))


FLOODED_HASHTAGS_SQL = """
WITH p AS (SELECT DISTINCT post_id, user_id, received_at, text FROM social_posts),
t AS (SELECT DISTINCT date_trunc('hour', received_at) AS hour_start, post_id, user_id, unnest(string_split(text, ' ')) AS hashtag FROM p),
u AS (SELECT hour_start, hashtag, user_id, count(*) AS user_posts FROM t WHERE starts_with(hashtag, '#') GROUP BY ALL),
n AS (SELECT *, CAST(sum(user_posts) OVER (PARTITION BY hour_start, hashtag) AS BIGINT) AS n FROM u)
SELECT hour_start, hashtag, user_id, user_posts, n, user_posts / n AS share FROM n
WHERE user_posts >= {min_posts} AND user_posts / n >= {min_share}
"""
