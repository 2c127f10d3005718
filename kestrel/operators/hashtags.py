"""Hashtags of a post feed and their counts over sliding windows of arrival time.

Sliding-window counts without the fan-out
-----------------------------------------
``groupBy(window(ts, '300 seconds', '1 second'))`` copies every occurrence into 300 windows
before counting.  Here each occurrence instead becomes two *change points* on the axis of
window indexes: ``+1`` at the first window that covers it and ``-1`` just after the last.
After summing change points per ``(hashtag, index)`` – a partial aggregate, so the hot tag
of a bot is combined map-side – a running sum over each tag's sorted change points gives the
count of every window, constant between consecutive change points.  Each constant segment is
then expanded into its window rows inside the task that owns it.

The axis is cut into blocks of windows.  An occurrence whose windows lie in two blocks is counted
in both, so every block starts from zero and no task sums a tag's whole history.  The shuffle
carries about two rows per occurrence before combining, and a running sum sorts at most two rows
per window of its block, however many posts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import hashtag_tokens

MICROS = 1_000_000


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: redelivered copies are identical rows, so a hash ``distinct``
    over the columns the jobs use removes them."""
    return posts.select("post_id", "received_at", "text").distinct()


def extract_hashtags(posts: DataFrame, deduplicate: bool = True) -> DataFrame:
    """``(post_id, received_at, hashtag)``: every space-separated token starting with ``#``,
    exactly as written, repeats within a post kept.

    Redelivered copies are removed after extraction, on ``(post_id, position, …)``: the
    shuffle then carries short tags instead of whole post texts, and posts without hashtags
    never reach it.
    """
    tags = posts.select(
        "post_id", "received_at", F.posexplode(hashtag_tokens(F.col("text"))).alias("_pos", "hashtag")
    )
    if deduplicate:
        tags = tags.distinct()
    return tags.drop("_pos")


def _micros(seconds: int) -> int:
    return int(seconds) * MICROS


def _spans(tags: DataFrame, length_seconds: int, slide_seconds: int, ts: str) -> DataFrame:
    """``(hashtag, first, last, n)``: the first and last window that count an occurrence."""
    length, slide = _micros(length_seconds), _micros(slide_seconds)
    t = F.unix_micros(F.col(ts))
    return tags.select(
        "hashtag", (F.floor((t - F.lit(length)) / F.lit(slide)) + 1).cast("long").alias("first"),
        F.floor(t / F.lit(slide)).cast("long").alias("last"), F.lit(1).cast("long").alias("n"))


def _change_points(spans: DataFrame, block_windows: int) -> DataFrame:
    """``(hashtag, block, k, d)``: by how much a tag's count changes at window ``k``, counted from zero in each block.

    ``spans`` holds ``(hashtag, first, last, n)``: ``n`` occurrences in each of the windows ``first..last``."""
    size = F.lit(block_windows)
    blocks = F.sequence(F.floor(F.col("first") / size).cast("long"), F.floor(F.col("last") / size).cast("long"))
    changes = spans.select("*", F.explode(blocks).alias("block")).select("hashtag", "block", F.inline(F.array(
        F.struct(F.greatest("first", F.col("block") * size).alias("k"), F.col("n").alias("d")),
        F.struct((F.col("last") + 1).alias("k"), (-F.col("n")).alias("d")))))
    # The end of a block ends every count in it.
    inside = changes.filter(F.col("k") < (F.col("block") + 1) * size)
    return inside.groupBy("hashtag", "block", "k").agg(F.sum("d").alias("d"))


def _segments(points: DataFrame, block_windows: int, *keys: str) -> DataFrame:
    by_tag = Window.partitionBy(*keys, "hashtag").orderBy("k")
    return points.select(
        *keys, "hashtag", F.col("k").alias("k_from"),
        F.coalesce(F.lead("k").over(by_tag), (F.col("block") + 1) * F.lit(block_windows)).alias("k_to"),
        F.sum("d").over(by_tag.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
    ).filter(F.col("n") > 0)


def window_segments(
    tags: DataFrame, length_seconds: int = 300, slide_seconds: int = 1, ts: str = "received_at", block_windows: int = 86_400
) -> DataFrame:
    """``(block, hashtag, k_from, k_to, n)``: runs of consecutive window indexes ``k_from..k_to - 1``
    in which a tag has the same count ``n > 0`` (window ``k`` starts at ``k × slide``).

    Each block of ``block_windows`` windows is counted on its own, so a tag's history spreads over many tasks."""
    return _segments(_change_points(_spans(tags, length_seconds, slide_seconds, ts), block_windows), block_windows, "block")


def _with_times(rows: DataFrame, length_seconds: int, slide_seconds: int) -> DataFrame:
    length, slide = _micros(length_seconds), _micros(slide_seconds)
    return rows.withColumn("window_start", F.timestamp_micros(F.col("k") * F.lit(slide))).withColumn(
        "window_end", F.timestamp_micros(F.col("k") * F.lit(slide) + F.lit(length))
    )


def window_counts(
    tags: DataFrame, length_seconds: int = 300, slide_seconds: int = 1, ts: str = "received_at"
) -> DataFrame:
    """``(window_start, window_end, hashtag, n)`` for every window ``[start, start + length)``
    (``start`` a multiple of the slide since the epoch) holding at least one occurrence."""
    segments = window_segments(tags, length_seconds, slide_seconds, ts)
    rows = segments.select("hashtag", "n", F.explode(F.sequence("k_from", F.col("k_to") - 1)).alias("k"))
    return _with_times(rows, length_seconds, slide_seconds).select("window_start", "window_end", "hashtag", "n")


def _within_reach(segments: DataFrame, k: int, block_windows: int) -> DataFrame:
    """``segments`` without those that cannot be among the top ``k`` of any window.

    A tag's floor is its lowest count in a block, 0 if some window lacks it.  Every window of the block has ``k`` tags
    with at least the ``k``-th highest floor, so lower counts are never listed there.
    """
    by_tag, by_floor = Window.partitionBy("block", "hashtag"), Window.partitionBy("block").orderBy(F.desc_nulls_last("floor"))
    covered = F.sum(F.col("k_to") - F.col("k_from")).over(by_tag) == block_windows
    floor = F.when(covered, F.min("n").over(by_tag)).otherwise(0)
    # Each tag counts once, by its first segment.
    once = segments.withColumn("floor", F.when(F.row_number().over(by_tag.orderBy("k_from")) == 1, floor))
    bar = F.nth_value("floor", k).over(by_floor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return once.withColumn("bar", bar).filter(F.col("n") >= F.coalesce("bar", F.lit(0))).drop("floor", "bar")


def trending_from_spans(
    spans: DataFrame, k: int = 10, length_seconds: int = 300, slide_seconds: int = 1, block_windows: int = 600
) -> DataFrame:
    """:func:`trending` computed from ``(hashtag, first, last, n)``, ``n`` occurrences in each of the windows
    ``first..last``, without shuffling window rows.  Spans of one tag may overlap; their counts add up.

    Change points are dealt by block of ``block_windows`` consecutive windows (into an explicit number
    of partitions, so that adaptive execution does not merge the small shuffle into a few tasks).  There
    they become counts, are expanded into window rows and ranked, so these rows, by far the most, never
    cross the network.  A task holds the tags active in a block, however many posts name them; smaller
    blocks make smaller tasks and copy more change points.
    """
    partitions = max(int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16)
    points = _change_points(spans, block_windows).repartition(partitions, "block")
    segments = _within_reach(_segments(points, block_windows, "block"), k, block_windows)
    rows = segments.select("hashtag", "n", "block", F.explode(F.sequence("k_from", F.col("k_to") - 1)).alias("k"))
    order = Window.partitionBy("block", "k").orderBy(F.desc("n"), F.asc("hashtag"))
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return _with_times(ranked, length_seconds, slide_seconds).select("window_start", "window_end", "rank", "hashtag", "n")


def trending_from_tags(
    tags: DataFrame, k: int = 10, length_seconds: int = 300, slide_seconds: int = 1,
    block_windows: int = 600, ts: str = "received_at",
) -> DataFrame:
    """:func:`trending` computed from hashtag occurrences, see :func:`trending_from_spans`."""
    return trending_from_spans(_spans(tags, length_seconds, slide_seconds, ts), k, length_seconds, slide_seconds, block_windows)


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(window_start, window_end, rank, hashtag, n)``: the top ``k`` tags of every window by
    count, ties by tag (code point order).

    The rows are hash-partitioned on the window first, so the ranking sorts each row once after
    one shuffle.  (Left to itself Spark would add a map-side top-k cut, but the tasks upstream
    are split by tag and each holds only a few tags per window, so that cut prunes little and
    costs a second sort.)  A window holds one row per tag active in it, never a hot key's rows.
    """
    order = Window.partitionBy("window_start").orderBy(F.desc("n"), F.asc("hashtag"))
    return (
        counts.repartition("window_start")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", "hashtag", "n")
    )


def rising(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(hour, rank, hashtag, n, previous, rise)``: the tags that gained most on the hour before, for each hour.

    ``counts`` holds ``(hour, hashtag, n)``, any number of rows for one hour and tag.  Every row also counts as
    ``previous`` for the next hour, so one sum gives both.  Ties go by tag; tags without a gain are left out.
    """
    both = counts.select("hashtag", F.inline(F.array(
        F.struct("hour", "n", F.lit(0).cast("long").alias("previous")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(0).cast("long").alias("n"), F.col("n").alias("previous")))))
    summed = both.groupBy("hour", "hashtag").agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), "hashtag")
    gained = summed.withColumn("rise", F.col("n") - F.col("previous")).filter("rise > 0")
    ranked = gained.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("hour", "rank", "hashtag", "n", "previous", "rise")


def flooded(counts: DataFrame, min_posts: int = 5, min_share: float = 0.25) -> DataFrame:
    """``(hour, hashtag, user_id, user_posts, n, share)``: accounts with at least ``min_posts`` posts and the share
    ``min_share`` of a hashtag's posts in an hour.

    ``counts`` holds ``(hour, hashtag, user_id, n)``, posts by one user, any number of rows for the same three.
    """
    by_user = counts.groupBy("hour", "hashtag", "user_id").agg(F.sum("n").alias("user_posts")).filter(F.col("user_posts") >= min_posts)
    totals = counts.groupBy("hour", "hashtag").agg(F.sum("n").alias("n"))
    shared = by_user.join(totals, ["hour", "hashtag"]).withColumn("share", F.col("user_posts") / F.col("n"))
    return shared.filter(F.col("share") >= min_share).select("hour", "hashtag", "user_id", "user_posts", "n", "share")
