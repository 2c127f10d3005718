"""Structured Streaming jobs over a post feed arriving as Parquet files.

* :func:`read_post_stream` reads the feed with the declared schema.  Redelivered copies of a
  post are identical, arrival time included, so dropping duplicates on
  ``(post_id, received_at)`` under a watermark on ``received_at`` keeps the state bounded:
  a key is forgotten once the watermark passes its arrival time.
* :func:`run_trending_stream` counts hashtags over sliding windows of arrival time with a
  stateful operator under a watermark, so a window is emitted once, when it has
  closed.  Each micro-batch ranks its closed windows (a closed window arrives whole in one
  batch) from spans of windows with one count, and writes them under ``batch=<id>``; a batch replayed after a failure is skipped
  when its ranking was already committed, so nothing is written twice or deleted.  Window and de-duplication state
  live in the checkpoint, and a restart resumes from it.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from kestrel.functions.text import hashtag_tokens
from kestrel.operators.hashtags import MICROS, trending_from_spans
from kestrel.session import output_dir
from kestrel.sources.sinks import glob_paths
from kestrel.sources.tables import POST_SCHEMA, table_path

DEFAULT_DELAY_SECONDS = 10
# Separate counts that the posts of one hashtag are spread over, and groups of hashtags that are counted together.
# A checkpoint holds the groups, so a stream that changes them needs a new one.
TAG_PARTS = 4
TAG_GROUPS = 1024
# Tables of change points that a count holds before it adds them up.
MOST_HELD = 64


def read_post_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``source_dir`` (optionally only names matching
    ``glob``) with the declared post schema, in file arrival order."""
    reader = spark.readStream.schema(POST_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_post_stream(posts: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Drop redelivered copies; columns ``post_id, received_at, text``."""
    return (
        posts.withWatermark("received_at", f"{delay_seconds} seconds")
        .dropDuplicates(["post_id", "received_at"])
        .select("post_id", "received_at", "text")
    )


def post_stream_job(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, glob: str | None = None,
    trigger: dict | None = None, delay_seconds: int = DEFAULT_DELAY_SECONDS, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the de-duplicating post stream into a Parquet sink (exactly-once through the
    sink's commit log).  ``trigger`` defaults to reading the files present at start and
    stopping; pass ``{"processingTime": "1 second"}`` to keep following the feed.  A post that
    arrives in a later micro-batch more than ``delay_seconds`` behind the newest one is dropped,
    so set it to the disorder of the files."""
    posts = distinct_post_stream(read_post_stream(spark, source_dir, glob, max_files_per_trigger), delay_seconds)
    return (
        posts.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_posts_once(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the post stream over the ``social_posts`` table of ``tables_dir`` until it has read
    everything, and return the de-duplicated posts from its sink.  The table may be one file or
    a folder of part files."""
    root, table = output_dir(spark, "read_post_stream", out_dir), table_path(tables_dir, "social_posts")
    is_folder = bool(glob_paths(spark, f"{table}/*"))
    source, glob = (table, None) if is_folder else (tables_dir, "social_posts.parquet")
    query = post_stream_job(spark, source, f"{root}/posts", f"{root}/checkpoint", glob=glob)
    query.awaitTermination()
    return spark.read.schema("post_id bigint, received_at timestamp, text string").parquet(f"{root}/posts")


_SPAN_SCHEMA = "hashtag string, first long, last long, n long"
_STATE_SCHEMA = "hashtags array<string>, ks array<long>, ds array<long>"


def _summed(points: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Change points ``(hashtag, k, d)``, each three columns, put together in order, one for each hashtag and ``k``."""
    hashtags, ks, ds = (np.concatenate(columns) for columns in zip(*points))
    codes, names = pd.factorize(hashtags)
    order = np.lexsort((ks, codes))
    codes, ks, ds = codes[order], ks[order], ds[order]
    firsts = np.flatnonzero((np.diff(codes, prepend=-1) != 0) | (np.diff(ks, prepend=0) != 0))
    return names[codes[firsts]], ks[firsts], np.add.reduceat(ds, firsts)


def _window_counter(length: int, slide: int):
    """The state function, per group of hashtags, of :func:`window_spans_stream` (times in microseconds).

    State: the change points ``(hashtag, k, d)`` of windows not yet emitted.  An occurrence at time
    ``t`` adds ``+1`` at the first window that covers it and ``-1`` after the last, so a window's
    count is the running sum of its hashtag's points up to it.  Each call folds in the new
    occurrences, emits every window the watermark has closed (count > 0 only) as spans
    ``(first, last, n)`` of consecutive windows with one count, keeps the rest, and sets an
    event-time timeout at the end of the earliest window still to emit, so closed windows are
    emitted in the same micro-batch for every tag.
    """

    def update(_, batches, state):
        points = []
        if state.exists:
            hashtags, ks, ds = state.get
            points.append((np.array(hashtags, object), np.array(ks, np.int64), np.array(ds, np.int64)))
        for pdf in batches:
            hashtags, t = pdf["hashtag"].to_numpy(dtype=object), pdf["t"].to_numpy(dtype=np.int64)
            points.append((hashtags, (t - length) // slide + 1, np.ones_like(t)))
            points.append((hashtags, t // slide + 1, -np.ones_like(t)))
            # Posts of a hot hashtag come in many batches, which are never all held at once.
            if len(points) > MOST_HELD:
                points = [_summed(points)]
        hashtag, k, d = _summed(points)
        # The points of a hashtag add up to 0, so one running sum serves them all.
        n, until = d.cumsum(), np.append(k[1:], 0)
        watermark = state.getCurrentWatermarkMs() * 1000
        # Strictly below the watermark, as for the timeouts: a group with new posts and an idle one
        # then emit a window in the same micro-batch, and it is ranked once.
        k_close = (watermark - length - 1) // slide
        closed = (k <= k_close) & (n > 0)
        # A count that goes on after the last closed window starts the windows still open.
        going, later = closed & (until > k_close), (k > k_close) & (d != 0)
        tags = [*hashtag[going], *hashtag[later]]
        if tags:
            ks = [k_close + 1] * int(going.sum()) + k[later].tolist()
            state.update((tags, ks, n[going].tolist() + d[later].tolist()))
            timeout_ms = -(-(min(ks) * slide + length) // 1000)
            state.setTimeoutTimestamp(max(timeout_ms, state.getCurrentWatermarkMs(), 1))
        else:
            state.remove()
        if closed.any():
            last = (until[closed] - 1).clip(max=k_close)
            yield pd.DataFrame({"hashtag": hashtag[closed], "first": k[closed], "last": last, "n": n[closed]})

    return update


def window_spans_stream(
    posts: DataFrame, length_seconds: int = 300, slide_seconds: int = 1, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Streaming ``(hashtag, first, last, n)``: the count of a hashtag in the closed windows ``first..last``
    (window ``k`` starts at ``k × slide``), each emitted once, when the watermark on arrival time has passed its end.

    The posts of a hashtag are counted in ``TAG_PARTS`` parts, so a hot tag keeps several tasks
    busy; a window is in up to as many spans of it, all in one micro-batch, whose ``n`` add up.
    The parts are counted in ``TAG_GROUPS`` groups, one call of the state function for each: most
    hashtags are rare, and a call for each of them would cost far more than its counting.

    Copies are dropped on ``(post_id, received_at)``, state that expires with the lateness
    delay.  Counting keeps, per hashtag, only the change points of its open windows – at most
    two per slide step of the window length plus the delay, however busy the tag – instead of
    one state row per (window, tag), and no row is copied into the 300 windows that cover it.
    """
    tags = distinct_post_stream(posts, delay_seconds).select(
        F.explode(hashtag_tokens(F.col("text"))).alias("hashtag"),
        F.pmod(F.xxhash64("post_id"), F.lit(TAG_PARTS)).alias("part"),
        F.unix_micros("received_at").alias("t"),
        "received_at",
    ).withColumn("group", F.pmod(F.xxhash64("hashtag", "part"), F.lit(TAG_GROUPS)))
    length, slide = length_seconds * MICROS, slide_seconds * MICROS
    return tags.groupBy("group").applyInPandasWithState(
        _window_counter(length, slide), _SPAN_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout,
    )


def run_trending_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, *,
    glob: str | None = None, k: int = 10, length_seconds: int = 300, slide_seconds: int = 1,
    delay_seconds: int = DEFAULT_DELAY_SECONDS, trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the trending-hashtag stream: the top ``k`` tags of every closed window, written
    once per window under ``sink_dir``.  ``trigger`` defaults to one-second micro-batches."""
    posts = read_post_stream(spark, source_dir, glob, max_files_per_trigger)
    spans = window_spans_stream(posts, length_seconds, slide_seconds, delay_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch whose ranking was already committed is skipped, so every window
        # is written once; an attempt that died before committing left no _SUCCESS and is
        # ignored by the reader.
        if glob_paths(spark, f"{sink_dir}/batch={batch_id}/attempt=*/_SUCCESS"):
            return
        trending_from_spans(batch, k, length_seconds, slide_seconds).write.parquet(f"{sink_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return (
        spans.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def read_trending_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every window ranking the stream has committed: one committed attempt per batch."""
    chosen = {}
    for marker in glob_paths(spark, f"{sink_dir}/batch=*/attempt=*/_SUCCESS"):
        attempt = marker.rsplit("/", 1)[0]
        chosen.setdefault(attempt.rsplit("/", 1)[0], attempt)
    schema = "window_start timestamp, window_end timestamp, rank int, hashtag string, n bigint"
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(chosen.values()))


def trending_hashtags_stream(
    spark: SparkSession, source_dir: str, *, out_dir: str, state_dir: str, k: int = 10, length_seconds: int = 300,
    slide_seconds: int = 1, delay_seconds: int = DEFAULT_DELAY_SECONDS, follow: bool = False,
) -> DataFrame:
    """Rank the hashtags of the posts under ``source_dir`` that earlier runs with this ``state_dir`` have not read;
    returns every window's ranking in ``out_dir``.  With ``follow`` the stream waits for more posts until it is stopped."""
    query = run_trending_stream(
        spark, source_dir, out_dir, state_dir, k=k, length_seconds=length_seconds, slide_seconds=slide_seconds,
        delay_seconds=delay_seconds, trigger=None if follow else {"availableNow": True})
    query.awaitTermination()
    return read_trending_sink(spark, out_dir)
