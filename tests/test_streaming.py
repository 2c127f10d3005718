import datetime as dt

import pandas as pd
import pytest

from kestrel.operators import hashtags as batch
from kestrel.sources.tables import POST_SCHEMA
from kestrel.streaming import hashtags as stream

T0 = dt.datetime(2026, 3, 1)


def _post(pid, seconds, text):
    t = T0 + dt.timedelta(seconds=seconds)
    return (pid, 1, t, t, None, text)


# Made-up posts for the test: repeats, a redelivered copy, case variants and a lone '#'.
FIRST = [_post(1, 0, "#a #b"), _post(2, 10, "#a"), _post(2, 10, "#a"), _post(3, 200, "x #A #")]
SECOND = [_post(4, 320, "#b #b"), _post(5, 650, "#a")]
# End-of-feed post without hashtags: moves event time past every window of the feed.
END = [_post(6, 5000, "end")]


def _write(spark, rows, path):
    spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.parquet(path)


def test_trending_stream_survives_restart_and_matches_batch(spark, out_dir):
    feed, sink, checkpoint = f"{out_dir}/feed", f"{out_dir}/sink", f"{out_dir}/checkpoint"

    def run():
        query = stream.run_trending_stream(spark, f"{feed}/*", sink, checkpoint, k=2,
                                           length_seconds=60, slide_seconds=10, trigger={"availableNow": True})
        query.awaitTermination()

    _write(spark, FIRST, f"{feed}/1")
    run()
    _write(spark, SECOND, f"{feed}/2")
    _write(spark, END, f"{feed}/3")
    run()
    got = sorted(tuple(r) for r in stream.read_trending_sink(spark, sink).collect())
    posts = spark.createDataFrame(FIRST + SECOND, POST_SCHEMA)
    counts = batch.window_counts(batch.extract_hashtags(posts), 60, 10)
    expected = sorted(tuple(r) for r in batch.trending(counts, 2).collect())
    assert got == expected and len(got) > 0


def test_post_stream_drops_copies(spark, out_dir):
    _write(spark, FIRST + SECOND, f"{out_dir}/feed")
    query = stream.post_stream_job(spark, f"{out_dir}/feed", f"{out_dir}/posts", f"{out_dir}/checkpoint")
    query.awaitTermination()
    ids = sorted(r.post_id for r in spark.read.parquet(f"{out_dir}/posts").collect())
    assert ids == [1, 2, 3, 4, 5]


def test_windows_that_end_at_the_watermark_are_ranked_once(spark, out_dir):
    # Made-up posts at whole seconds, one file a batch: tag b falls idle while a goes on.
    posts = [_post(1, 0, "#b #b"), _post(2, 0, "#a"), _post(3, 70, "#a"), _post(4, 71, "#a"), _post(5, 80, "#a"), _post(6, 140, "#a")]
    for i, post in enumerate([*posts, END[0]]):
        _write(spark, [post], f"{out_dir}/feed/{i}")
    query = stream.run_trending_stream(spark, f"{out_dir}/feed/*", f"{out_dir}/sink", f"{out_dir}/checkpoint", k=2, length_seconds=60,
                                       slide_seconds=10, trigger={"availableNow": True}, max_files_per_trigger=1)
    query.awaitTermination()
    got = sorted(tuple(r) for r in stream.read_trending_sink(spark, f"{out_dir}/sink").collect())
    counts = batch.window_counts(batch.extract_hashtags(spark.createDataFrame(posts, POST_SCHEMA)), 60, 10)
    assert got == sorted(tuple(r) for r in batch.trending(counts, 2).collect())


def test_post_table_stored_as_a_folder(spark, out_dir):
    spark.createDataFrame(FIRST + SECOND, POST_SCHEMA).repartition(3).write.parquet(f"{out_dir}/tables/social_posts.parquet")
    ids = sorted(r.post_id for r in stream.read_posts_once(spark, f"{out_dir}/tables", out_dir=f"{out_dir}/out").collect())
    assert ids == [1, 2, 3, 4, 5]


class _State:
    """What the count of a group of hashtags asks of its state."""

    exists, watermark_ms = False, 0

    def getCurrentWatermarkMs(self):
        return self.watermark_ms

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, ms):
        self.timeout_ms = ms

    def remove(self):
        self.exists = False


@pytest.mark.parametrize("most_held", [1, 64])
def test_one_call_counts_many_hashtags(monkeypatch, most_held):
    monkeypatch.setattr(stream, "MOST_HELD", most_held)
    update, state, second = stream._window_counter(3_000_000, 1_000_000), _State(), 1_000_000
    posts = [pd.DataFrame({"hashtag": ["#a", "#b", "#a"], "t": [10 * second, 10 * second, 11 * second]}),
             pd.DataFrame({"hashtag": ["#a"], "t": [10 * second]})]
    assert list(update(None, iter(posts), state)) == [] and state.timeout_ms == 11_000
    # Windows 8 to 10 have closed, and 11 is still open.
    state.watermark_ms = 13_500
    [first] = update(None, iter([]), state)
    assert sorted(first.itertuples(index=False, name=None)) == [("#a", 8, 8, 2), ("#a", 9, 10, 3), ("#b", 8, 10, 1)]
    assert state.timeout_ms == 14_000
    state.watermark_ms = 20_000
    [last] = update(None, iter([]), state)
    assert list(last.itertuples(index=False, name=None)) == [("#a", 11, 11, 1)] and not state.exists
