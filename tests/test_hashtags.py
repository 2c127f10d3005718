import datetime as dt
import random
from collections import Counter

from kestrel.operators import hashtags as ops

EPOCH = dt.datetime(1970, 1, 1)


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id long, received_at timestamp, text string")


def test_extract_keeps_tokens_exactly(spark):
    posts = _posts(spark, [(1, EPOCH, "#a #A #a, x#b # #a"), (2, EPOCH, "#c\n#d\t#e ##f")])
    tags = Counter(r.hashtag for r in ops.extract_hashtags(posts).collect())
    assert tags == Counter({"#a": 2, "#A": 1, "#a,": 1, "#": 1, "#c\n#d\t#e": 1, "##f": 1})


def test_window_counts_example(spark):
    posts = _posts(spark, [(i, EPOCH + dt.timedelta(seconds=s), "#a") for i, s in enumerate([0, 299, 300])])
    counts = {(r.window_start, r.hashtag): r.n for r in ops.window_counts(ops.extract_hashtags(posts)).collect()}
    assert counts[(EPOCH, "#a")] == 2
    assert counts[(EPOCH + dt.timedelta(seconds=1), "#a")] == 2
    assert counts[(EPOCH + dt.timedelta(seconds=300), "#a")] == 1
    assert all(n > 0 for n in counts.values())


def _brute(events, length, slide):
    out = Counter()
    for micros, tag in events:
        k = micros // (slide * 10**6)
        while k * slide * 10**6 > micros - length * 10**6:
            out[(k, tag)] += 1
            k -= 1
    return out


def test_window_counts_match_brute_force(spark):
    rng = random.Random(11)
    events = [(rng.randint(0, 2_000) * 10**6 + rng.randint(0, 999_999), rng.choice(["#x", "#y", "#z"]))
              for _ in range(80)]
    posts = _posts(spark, [(i, EPOCH + dt.timedelta(microseconds=m), t) for i, (m, t) in enumerate(events)])
    for length, slide in [(300, 1), (60, 7)]:
        got = {(int((r.window_start - EPOCH).total_seconds()) // slide, r.hashtag): r.n
               for r in ops.window_counts(ops.extract_hashtags(posts), length, slide).collect()}
        assert got == dict(_brute(events, length, slide))


def test_blocks_of_any_size_give_the_same_counts(spark):
    rng = random.Random(2)
    rows = [(i, EPOCH + dt.timedelta(seconds=rng.randint(-500, 500)), rng.choice(["#x", "#y"])) for i in range(60)]
    tags = ops.extract_hashtags(_posts(spark, rows))
    expected = _brute([((t - EPOCH) // dt.timedelta(microseconds=1), tag) for _, t, tag in rows], 60, 7)
    for block in (1, 5, 1000):
        found = Counter()
        for r in ops.window_segments(tags, 60, 7, block_windows=block).collect():
            assert r.k_from // block == (r.k_to - 1) // block == r.block
            found.update({(k, r.hashtag): r.n for k in range(r.k_from, r.k_to)})
        assert found == expected


def test_trending_ranks_by_count_then_tag(spark):
    counts = spark.createDataFrame(
        [(EPOCH, EPOCH, "#b", 2), (EPOCH, EPOCH, "#a", 2), (EPOCH, EPOCH, "#c", 5), (EPOCH, EPOCH, "#d", 1)],
        "window_start timestamp, window_end timestamp, hashtag string, n long")
    rows = ops.trending(counts, k=3).orderBy("rank").collect()
    assert [(r["rank"], r.hashtag) for r in rows] == [(1, "#c"), (2, "#a"), (3, "#b")]


def test_distinct_posts_drops_copies(spark):
    posts = _posts(spark, [(1, EPOCH, "#a"), (1, EPOCH, "#a"), (2, EPOCH, "#a")])
    assert ops.distinct_posts(posts).count() == 2


def test_blockwise_trending_equals_plain_ranking(spark):
    rng = random.Random(5)
    rows = [(i, EPOCH + dt.timedelta(microseconds=rng.randint(0, 900 * 10**6)), rng.choice(["#x", "#y", "#z", "#w"]))
            for i in range(120)]
    tags = ops.extract_hashtags(_posts(spark, rows))
    plain = sorted(tuple(r) for r in ops.trending(ops.window_counts(tags, 60, 5), 2).collect())
    for block in (1, 7, 1000):
        blockwise = sorted(tuple(r) for r in ops.trending_from_tags(tags, 2, 60, 5, block_windows=block).collect())
        assert blockwise == plain


def test_counts_of_overlapping_spans_add_up_across_blocks(spark):
    # Tags #a and #b are in every window, #c only in some and never often enough; #d is in one window, but often.
    spans = [("#a", 0, 19, 2), ("#a", 5, 12, 3), ("#b", 0, 19, 4), ("#c", 3, 18, 1), ("#d", 9, 9, 9)]
    rows = spark.createDataFrame(spans, "hashtag string, first long, last long, n long")
    for block in (1, 4, 600):
        top = {}
        for r in ops.trending_from_spans(rows, 2, 60, 1, block_windows=block).collect():
            top.setdefault(int((r.window_start - EPOCH).total_seconds()), {})[r["rank"]] = (r.hashtag, r.n)
        expected = {k: {1: ("#b", 4), 2: ("#a", 2)} for k in range(20)}
        expected |= {k: {1: ("#a", 5), 2: ("#b", 4)} for k in range(5, 13)} | {9: {1: ("#d", 9), 2: ("#a", 5)}}
        assert top == expected
