import itertools
import math
import random

import pytest

from kestrel.operators import similarity as ops

RATINGS = [(1, 10, 3.0), (1, 20, 4.0), (2, 10, 4.0), (2, 20, 3.0), (3, 10, 5.0), (3, 30, 1.0),
           (4, 20, 2.0), (4, 40, 0.0)]


def _ratings(spark, rows):
    return spark.createDataFrame(
        [(u, i, r, None) for u, i, r in rows], "user_id long, item_id long, rating double, rated_at timestamp"
    )


def _titles(spark):
    return spark.createDataFrame([(10, "Ten"), (20, "Twenty"), (30, None)], "item_id long, title string")


def test_cosine_uses_co_raters_only(spark):
    got = {(r.item_a, r.item_b): (round(r.score, 6), r.strength)
           for r in ops.item_similarities(_ratings(spark, RATINGS)).collect()}
    assert got == {(10, 20): (0.96, 2), (10, 30): (1.0, 1), (20, 40): (0.0, 1)}


def test_similar_items_strict_thresholds(spark):
    rows = ops.similar_items(_ratings(spark, RATINGS), _titles(spark), 10, min_score=0.9, min_strength=1).collect()
    assert [(r["rank"], r.item_id, r.title, r.strength) for r in rows] == [(1, 20, "Twenty", 2)]


def test_no_qualifying_pair_gives_empty_result(spark):
    assert ops.similar_items(_ratings(spark, RATINGS), _titles(spark), 10).collect() == []


def test_repeated_rows_multiply_pairs(spark):
    rows = [(1, 1, 4.0), (1, 1, 4.0), (1, 2, 5.0), (2, 1, 3.0), (2, 1, 2.0)]
    pairs = ops.co_rating_pairs(_ratings(spark, rows)).collect()
    assert sorted((p.user_id, p.item_a, p.item_b) for p in pairs) == [(1, 1, 2), (1, 1, 2)]


def _brute_force(rows):
    by_user = {}
    for u, i, r in rows:
        by_user.setdefault(u, []).append((i, r))
    sums = {}
    for items in by_user.values():
        for (ia, ra), (ib, rb) in itertools.product(items, items):
            if ia < ib:
                s = sums.setdefault((ia, ib), [0.0, 0.0, 0.0, 0])
                s[0] += ra * rb
                s[1] += ra * ra
                s[2] += rb * rb
                s[3] += 1
    out = {}
    for key, (sxy, sxx, syy, n) in sums.items():
        den = math.sqrt(sxx) * math.sqrt(syy)
        out[key] = (0.0 if den == 0 else sxy / den, n)
    return out


@pytest.mark.parametrize("block_rows", [1, 3, 2048])
def test_blocked_join_matches_brute_force(spark, block_rows):
    rng = random.Random(7)
    # One heavy user with many rows (split into blocks), repeats and off-scale ratings included.
    rows = [(1, rng.randint(1, 30), float(rng.choice([1, 2, 3, 4, 5, 4.5, 0, 10]))) for _ in range(60)]
    rows += [(u, rng.randint(1, 30), float(rng.randint(1, 5))) for u in range(2, 12) for _ in range(4)]
    rows += rows[:5]
    got = {(r.item_a, r.item_b): (r.score, r.strength)
           for r in ops.item_similarities(_ratings(spark, rows), block_rows=block_rows).collect()}
    expected = _brute_force(rows)
    assert got.keys() == expected.keys()
    for key, (score, strength) in expected.items():
        assert got[key][1] == strength
        assert got[key][0] == pytest.approx(score, rel=1e-12, abs=1e-12)


def test_item_neighbours_equal_matrix_rows(spark):
    rng = random.Random(3)
    rows = [(u, rng.randint(1, 8), float(rng.randint(1, 5))) for u in range(1, 20) for _ in range(5)]
    df = _ratings(spark, rows)
    matrix = {(r.item_a, r.item_b): (r.score, r.strength) for r in ops.item_similarities(df).collect()}
    for item in (1, 4):
        got = {r.item_id: (r.score, r.strength) for r in ops.item_neighbours(df, item).collect()}
        expected = {(b if a == item else a): v for (a, b), v in matrix.items() if item in (a, b)}
        assert got == expected


def test_similar_items_table_serves_both_items(spark):
    sims = spark.createDataFrame(
        [(1, 2, 0.99, 60), (1, 3, 0.98, 70), (2, 3, 0.5, 100), (3, 4, 0.99, 10)],
        "item_a long, item_b long, score double, strength long")
    rows = sorted(tuple(r) for r in ops.similar_items_table(sims).collect())
    assert rows == [(1, 1, 2, 0.99, 60), (1, 2, 3, 0.98, 70), (2, 1, 1, 0.99, 60), (3, 1, 1, 0.98, 70)]


def test_pair_copies_in_chunks(spark):
    rows = [(1, 1, 4.0)] * 6 + [(1, 2, 5.0)] * 5
    plain = ops.co_rating_pairs(_ratings(spark, rows)).count()
    chunked = ops.co_rating_pairs(_ratings(spark, rows), chunk_rows=4).count()
    assert plain == chunked == 30


def test_many_pairs_get_tasks_of_their_own(spark, monkeypatch):
    """Few bytes of ratings make many pairs, so the pairs decide how many tasks there are."""
    ratings = _ratings(spark, [(u, i, float(1 + (u + i) % 5)) for u in range(30) for i in range(20)])
    expected = sorted(map(tuple, ops.item_similarities(ratings).collect()))
    monkeypatch.setattr(ops, "PAIRS_PER_TASK", 500)
    monkeypatch.setattr(ops, "LEAST_TASK_RATINGS", 10)
    assert ops.pair_tasks(ratings) == 13
    assert ops.weighted_pairs(ratings).rdd.getNumPartitions() == 13
    assert sorted(map(tuple, ops.item_similarities(ratings).collect())) == expected


def test_user_lookup_does_not_shuffle_all_ratings_by_item(spark):
    """A blockbuster's ratings would all land in one task."""
    ratings = _ratings(spark, RATINGS)
    plan = ops.similar_items_for_user(ratings, _titles(spark), 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "rightHint=(strategy=broadcast)" in plan
