"""Item scores against the exact solution of their equations."""

import random

import numpy as np
import pytest

from kestrel.operators.item_scores import item_scores
from kestrel.plans import ratings
from kestrel.sources import loaders

RATINGS = "user_id long, item_id long, rating double"


def exact(rows, reg):
    users, items = ({v: i for i, v in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    mu = sum(r[2] for r in rows) / len(rows)
    size = len(users) + len(items)
    left, right = np.eye(size) * reg, np.zeros(size)
    for user, item, rating in rows:
        u, i = users[user], len(users) + items[item]
        for a in (u, i):
            right[a] += rating - mu
            left[a, u] += 1
            left[a, i] += 1
    solution = np.linalg.solve(left, right)
    return {item: mu + solution[len(users) + i] for item, i in items.items()}


def test_two_users(spark):
    rows = [(1, 1, 5.0), (1, 2, 3.0), (2, 2, 4.0)]
    found = {r.item_id: r for r in item_scores(spark.createDataFrame(rows, RATINGS), reg=1.0, tolerance=1e-5).collect()}
    assert found[1].score == pytest.approx(4.524, abs=1e-3) and found[2].score == pytest.approx(3.619, abs=1e-3)
    assert (found[2].n, found[2].mean) == (2, 3.5)


@pytest.mark.parametrize("reg", [0.1, 10.0])
def test_random_ratings(spark, reg):
    # Made-up ratings: one user rates half of all, many rows repeat, and user 900 and item 900 meet nobody else.
    rng = random.Random(3)
    rows = [(1 if rng.random() < 0.5 else rng.randint(2, 40), rng.randint(1, 30), rng.randint(2, 10) / 2) for _ in range(600)]
    rows += [(900, 900, 1.0)] * 3
    found = {r.item_id: r.score for r in item_scores(spark.createDataFrame(rows, RATINGS), reg).collect()}
    expected = exact(rows, reg)
    assert found.keys() == expected.keys()
    assert all(abs(found[item] - score) <= 1e-3 * score for item, score in expected.items())


def test_equal_ratings_and_no_ratings(spark):
    rows = spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0)], RATINGS)
    assert [tuple(r) for r in item_scores(rows).collect()] == [(1, 2, 3.0, 3.0)]
    assert item_scores(rows.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    valid = loaders.valid_rows(loaders.check_ratings(ratings.ratings_table(spark, tables)), ["user_id", "item_id", "rating"])
    expected = exact([tuple(r) for r in valid.collect()], 10.0)
    found = ratings.fair_item_ranking(spark, tables).collect()
    assert {r.item_id for r in found} == expected.keys() and len(found) == len(expected)
    assert all(abs(r.score - expected[r.item_id]) <= 1e-3 * r.score for r in found)
    assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
