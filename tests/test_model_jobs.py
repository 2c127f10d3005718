"""Jobs whose results are random or fitted, checked by their laws on the real tables."""

import math
from collections import Counter

import pytest

from kestrel.plans import splits
from sql_check import duckdb_over

COMPLETE = "SELECT point_id, label, feature FROM regression_points WHERE label IS NOT NULL AND feature IS NOT NULL"


def _closed_form(points, reg=0.3, l1_ratio=0.8):
    n = len(points)
    mx = sum(p[2] for p in points) / n
    my = sum(p[1] for p in points) / n
    vx = sum((p[2] - mx) ** 2 for p in points) / n
    vy = sum((p[1] - my) ** 2 for p in points) / n
    cxy = sum((p[2] - mx) * (p[1] - my) for p in points) / n
    c = cxy / math.sqrt(vx)
    w = math.copysign(max(abs(c) - reg * l1_ratio, 0.0), c) / (math.sqrt(vx) * (1 + reg * (1 - l1_ratio) / math.sqrt(vy)))
    return w, my - w * mx


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_random_split_is_complete_and_balanced(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in splits.random_split_points(spark, tables).collect()]
    expected = Counter(duckdb_over(tables).execute(COMPLETE).fetchall())
    assert Counter(r[:3] for r in rows) == expected
    share = sum(1 for r in rows if r[3] == "test") / len(rows)
    assert abs(share - 0.5) <= 3 / math.sqrt(len(rows))


HELD_OUT_COUNTS = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, user_id, item_id, rating NULLS FIRST) AS p
  FROM movie_ratings
),
c AS (SELECT *, row_number() OVER (ORDER BY rated_at NULLS FIRST, user_id, item_id, rating NULLS FIRST) AS g
      FROM r WHERE p BETWEEN 1 AND 10),
test AS (SELECT * FROM c WHERE g <= 100000),
base AS (SELECT user_id, item_id, rating FROM r WHERE p NOT BETWEEN 1 AND 10
         UNION ALL SELECT user_id, item_id, rating FROM c WHERE g > 100000),
train AS (SELECT * FROM base WHERE rating IS NOT NULL),
scored AS (SELECT count(*) AS n FROM test t WHERE rating IS NOT NULL
           AND user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train))
SELECT (SELECT count(*) FROM train), (SELECT n FROM scored),
       (SELECT count(*) FROM test WHERE rating IS NOT NULL) - (SELECT n FROM scored)
"""
