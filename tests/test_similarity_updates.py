"""Similarity matrices that later ratings are added to."""

import random

import pytest
from sql_check import assert_same, duckdb_over, normalise

from kestrel.operators import similarity as ops
from kestrel.plans import similarity

SINCE = "2025-12-01 00:00:00+00:00"


@pytest.mark.parametrize("scale, since", [("sf0.001", SINCE), ("odd", SINCE), ("odd", "2025-03-01 00:00:00+00:00")])
def test_changed_pairs(spark, data_dir, out_dir, scale, since):
    tables = f"{data_dir}/{scale}"
    changed = similarity.update_item_similarities(spark, tables, since=since, out_dir=out_dir)
    assert_same(changed, duckdb_over(tables), similarity.UPDATE_ITEM_SIMILARITIES_SQL.format(since=since))
    [path] = {p.rsplit("/", 1)[0] for p in changed.inputFiles()}
    assert_same(similarity.saved_similarities(spark, path), duckdb_over(tables), similarity.ITEM_SIMILARITIES_SQL)


def test_several_runs_equal_one(spark):
    # Made-up ratings with repeats, null ratings and one user who has most of them.
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3, 4]), rng.randint(1, 12), rng.choice([None, 1.0, 2.5, 4.0, 5.0])) for _ in range(150)]
    parts = [spark.createDataFrame(rows[a:b], "user_id long, item_id long, rating double") for a, b in [(0, 70), (70, 71), (71, 150)]]
    covered, saved = parts[0], ops.similarity_sums(parts[0])
    for new in parts[1:]:
        saved = ops.updated_similarities(saved, covered, new, block_rows=7)
        covered = covered.unionByName(new)
    columns = ["item_a", "item_b", "score", "strength"]
    expected = normalise(map(tuple, ops.item_similarities(covered).select(columns).collect()), 12)
    assert normalise(map(tuple, saved.select(columns).collect()), 12) == expected


def test_null_ratings_change_nothing(spark):
    old = spark.createDataFrame([(1, 1, 4.0), (1, 2, 5.0)], "user_id long, item_id long, rating double")
    new = spark.createDataFrame([(1, 3, None)], old.schema)
    [pair] = ops.updated_similarities(ops.similarity_sums(old), old, new).collect()
    assert pair.strength == 1 and pair.old_strength is None


def test_old_ratings_are_scanned_once(spark, out_dir):
    """Sizes and both sides of the join of new pairs start from the same rows."""
    spark.range(400).selectExpr("id % 40 AS user_id", "id % 7 AS item_id", "CAST(id % 5 + 1 AS double) AS rating").write.parquet(f"{out_dir}/old")
    old = spark.read.parquet(f"{out_dir}/old")
    new = spark.createDataFrame([(1, 100, 4.0), (2, 100, 5.0)], old.schema)
    plan = ops.added_pairs(old, new)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan and "LogicalRDD" in plan


def test_updated_matrix_is_shuffled_once(spark):
    """Its ranges of item pairs serve the sums and the order in which it is saved."""
    old = spark.createDataFrame([(1, 1, 4.0), (1, 2, 5.0), (2, 1, 3.0)], "user_id long, item_id long, rating double")
    new = spark.createDataFrame([(2, 2, 1.0), (2, 3, 2.0)], old.schema)
    saved = ops.similarity_sums(old).checkpoint()
    ordered = ops.updated_similarities(saved, old, new).orderBy("item_a", "item_b")
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(item_a") == 1 and "FullOuter" not in plan
    rows = [(r.item_a, r.item_b, r.strength, r.old_score, r.old_strength) for r in ordered.collect()]
    assert rows == [(1, 2, 2, 1.0, 1), (1, 3, 1, None, 0), (2, 3, 1, None, 0)]
