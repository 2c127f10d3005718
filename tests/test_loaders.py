from collections import Counter

from kestrel.plans import people, ratings
from kestrel.sources import loaders
from kestrel.sources.sinks import latest_output
from kestrel.sources.tables import read_table


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_ratings_valid_plus_quarantine_is_input(spark, data_dir, out_dir):
    tables = f"{data_dir}/odd"
    clean = ratings.load_ratings(spark, tables, out_dir=out_dir)
    bad = loaders.read_quarantine(spark, latest_output(spark, out_dir))
    assert set(r.reason for r in bad.collect()) <= {"null_rating", "rating_out_of_range"}
    raw = read_table(spark, tables, "movie_ratings")
    both = clean.unionByName(bad.select(*loaders.RATING_COLUMNS))
    assert _multiset(both) == _multiset(raw)


def test_rerun_supersedes_outputs(spark, data_dir, out_dir):
    tables = f"{data_dir}/odd"
    first = ratings.load_ratings(spark, tables, out_dir=out_dir)
    first_run = latest_output(spark, out_dir)
    second = ratings.load_ratings(spark, tables, out_dir=out_dir)
    second_run = latest_output(spark, out_dir)
    assert second_run != first_run and second_run > first_run
    assert _multiset(first) == _multiset(second)
    assert _multiset(loaders.read_valid(spark, second_run, loaders.RATING_COLUMNS)) == _multiset(second)


def test_people_quarantine_reason_is_first_null(spark, data_dir, out_dir):
    tables = f"{data_dir}/odd"
    people.load_friend_profiles(spark, tables, out_dir=out_dir)
    for row in loaders.read_quarantine(spark, latest_output(spark, out_dir)).collect():
        first_null = next(c for c in ["name", "age", "num_friends"] if row[c] is None)
        assert row.reason == f"null_{first_null}"


def test_latest_listing_wins(spark):
    catalog = spark.createDataFrame(
        [(1, "Old", 1), (1, "New", 5), (1, None, 9), (2, None, 3), (3, "Caf�", 2)],
        "item_id long, title string, line_no long",
    ).withColumn("release_date", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("date"))
    got = {r.item_id: r.title for r in loaders.latest_titles(catalog).collect()}
    assert got == {1: "New", 3: "Caf�"}


def test_table_without_valid_rows(spark, out_dir):
    schema = "user_id long, item_id long, rating double, rated_at timestamp"
    spark.createDataFrame([(1, 2, None, None)], schema).write.parquet(f"{out_dir}/t/movie_ratings.parquet")
    clean = ratings.load_ratings(spark, f"{out_dir}/t", out_dir=f"{out_dir}/out")
    assert clean.count() == 0 and clean.columns == loaders.RATING_COLUMNS
    written = spark.read.parquet(f"{latest_output(spark, f'{out_dir}/out')}/status=valid")
    assert written.columns == loaders.RATING_COLUMNS
