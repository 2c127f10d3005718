"""Hourly hashtag reports: SQL over the whole table, and the same rows however the stream is cut and stopped."""

import pytest
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table
from kestrel.streaming.hourly import (
    FLOODED_HASHTAGS_SQL, RISING_HASHTAGS_SQL, flooded_hashtags, flooded_hashtags_stream, rising_hashtags, rising_hashtags_stream,
)
from sql_check import assert_same, duckdb_over


RISING = RISING_HASHTAGS_SQL.format(k=10)
FLOODED = FLOODED_HASHTAGS_SQL.format(min_posts=2, min_share=0.25)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert assert_same(rising_hashtags(spark, tables), duckdb_over(tables), RISING) > 0
    assert assert_same(flooded_hashtags(spark, tables, min_posts=2), duckdb_over(tables), FLOODED) > 0


@pytest.mark.parametrize("job, options, sql", [(rising_hashtags_stream, {}, RISING), (flooded_hashtags_stream, {"min_posts": 2}, FLOODED)])
def test_stops_and_cuts_change_nothing(spark, data_dir, out_dir, job, options, sql):
    tables = f"{data_dir}/sf0.001"
    posts, arrived = read_table(spark, tables, "social_posts"), F.unix_micros("received_at")
    cuts = posts.select(F.percentile_approx(arrived, [0.2, 0.21, 0.6, 0.9])).first()[0]
    bounds, seen = [0, *cuts, 2**62], 0
    places = {"out_dir": f"{out_dir}/report", "state_dir": f"{out_dir}/state"}
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        posts.filter((arrived > low) & (arrived <= high)).coalesce(1).write.parquet(f"{out_dir}/feed/{i}")
        found = job(spark, f"{out_dir}/feed/*", **places, **options, ends=i == 4, max_files_per_trigger=1)
        assert found.count() >= seen
        seen = found.count()
    assert_same(found, duckdb_over(tables), sql)
    assert job(spark, f"{out_dir}/feed/*", **places, **options).count() == seen
