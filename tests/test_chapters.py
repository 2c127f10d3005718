"""Chapter keywords against SQL, and numbering that crosses partitions."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators.ranking import global_position, running_count
from kestrel.operators.text import chapter_keywords
from kestrel.plans import text
from sql_check import assert_same, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same(text.chapter_keywords(spark, tables), duckdb_over(tables), text.CHAPTER_KEYWORDS_SQL.format(k=10))


def test_headings(spark):
    lines = ["fore word", "CHAPTER 9", "one", "\t CHAPTER 12 \r", "two two", "CHAPTER x", "a CHAPTER 3", "", "CHAPTER 1", "chapter 1", "Two"]
    book = spark.createDataFrame([(2 * i, line) for i, line in enumerate(lines)], "line_no long, line string").repartition(5)
    found = {(r.chapter, r.word): (r["rank"], r.n) for r in chapter_keywords(book).collect()}
    assert found[0, "fore"] == (1, 1) and found[0, "word"] == (2, 1) and found[1, "one"] == (1, 1)
    assert found[2, "two"][1] == 2 and found[3, "1"][1] == 1 and found[3, "two"][1] == 1
    assert max(chapter for chapter, _ in found) == 3
    assert chapter_keywords(book.limit(0)).collect() == []


def test_a_chapter_over_many_partitions(spark):
    rows = spark.range(0, 20_000, 1, 16).select((19_999 - F.col("id")).alias("i"))
    counted = running_count(rows, [F.asc("i")], F.col("i") % 7000 == 100, "n")
    wrong = counted.filter(F.col("n") != F.floor((F.col("i") + 6900) / 7000))
    assert counted.count() == 20_000 and wrong.count() == 0
    assert global_position(rows, [F.asc("i")]).filter("pos != i + 1").count() == 0
