"""Reports over person records ``(id, name, age, num_friends)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Teenagers by SQL over a registered view; both bounds inclusive, given as named parameters.
AGE_RANGE_SQL = "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN :lo AND :hi"


def people_names(people: DataFrame) -> DataFrame:
    """Every name as stored, duplicates kept."""
    return people.select("name")


def people_younger_than(people: DataFrame, age: int = 21) -> DataFrame:
    """People with ``age`` strictly below the limit; null ages drop out."""
    return people.filter(F.col("age") < F.lit(age))


def people_aged_by(people: DataFrame, years: int = 10) -> DataFrame:
    """``(name, age_later)`` with ``age_later = age + years``."""
    return people.select("name", (F.col("age") + F.lit(years)).cast("int").alias("age_later"))


def people_in_age_range(people: DataFrame, lo: int = 13, hi: int = 19, view: str = "people") -> DataFrame:
    """People with ``lo <= age <= hi``, selected by SQL over ``people`` registered as ``view``."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(AGE_RANGE_SQL.replace("FROM people", f"FROM {view}"),
                                   args={"lo": lo, "hi": hi})


def people_count_by_age(people: DataFrame) -> DataFrame:
    """``(age, n)``: records per age; null ages form one row."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """``(age, avg_friends)``: integer mean (truncated) of friends per age, by age."""
    known = people.filter(F.col("age").isNotNull() & F.col("num_friends").isNotNull())
    return (
        known.groupBy("age")
        .agg(F.sum("num_friends").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select("age", F.expr("_sum div _n").cast("long").alias("avg_friends"))
        .orderBy("age")
    )


def name_frequency(people: DataFrame) -> DataFrame:
    """``(name, n)``: records per name as stored, most frequent first, ties by name."""
    return (
        people.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("name"))
    )
