"""Jobs over person records: the typed loader and the people reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import people as ops
from kestrel.session import output_dir
from kestrel.sources import loaders
from kestrel.sources.sinks import mark_complete
from kestrel.sources.tables import read_table


def people_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_profiles")


def load_friend_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean people table (every field present) and quarantine the rest with the
    first null field as reason; one pass, into a new run folder.  Returns the clean rows."""
    path = output_dir(spark, "load_friend_profiles", out_dir)
    loaders.write_checked(loaders.check_people(people_table(spark, tables_dir)), loaders.PEOPLE_COLUMNS, path)
    mark_complete(spark, path)
    return loaders.read_valid(spark, path, loaders.PEOPLE_COLUMNS)


LOAD_FRIEND_PROFILES_SQL = """
SELECT id, name, age, num_friends FROM friend_profiles
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND num_friends IS NOT NULL
"""


def people_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.people_names(people_table(spark, tables_dir))


PEOPLE_NAMES_SQL = "SELECT name FROM friend_profiles"


def people_younger_than(spark: SparkSession, tables_dir: str, age: int = 21) -> DataFrame:
    return ops.people_younger_than(people_table(spark, tables_dir), age)


PEOPLE_YOUNGER_THAN_SQL = "SELECT id, name, age, num_friends FROM friend_profiles WHERE age < {age}"


def people_aged_by(spark: SparkSession, tables_dir: str, years: int = 10) -> DataFrame:
    return ops.people_aged_by(people_table(spark, tables_dir), years)


PEOPLE_AGED_BY_SQL = "SELECT name, CAST(age + {years} AS INTEGER) AS age_later FROM friend_profiles"


def teenagers_sql(spark: SparkSession, tables_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged ``lo``..``hi`` selected by SQL over the people registered as a view."""
    return ops.people_in_age_range(people_table(spark, tables_dir), lo, hi)


TEENAGERS_SQL = "SELECT id, name, age, num_friends FROM friend_profiles WHERE age BETWEEN {lo} AND {hi}"


def people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.people_count_by_age(people_table(spark, tables_dir))


PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM friend_profiles GROUP BY age"


def avg_friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_friends_by_age(people_table(spark, tables_dir))


AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(sum(num_friends) // count(*) AS BIGINT) AS avg_friends
FROM friend_profiles WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY age
"""


def name_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.name_frequency(people_table(spark, tables_dir))


NAME_FREQUENCY_SQL = "SELECT name, count(*) AS n FROM friend_profiles GROUP BY name ORDER BY n DESC, name"
