"""Loaders: turn the raw tables into the typed, validated inputs of the jobs.

Each ``check_*`` function is a pure transform that tags every row with ``reason`` (null for a
valid row).  :func:`write_checked` then writes valid and quarantined rows as two tables of their
own, so each has only its columns and can be read even when it has no row; each run writes a new
run folder, so a rerun supersedes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import trim_space

VALID = "valid"
QUARANTINE = "quarantine"


def _tag(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    )


def valid_rows(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """The valid rows of a tagged DataFrame, projected to ``columns``."""
    return tagged.filter(F.col("reason").isNull()).select(*columns)


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """The quarantined rows of a tagged DataFrame, unchanged plus ``reason``."""
    return tagged.filter(F.col("reason").isNotNull()).drop("status")


def write_checked(tagged: DataFrame, columns: list[str], path: str) -> None:
    """Write valid rows (``columns`` only) and quarantined rows (all columns and ``reason``)
    under ``path/status=valid`` and ``path/status=quarantine``."""
    valid_rows(tagged, columns).write.parquet(f"{path}/status={VALID}")
    quarantined_rows(tagged).write.parquet(f"{path}/status={QUARANTINE}")


def read_valid(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{path}/status={VALID}").select(*columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/status={QUARANTINE}")


# --- ratings -------------------------------------------------------------------------------

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def check_ratings(ratings: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """A rating is valid when present and within ``[lo, hi]``; half stars are fine."""
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when((F.col("rating") < lo) | (F.col("rating") > hi), F.lit("rating_out_of_range"))
    )
    return _tag(ratings, reason)


# --- catalog -------------------------------------------------------------------------------

def latest_titles(catalog: DataFrame) -> DataFrame:
    """One row per item: the title and release date of the item's latest listing
    (largest ``line_no``) among listings with a title.

    ``max_by`` keeps one candidate per item in every task before the shuffle (a partial
    aggregate), so an item listed many times never gathers its listings in one task.
    """
    latest = F.max_by(F.struct("title", "release_date"), F.col("line_no"))
    return (
        catalog.filter(F.col("title").isNotNull())
        .groupBy("item_id")
        .agg(latest.alias("_latest"))
        .select("item_id", F.col("_latest.title").alias("title"),
                F.col("_latest.release_date").alias("release_date"))
    )


def item_titles(catalog: DataFrame) -> DataFrame:
    """``(item_id, title)`` by the latest-listing rule, for attaching titles to results;
    reads only the id, title and position columns."""
    return (
        catalog.filter(F.col("title").isNotNull())
        .groupBy("item_id")
        .agg(F.max_by("title", "line_no").alias("title"))
    )


# --- people --------------------------------------------------------------------------------

PEOPLE_COLUMNS = ["id", "name", "age", "num_friends"]


def check_people(people: DataFrame) -> DataFrame:
    """A person is valid when every field is present; the reason names the first null
    field among name, age, num_friends (id is never null in the source)."""
    reason = F.lit(None).cast("string")
    for column in reversed(["id", "name", "age", "num_friends"]):
        reason = F.when(F.col(column).isNull(), F.lit(f"null_{column}")).otherwise(reason)
    return _tag(people, reason)


# --- weather -------------------------------------------------------------------------------

READING_COLUMNS = ["station_id", "element", "value"]


def check_readings(readings: DataFrame) -> DataFrame:
    """Keep station, element and value (as a double, raw unit); a null value is quarantined.
    Quality flags are deliberately ignored and the element is kept as stored."""
    tagged = _tag(readings, F.when(F.col("value").isNull(), F.lit("null_value")))
    return tagged.withColumn("value", F.col("value").cast("double"))


# --- purchases -----------------------------------------------------------------------------

PURCHASE_COLUMNS = ["customer_id", "amount"]


def check_purchases(purchases: DataFrame) -> DataFrame:
    """Refunds and zero amounts are purchases; only a missing amount is quarantined."""
    return _tag(purchases, F.when(F.col("amount").isNull(), F.lit("null_amount")))


# --- regression points ---------------------------------------------------------------------

POINT_COLUMNS = ["point_id", "label", "features"]


def check_points(points: DataFrame) -> DataFrame:
    """A point needs both label and feature; ``features`` holds the single feature."""
    reason = (
        F.when(F.col("label").isNull(), F.lit("null_label"))
        .when(F.col("feature").isNull(), F.lit("null_feature"))
    )
    return _tag(points, reason).withColumn("features", F.array(F.col("feature")))


# --- graph ---------------------------------------------------------------------------------

def consolidate_adjacency(adjacency: DataFrame) -> DataFrame:
    """One neighbour list per hero: the multiset union of all of its listing lines.

    ``flatten(collect_list)`` keeps repeats and self-references; a hero whose lines are all
    empty gets an empty array.  A hero's list is as long as its total listed connections, the
    size of the result row itself.
    """
    return adjacency.groupBy("hero_id").agg(
        F.flatten(F.collect_list("neighbor_ids")).alias("neighbor_ids")
    )


def named_heroes(names: DataFrame, id_below: int | None = None) -> DataFrame:
    """Heroes with a name, trimmed of surrounding white space; optionally ids below a bound."""
    rows = names.filter(F.col("name").isNotNull())
    if id_below is not None:
        rows = rows.filter(F.col("hero_id") < id_below)
    return rows.select("hero_id", trim_space(F.col("name")).alias("name"))


# --- stop words ----------------------------------------------------------------------------

def distinct_stop_words(stop_words: DataFrame) -> DataFrame:
    """The stop-word list as a set, compared exactly."""
    return stop_words.select("word").distinct()
