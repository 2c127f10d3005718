"""Readers for the delimited text layouts the jobs were first fed with.

Each reader turns a folder or file of text lines into the typed table the jobs use, with
built-in expressions only, so the parsing runs in every task over its own split of the files.
Numbers are cast with ANSI semantics: a malformed number fails the job rather than turning
into a silent null.

Layouts (fields are positional, no header):

* ratings: ``user item rating seconds`` separated by a tab (or ``::`` for the large set);
* item listings: ``id|title|…`` (or ``id::title::…``), possibly with malformed UTF-8;
* people: ``id,name,age,num_friends``;
* weather: ``station,date,element,value,…``;
* purchases: ``customer,product,amount``;
* points: ``label,feature`` or ``label,f1 f2 …``;
* adjacency: ``id n1 n2 …`` on whitespace, one hero possibly on several lines;
* vertex names: ``id "name"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import java_split


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: every line of a text corpus or a one-word-per-line list."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _fields(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """``(f)``: each line split on the literal separator ``sep``."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return spark.read.text(path).select(java_split(F.col("value"), pattern).alias("f"))


def read_ratings(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """``(user_id, item_id, rating, rated_at)`` from ``user sep item sep rating sep seconds``."""
    return _fields(spark, path, sep).select(
        F.col("f")[0].cast("long").alias("user_id"),
        F.col("f")[1].cast("long").alias("item_id"),
        F.col("f")[2].cast("double").alias("rating"),
        F.timestamp_seconds(F.col("f")[3].cast("long")).alias("rated_at"),
    )


def read_items(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """``(item_id, title)``: one row per id; malformed UTF-8 becomes U+FFFD, lines with fewer
    than two fields are skipped, and when an id is listed twice the later line wins.

    "Later" is the position in the listing: file name, then offset in the file.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    lines = spark.read.text(path).select(
        F.make_valid_utf8(F.col("value")).alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    parts = lines.select("_file", "_pos", java_split(F.col("line"), pattern).alias("f"))
    listed = parts.filter(F.size("f") >= 2).select(
        F.col("f")[0].cast("long").alias("item_id"), F.col("f")[1].alias("title"), "_file", "_pos"
    )
    latest = F.max_by(F.col("title"), F.struct("_file", "_pos"))
    return listed.groupBy("item_id").agg(latest.alias("title"))


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """``(id, name, age, num_friends)`` from comma-separated records (no quoting)."""
    return _fields(spark, path, ",").select(
        F.col("f")[0].cast("long").alias("id"),
        F.col("f")[1].alias("name"),
        F.col("f")[2].cast("int").alias("age"),
        F.col("f")[3].cast("int").alias("num_friends"),
    )


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """``(station_id, element, value)`` from fields 0, 2 and 3; extra fields are ignored."""
    return _fields(spark, path, ",").select(
        F.col("f")[0].alias("station_id"),
        F.col("f")[2].alias("element"),
        F.col("f")[3].cast("double").alias("value"),
    )


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """``(customer_id, amount)`` from fields 0 and 2, the amount as an exact decimal."""
    return _fields(spark, path, ",").select(
        F.col("f")[0].cast("long").alias("customer_id"),
        F.col("f")[2].cast("decimal(18,2)").alias("amount"),
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """``(label, features)`` from ``label,feature`` lines; several features may follow the
    comma separated by spaces."""
    parts = _fields(spark, path, ",")
    features = F.transform(java_split(F.trim(F.col("f")[1]), " +"), lambda x: x.cast("double"))
    return parts.select(F.col("f")[0].cast("double").alias("label"), features.alias("features"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(hero_id, neighbor_ids)`` per line from whitespace-separated ``id n1 n2 …``; a
    trailing space adds no neighbour.  Use
    :func:`kestrel.sources.loaders.consolidate_adjacency` to merge a hero's lines."""
    ids = java_split(F.col("value"), "\\s+")
    return spark.read.text(path).filter(F.trim(F.col("value")) != "").select(
        ids[0].cast("long").alias("hero_id"),
        F.transform(F.slice(ids, 2, F.size(ids)), lambda x: x.cast("long")).alias("neighbor_ids"),
    )


def read_vertices(spark: SparkSession, path: str, id_below: int | None = None) -> DataFrame:
    """``(hero_id, name)`` from ``id "name"`` lines; lines without a quoted part are dropped.
    With ``id_below`` only ids below it are kept."""
    parts = spark.read.text(path).select(F.split(F.col("value"), '"', -1).alias("p"))
    rows = parts.filter(F.size("p") >= 2).select(
        F.trim(F.col("p")[0]).cast("long").alias("hero_id"), F.col("p")[1].alias("name")
    )
    if id_below is not None:
        rows = rows.filter(F.col("hero_id") < id_below)
    return rows
