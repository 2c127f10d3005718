"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema (instead of trusting the files) fixes column types at the scan,
so a file with a drifted type fails loudly and Catalyst can prune columns and push filters into
the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("info_url", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("line_no", T.LongType()),
])

PEOPLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("num_friends", T.IntegerType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])

PURCHASE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)),
])

BOOK_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

ADJACENCY_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("hero_id", T.LongType()),
    T.StructField("neighbor_ids", T.ArrayType(T.LongType())),
])

HERO_NAME_SCHEMA = T.StructType([
    T.StructField("hero_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

POINT_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("feature", T.DoubleType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "movie_ratings": RATINGS_SCHEMA,
    "movie_catalog": CATALOG_SCHEMA,
    "friend_profiles": PEOPLE_SCHEMA,
    "station_readings": STATION_SCHEMA,
    "purchase_records": PURCHASE_SCHEMA,
    "book_lines": BOOK_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "hero_adjacency": ADJACENCY_SCHEMA,
    "hero_names": HERO_NAME_SCHEMA,
    "regression_points": POINT_SCHEMA,
    "social_posts": POST_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_with_position(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table plus ``_file`` and ``_row``, a key of each row's place in the input:
    a 64-bit hash of its file path and its index in that file.  The key is the same every time
    the scan runs, so it can identify rows across jobs without materialising the table."""
    return read_table(spark, tables_dir, name).select(
        "*",
        F.xxhash64(F.col("_metadata.file_path")).alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
