"""Import of delimited text files into the typed tables of the jobs.

No line fails an import.  Lines that fit go to ``accepted``, every other line goes unchanged to ``rejects`` with the
reason.  Files are read as bytes, so damaged characters are kept for the rejects and replaced one by one in titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import output_dir
from kestrel.sources.sinks import mark_complete


def _fields(line: Column, sep: str) -> Column:
    """``line`` cut at every ``sep``, taken literally."""
    return F.split(line, "".join(f"\\x{{{ord(ch):x}}}" for ch in sep), -1)


def _write(tagged: DataFrame, columns: list[str], path: str) -> DataFrame:
    """Write accepted and rejected lines of ``tagged`` (``line``, ``reason`` and ``columns``); return the accepted."""
    spark = tagged.sparkSession
    tagged.filter("reason IS NULL").select(*columns).write.parquet(f"{path}/accepted")
    tagged.filter("reason IS NOT NULL").select("line", "reason").write.parquet(f"{path}/rejects")
    mark_complete(spark, path)
    return spark.read.parquet(f"{path}/accepted")


def parse_ratings(lines: DataFrame, sep: str = "\t", lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """``(line, reason, user_id, item_id, rating, rated_at)`` of ``user sep item sep rating sep seconds`` lines.

    ``reason`` is null where all four fields are numbers and the rating lies within ``lo..hi``.
    """
    f = _fields(F.col("line"), sep)
    whole = r"\A[+-]?[0-9]+\z"

    def integer(field: Column) -> Column:
        return F.when(field.rlike(whole), field.try_cast("long"))

    parsed = lines.select("line", f.alias("f")).select(
        "line", "f", integer(F.get("f", F.lit(0))).alias("user_id"), integer(F.get("f", F.lit(1))).alias("item_id"),
        F.get("f", F.lit(2)).try_cast("double").alias("rating"), integer(F.get("f", F.lit(3))).alias("seconds"))
    reason = (
        F.when(F.size("f") != 4, "wrong_number_of_fields")
        .when(F.col("user_id").isNull(), "user_id_not_a_number")
        .when(F.col("item_id").isNull(), "item_id_not_a_number")
        .when(F.col("f")[2] == "", "null_rating")
        .when(F.col("rating").isNull() | F.isnan("rating"), "rating_not_a_number")
        .when(F.col("seconds").isNull(), "time_not_a_number")
        .when(~F.col("rating").between(lo, hi), "rating_out_of_range")
    )
    # Seconds beyond the range of timestamps are numbers, but no time.
    in_range = F.col("seconds").between(-62_135_596_800, 253_402_300_799)
    return parsed.select("line", F.coalesce(reason, F.when(~in_range, "time_out_of_range")).alias("reason"), "user_id", "item_id",
                         "rating", F.when(in_range, F.timestamp_seconds("seconds")).alias("rated_at"))


def import_rating_files(spark: SparkSession, source_dir: str, *, out_dir: str, sep: str = "\t") -> DataFrame:
    """Import the rating text files under ``source_dir`` into a new run folder of ``out_dir``; returns the ratings."""
    lines = spark.read.text(source_dir, lineSep="\n").select(F.col("value").alias("line"))
    path = output_dir(spark, "import_rating_files", out_dir)
    return _write(parse_ratings(lines, sep), ["user_id", "item_id", "rating", "rated_at"], path)


def import_catalog_files(spark: SparkSession, source_dir: str, *, out_dir: str, sep: str = "|") -> DataFrame:
    """Import title listings, ``id sep title sep ...`` lines, into a new run folder of ``out_dir``; returns
    ``(item_id, title)``.

    Of an item's lines with a title the last one wins, by file name and place in the file.  Every damaged byte in a title
    becomes one replacement character.  Lines without a numeric id or without a title are rejected.
    """
    lines = spark.read.text(source_dir, lineSep="\n").select(
        F.col("value").alias("line"), F.make_valid_utf8("value").alias("text"),
        F.struct(F.col("_metadata.file_path"), F.monotonically_increasing_id()).alias("place"))
    parsed = lines.withColumn("f", _fields(F.col("text"), sep)).select(
        "line", "place", F.when(F.col("f")[0].rlike(r"\A[+-]?[0-9]+\z"), F.col("f")[0].try_cast("long")).alias("item_id"),
        F.get("f", F.lit(1)).alias("title"))
    reason = F.when(F.col("item_id").isNull(), "item_id_not_a_number").when(F.col("title").isNull(), "no_title")
    tagged, path = parsed.withColumn("reason", reason), output_dir(spark, "import_catalog_files", out_dir)
    tagged.filter("reason IS NULL").groupBy("item_id").agg(F.max_by("title", "place").alias("title")).write.parquet(f"{path}/accepted")
    tagged.filter("reason IS NOT NULL").select("line", "reason").write.parquet(f"{path}/rejects")
    mark_complete(spark, path)
    return spark.read.parquet(f"{path}/accepted")
