"""Cleans a document corpus for language-model training, stage by stage.

Each stage is a function of (spark, docs, tables_dir) that returns the documents it keeps, with
the columns of the table ``documents``; the last returns their token ids.  :func:`run` writes every
stage's result as Parquet and reads it again, so a stage starts from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, decontamination, simhash_dedup, substring_dedup, toxicity
from kestrel.llm.tables import read_table
from kestrel.session import output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labelled ones, does not reject."""
    model = toxicity.fit_on_tables(spark, tables_dir)
    return docs.filter(model.score(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group with nearly equal SimHash fingerprints."""
    return simhash_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; those left empty go."""
    kept = substring_dedup.remove_repeated_passages(docs)
    whole = kept.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    length = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return whole.withColumn("n_chars", length.cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), checked by decoding them."""
    coded = byte_bpe.with_token_ids(docs)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(exact, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids do not decode to their text")).cast("binary"))
    return coded.select("doc_id", "lang", "source", "n_tokens", checked.alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = output_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
