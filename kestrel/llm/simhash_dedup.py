"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``radius`` bits are found by ball hashing: every distinct fingerprint emits
all 64-bit values within half the radius, and two fingerprints within the radius meet at one of
them.  The number of fingerprints that can meet at one value is bounded by the ball's size, so no
group grows with the data, however many copies a document has.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.tables import read_table
from kestrel.session import shared_dir

SHINGLE_WORDS = 3
RADIUS = 2
_BLOCK = 1 << 16


def _fingerprint(text: bytes, words: int) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles; 0 for a text without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
        total = len(tokens) - words + 1
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), shingles)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK):
        block = np.fromiter(hashes, np.dtype("<u8"), min(_BLOCK, total - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > total, bitorder="little")
    return int(majority.view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text as a long: A-Z lower-cased, words split at ASCII white space.

    A null or empty text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary()).to_pylist()
        return pa.array([_fingerprint(v or b"", shingle_words) for v in values], pa.int64())

    return hashed(text)


def _ball(distance: int) -> list[int]:
    """All signed 64-bit masks with at most ``distance`` bits set."""
    masks = [sum(1 << i for i in bits) for k in range(distance + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect every two distinct ``fingerprint`` values within ``radius`` bits.

    Values that meet at a variant are linked to one centre rather than to each other.  The centre
    lies within the smaller half of the radius and the others within the larger, so each link is
    itself within the radius and every pair within the radius is joined through a centre.  The
    variants number about 64^(radius/2), which suits radii up to 4.
    """
    near = radius // 2
    variants = fingerprints.select(
        "fingerprint", F.explode(F.lit(_ball(radius - near))).alias("mask")
    ).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= near
    centre = F.min(F.when(close, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (
        variants.select(F.col("fingerprint").alias("a"), centre.alias("b"))
        .filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; the
    component id is the smallest document id reachable over links.  Documents without words
    share fingerprint zero and are linked like any others.  Repeated rows stay repeated; null
    ids are kept but never name a component unless all its ids are null.
    """
    shared_dir(docs.sparkSession)
    hashed = docs.select(
        F.col(id_col).alias("_id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")
    ).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(named, "root").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """``docs`` with only the smallest document id of each near-duplicate group.

    Of rows that repeat that id one is kept.  Rows without an id can't be told apart from their
    copies and are all kept.
    """
    named = docs.filter(F.col(id_col).isNotNull())
    groups = near_duplicate_groups(named, id_col, text_col, shingle_words, radius)
    copies = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    repeat = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    kept = named.join(copies, id_col, "left_anti").withColumn("_repeat", repeat).filter("_repeat = 1")
    return kept.select(docs.columns).unionByName(docs.filter(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
