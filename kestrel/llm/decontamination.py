"""Benchmark passages in a corpus, found by spaced seeds.

A spaced seed hashes some of the tokens in a short window and skips the others, so a passage with
single words exchanged still shares seeds with the original.  Seeds shared by a benchmark item and
a document give an alignment, and the aligned tokens around it are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.session import shared_dir

# 1: the token counts, 0: it is skipped.  Any 13 aligned tokens of which 2 differ share a seed.
MASKS = ("110111", "101101011")
OVERLAP_WORDS = 13
SIMILARITY = 0.8
MAX_BROADCAST_SEEDS = 1_000_000
MAX_BROADCAST_HITS = 1_000_000


def tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda word: word != "")


def _seeds(df: DataFrame, words: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per mask and token position: the other columns of ``df``, ``seed`` and ``start``."""
    rest = [c for c in df.columns if c != words]
    hashed = df.withColumn(words, F.transform(words, lambda word: F.xxhash64(word)))
    span = min(map(len, masks))
    picks = ", ".join(
        f"xxhash64({m}, {', '.join(f'get({words}, i + {k})' for k, bit in enumerate(mask) if bit == '1')})"
        for m, mask in enumerate(masks)
    )
    # A window at the end may be shorter than a mask; nulls then stand for the missing tokens.
    starts = f"filter(sequence(0, greatest(size({words}) - {span}, 0)), i -> size({words}) >= {span})"
    seeds = F.expr(f"flatten(transform({starts}, i -> array({picks})))")
    placed = hashed.select(*rest, F.posexplode(seeds).alias("_at", "seed"))
    return placed.select(*rest, "seed", F.expr(f"_at div {len(masks)}").cast("int").alias("start"))


def _aligned_words(overlap: int, similarity: float) -> tuple[Column, Column]:
    """Running count (to be kept as ``_sums``) of the tokens that ``item_words`` and ``doc_words``
    share when shifted by ``shift``, and their number: 0 unless some ``overlap`` aligned tokens, or
    all of a shorter item, reach the similarity."""
    same = F.expr("transform(item_words, (word, i) -> if(i + shift >= 0 and get(doc_words, i + shift) = word, 1, 0))")
    running = F.aggregate(
        same, F.array(F.lit(0)), lambda sums, hit: F.concat(sums, F.array(F.element_at(sums, -1) + F.coalesce(hit, F.lit(0)))))
    length = F.least(F.lit(overlap), F.size("item_words"))
    reached = F.exists(
        F.sequence(length, F.size("item_words")),
        lambda end: F.get(F.col("_sums"), end) - F.get(F.col("_sums"), end - length) >= F.ceil(F.lit(similarity) * length))
    return running, F.when(reached, F.element_at("_sums", -1)).otherwise(0)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    masks: tuple[str, ...] = MASKS, overlap: int = OVERLAP_WORDS, similarity: float = SIMILARITY,
) -> DataFrame:
    """``(id_col, item_id, matched_words, item_words, doc_start)`` for every document and benchmark item that overlap.

    They overlap if some ``overlap`` consecutive tokens of the item stand in the document with at
    least ``similarity`` of them equal, without insertions.  The best alignment is reported.
    A shorter item has to stand there as a whole.  Items with fewer tokens than the shortest mask, and
    null or empty texts, overlap with nothing.  Rows of the same id and text are reported once;
    ``benchmark`` has columns ``item_id`` and ``text``.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("_doc")
    shared_dir(docs.sparkSession)
    keyed = docs.select(F.col(id_col).alias("_id"), key, F.col(text_col).alias("_text"))
    doc_words = tokens(F.col("_text")).alias("doc_words")
    items = benchmark.select("item_id", tokens(F.col("text")).alias("item_words")).filter(
        F.size("item_words") >= min(overlap, *map(len, masks)))
    item_seeds = _seeds(items, "item_words", masks).withColumnRenamed("start", "item_start").distinct()
    if item_seeds.count() <= MAX_BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = (
        _seeds(keyed.select("_doc", doc_words), "doc_words", masks).join(item_seeds, "seed")
        .select("_doc", "item_id", (F.col("start") - F.col("item_start")).alias("shift")).distinct().checkpoint()
    )
    # Few documents share a seed with the benchmark, as a rule: then only their texts are read again, and none is moved.
    if hits.count() <= MAX_BROADCAST_HITS:
        hits = F.broadcast(hits)
    running, matched = _aligned_words(overlap, similarity)
    compared = (
        keyed.join(hits, "_doc").select("_id", "_doc", "item_id", "shift", doc_words).join(items, "item_id")
        .withColumn("_sums", running).withColumn("matched_words", matched).filter("matched_words > 0")
    )
    best = F.max(F.struct("matched_words", F.size("item_words").alias("item_words"),
                          F.greatest("shift", F.lit(0)).alias("doc_start"))).alias("best")
    return compared.groupBy("_id", "_doc", "item_id").agg(best).select(
        F.col("_id").alias(id_col), "item_id", "best.*", "_doc")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` without the documents that overlap with a benchmark item."""
    found = benchmark_overlaps(docs, benchmark, id_col, text_col).select("_doc").distinct()
    keyed = docs.withColumn("_doc", F.xxhash64(F.col(id_col), F.col(text_col)))
    return keyed.join(found, "_doc", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the matched words."""
    found = benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("_doc")
