"""Toxicity scores from class-conditional Kneser-Ney models.

A toxic and an ordinary word model are estimated from labelled documents.  Each discounts its own
counts and gives the freed mass to one shared back-off distribution, the number of different words
a word follows in either class.  A rare expression is therefore about as likely in both, and only
words with real evidence tell the classes apart.  A document is judged by its most telling words:
the mean log-likelihood ratio of the three with the highest.  Words beyond three can only raise it,
so long documents tend to score higher than short ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.session import shared_dir

LABELLED_PER_CLASS = 10_000
DISCOUNT = 0.75
LEAST_COUNT = 3
TELLING_WORDS = 3
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")
_STEPS = 50
_TEXTS_AT_ONCE = 250


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a few texts hold each word behind the word before it, by class.

    A pair counts once a text, or a repeated line would pass for evidence.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part, counts = batch.slice(at, _TEXTS_AT_ONCE), (Counter(), Counter())
            for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                words = _WORD.findall((text or "").lower())
                counts[toxic].update(set(zip(["", *words], words)))
            for toxic, pairs in enumerate(counts):
                before, word = zip(*pairs) if pairs else ((), ())
                yield pa.RecordBatch.from_pydict({
                    "before": pa.array(before, pa.string()), "word": pa.array(word, pa.string()),
                    "toxic": pa.array([toxic * n for n in pairs.values()], pa.int64()), "n": pa.array(list(pairs.values()), pa.int64())})


class ToxicityModel:
    """Log-likelihood ratios by word and the logistic curve that turns a document's mean into a score."""

    def __init__(self, ratios: dict[str, float], unseen: float, slope: float = 1.0, offset: float = 0.0):
        self.ratios, self.unseen, self.slope, self.offset = ratios, unseen, slope, offset

    def evidence(self, text: Column) -> Column:
        """Mean ratio of the most telling words; that of an unseen word for a text without any."""
        spark = SparkSession.getActiveSession()
        shared, unseen = spark.sparkContext.broadcast(self.ratios), self.unseen

        @F.arrow_udf("double")
        def mean_ratio(texts: pa.Array) -> pa.Array:
            ratios, out = shared.value, []
            for text in texts.to_pylist():
                words = _WORD.findall((text or "").lower())
                top = nlargest(TELLING_WORDS, (ratios.get(word, unseen) for word in words))
                out.append(sum(top) / len(top) if top else unseen)
            return pa.array(out, pa.float64())

        return mean_ratio(text)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic."""
        return 1 / (1 + F.exp(-(self.evidence(text) * self.slope + self.offset)))


def _word_ratios(docs: DataFrame) -> ToxicityModel:
    """Models of both classes from ``docs(text, toxic)``, as ratios for words seen often enough."""
    pairs = docs.mapInArrow(_count_pairs, "before string, word string, toxic long, n long").groupBy("before", "word").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("contexts"))
    words = words.checkpoint()
    toxic, total, contexts = words.agg(F.sum("toxic"), F.sum("n"), F.sum("contexts")).first()
    if not toxic or toxic == total:
        return ToxicityModel({}, 0.0)
    rows = words.filter(F.col("n") >= LEAST_COUNT).toPandas()
    backoff = rows["contexts"].to_numpy() / contexts
    likelihood, freed = [], []
    for counts, size in ((rows["toxic"], toxic), (rows["n"] - rows["toxic"], total - toxic)):
        own = np.maximum(counts.to_numpy() - DISCOUNT, 0) / size
        freed.append(1 - own.sum())
        likelihood.append(own + freed[-1] * backoff)
    ratios = np.log(likelihood[0] / likelihood[1])
    return ToxicityModel(dict(zip(rows["word"], ratios.tolist())), float(np.log(freed[0] / freed[1])))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression with a slight pull towards zero (Newton's method)."""
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(_STEPS):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - 0.01 * beta
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", per_class: int = LABELLED_PER_CLASS
) -> ToxicityModel:
    """Fit on documents that ``labels`` (by default ``docs`` itself) marks as ``toxic``, 1 or 0; other
    labels are left out.

    At most ``per_class`` documents of each class are used, chosen by a hash of the id, so that
    the model's size is bounded.  Four fifths train the word models and the rest, which those have
    not seen, sets the curve.  Without documents of both classes the score is the base rate.
    """
    shared_dir(docs.sparkSession)
    known = (docs if labels is None else labels).filter(F.col("toxic").isin(0, 1))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 0.0, 0.0, 30.0 if 1 in sizes else -30.0)
    ids = known.select(id_col, "toxic", F.xxhash64(id_col).alias("_chance"))
    chosen = [ids.filter(F.col("toxic") == y).orderBy("_chance").limit(per_class).distinct() for y in (0, 1)]
    # The ids are chosen before any text is read, so only the texts of the sample are shuffled.
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col)
    sample = texts.groupBy("text", "toxic").agg(F.min("_chance").alias("_chance"))
    held_back = F.pmod(F.shiftright("_chance", 7), F.lit(5)) == 0
    model = _word_ratios(sample.filter(~held_back).select("text", "toxic"))
    check = sample.filter(held_back).select(model.evidence(F.col("text")).alias("x"), "toxic").toPandas()
    if check["toxic"].nunique() < 2:
        return model
    y = check["toxic"].to_numpy(float)
    weight = np.where(y == 1, sizes[1] / min(sizes[1], per_class), sizes[0] / min(sizes[0], per_class))
    model.slope, model.offset = _logistic(check["x"].to_numpy(), y, weight / weight.min())
    return model


def _held_out(id_col: str = "doc_id") -> Column:
    """The third of all ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit_on_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model of the labelled documents in a folder of tables, without those held out for testing."""
    labels = read_table(spark, tables_dir, "labels").filter(~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out of the training."""
    model = fit_on_tables(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", _held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
