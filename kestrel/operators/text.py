"""Word tokens and word counts over corpus lines ``(line_no, line)``.

Tokenising is ``explode`` over a built-in split, so it runs in generated code and lines are
never gathered anywhere: each task tokenises its own lines in full.  Counting is a partial
``count`` per task, so the handful of function words that dominate prose cannot skew the
shuffle.  Stop words are a small fixed list checked by size before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import TOKEN_PATTERNS, ascii_lower, java_split
from kestrel.operators.ranking import global_position, running_count

# A chapter heading, alone on its line.
HEADING = r"[ \t\r]*CHAPTER [0-9]+[ \t\r]*"

# A broadcast stop list must stay small; larger lists are joined with a shuffle instead.
MAX_BROADCAST_STOP_WORDS = 100_000


def tokenize(lines: DataFrame, mode: str = "space", lowercase: bool = False) -> DataFrame:
    """``(line_no, word)``: one row per token, split like Java's ``String.split``."""
    pattern = TOKEN_PATTERNS[mode]
    words = lines.select("line_no", F.explode(java_split(F.col("line"), pattern)).alias("word"))
    if lowercase:
        words = words.withColumn("word", ascii_lower(F.col("word")))
    return words


def word_counts(words: DataFrame) -> DataFrame:
    """``(word, n)`` over a token table."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_raw(lines: DataFrame) -> DataFrame:
    """Counts of space-separated tokens, case and punctuation kept."""
    return word_counts(tokenize(lines, "space"))


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """Counts of non-word-split tokens, lower-cased after splitting."""
    return word_counts(tokenize(lines, "nonword", lowercase=True))


def rank_counts(counts: DataFrame) -> DataFrame:
    """``(position, word, n)``: least frequent first, ties by word (code point order)."""
    ranked = global_position(counts, [F.asc("n"), F.asc("word")], name="position")
    return ranked.select("position", "word", "n")


def word_count_sorted(lines: DataFrame) -> DataFrame:
    """Normalised word counts ranked from least to most frequent."""
    return rank_counts(word_count_normalized(lines))


def stop_word_substrings(stop_words: DataFrame) -> DataFrame:
    """``(stop_word)``: every substring of every stop word, the empty string included.

    A token occurs inside some stop word exactly when it equals one of these, which turns the
    substring test into an equi anti-join (a hash lookup) instead of a nested-loop join of
    every token against every stop word.  A word of length L has O(L²) substrings, so the set
    is bounded by the list, not by the corpus.
    """
    words = stop_words.select(F.col("word")).filter(F.col("word").isNotNull()).distinct()
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("_start"))
    pieces = starts.select(
        "word", "_start",
        F.explode(F.sequence(F.lit(0), F.length("word") - F.col("_start") + 1)).alias("_len"),
    )
    return pieces.select(F.substring(F.col("word"), F.col("_start"), F.col("_len")).alias("stop_word")).distinct()


def _sized(stops: DataFrame) -> DataFrame:
    """Broadcast a stop table only after checking that its size is small."""
    if stops.count() <= MAX_BROADCAST_STOP_WORDS:
        return F.broadcast(stops)
    return stops


def remove_stop_words(words: DataFrame, stop_words: DataFrame, match: str = "substring") -> DataFrame:
    """Tokens left after removing stop words.

    ``substring``: a token goes when it occurs, case-sensitively, inside any stop word (so the
    empty token always goes).  ``exact``: the lower-cased token goes when it equals a stop
    word.  Kept tokens are unchanged.
    """
    if match == "substring":
        stops = _sized(stop_word_substrings(stop_words))
        return words.join(stops, words["word"] == stops["stop_word"], "left_anti")
    if match == "exact":
        stops = _sized(stop_words.select(F.col("word").alias("stop_word")).distinct())
        keyed = words.withColumn("_key", ascii_lower(F.col("word")))
        return keyed.join(stops, keyed["_key"] == stops["stop_word"], "left_anti").drop("_key")
    raise ValueError(f"unknown match mode: {match}")


def stopword_filtered_words(lines: DataFrame, stop_words: DataFrame, match: str = "substring") -> DataFrame:
    """``(line_no, word)`` of non-word tokens (case kept) that survive the stop list."""
    return remove_stop_words(tokenize(lines, "nonword"), stop_words, match)


def word_count_without_stopwords(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Split, drop substring stop words, lower-case, count, rank least frequent first."""
    kept = remove_stop_words(tokenize(lines, "nonword"), stop_words, "substring")
    counts = word_counts(kept.withColumn("word", ascii_lower(F.col("word"))))
    return rank_counts(counts)


def chapter_word_counts(lines: DataFrame) -> DataFrame:
    """``(chapter, word, n)``: normalised words of each chapter, without headings and the empty word.

    Chapters are numbered from 1 by their headings in reading order; text before the first is chapter 0.
    """
    heading = F.col("line").rlike(rf"\A{HEADING}\z")
    numbered = running_count(lines.select("line_no", "line"), [F.asc("line_no")], heading, "chapter").filter(~heading)
    words = tokenize(numbered.select(F.col("chapter").alias("line_no"), "line"), "nonword", lowercase=True)
    return words.filter("word != ''").groupBy(F.col("line_no").alias("chapter"), "word").agg(F.count(F.lit(1)).alias("n"))


def chapter_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(chapter, rank, word, n, score)``: the ``k`` words that set each chapter apart from the others.

    ``score = n * ln((C + 1) / (df + 1))``, rounded to 6 decimals, for a word in ``df`` of the ``C`` chapters with any
    word; words that score 0 are left out and ties go by word.
    """
    counts = chapter_word_counts(lines).checkpoint()
    chapters = counts.agg(F.countDistinct("chapter")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("n") * F.log((F.lit(chapters) + 1) / (F.col("df") + 1)), 6)
    order = Window.partitionBy("chapter").orderBy(F.desc("score"), "word")
    scored = counts.join(spread, "word").withColumn("score", score).filter("score > 0")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("chapter", "rank", "word", "n", "score")
