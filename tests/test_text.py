import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import NONWORD_PATTERN, SPACE_PATTERN, java_split
from kestrel.operators import text as ops


def _split(spark, values, pattern):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(java_split(F.col("s"), pattern)).collect()]


def test_java_split_space_semantics(spark):
    got = _split(spark, [" a  b  ", "", "  ", "a", "\ta \r", "a\n "], SPACE_PATTERN)
    assert got == [["", "a", "", "b"], [""], [], ["a"], ["\ta", "\r"], ["a\n"]]


def test_java_split_nonword_semantics(spark):
    got = _split(spark, ["¡Café, x!", ",a", "...", "don't", "a_b1"], NONWORD_PATTERN)
    assert got == [["", "Caf", "x"], ["", "a"], [], ["don", "t"], ["a_b1"]]


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")


def test_word_count_raw_counts_empty_tokens(spark):
    counts = dict(ops.word_count_raw(_lines(spark, [" a  b  ", "", "  "])).collect())
    assert counts == {"": 3, "a": 1, "b": 1}


def test_word_count_normalized_ascii_only(spark):
    counts = dict(ops.word_count_normalized(_lines(spark, ["¡Café, x!"])).collect())
    assert counts == {"": 1, "caf": 1, "x": 1}


def test_lowercase_maps_only_ascii(spark):
    words = ops.tokenize(_lines(spark, ["ÉCOLE Abc"]), "space", lowercase=True)
    assert [r.word for r in words.orderBy("word").collect()] == ["abc", "École"]


STOPS = ["the", "of", "part"]


def _stops(spark):
    return spark.createDataFrame([(w,) for w in STOPS], "word string")


def test_stopwords_substring_mode(spark):
    kept = ops.stopword_filtered_words(_lines(spark, ["The art of the party"]), _stops(spark), "substring")
    assert [r.word for r in kept.collect()] == ["The", "party"]


def test_stopwords_exact_mode(spark):
    kept = ops.stopword_filtered_words(_lines(spark, ["The art of the party"]), _stops(spark), "exact")
    assert [r.word for r in kept.collect()] == ["art", "party"]


def test_word_count_without_stopwords_lowercases_after_filter(spark):
    ranked = ops.word_count_without_stopwords(_lines(spark, ["The art of the party", "the The"]), _stops(spark))
    rows = [(r.position, r.word, r.n) for r in ranked.orderBy("position").collect()]
    assert rows == [(1, "party", 1), (2, "the", 2)]


@pytest.mark.parametrize("token,stop_words", [
    ("art", ["part"]), ("", ["x"]), ("The", ["the"]), ("ar", ["part", "zzz"]), ("partx", ["part"]),
    ("é", ["café"]), ("fé", ["café"]),
])
def test_substring_set_matches_brute_force(spark, token, stop_words):
    subs = {r.stop_word for r in ops.stop_word_substrings(
        spark.createDataFrame([(w,) for w in stop_words], "word string")).collect()}
    assert (token in subs) == any(token in w for w in stop_words)


def _java_split(line, pattern):
    """Java's String.split: leading empty tokens kept, trailing ones removed; "" gives [""]."""
    if line == "":
        return [""]
    parts = re.split(pattern, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mode", ["space", "nonword"])
def test_tokens_match_java_split_on_the_corpus(spark, data_dir, scale, mode):
    lines = spark.read.parquet(f"{data_dir}/{scale}/book_lines.parquet")
    pattern = {"space": " ", "nonword": "[^A-Za-z0-9_]+"}[mode]
    expected = Counter(
        (row.line_no, token) for row in lines.collect() for token in _java_split(row.line, pattern)
    )
    got = Counter(tuple(r) for r in ops.tokenize(lines, mode).collect())
    assert got == expected


def test_long_delimiter_runs_split_in_linear_time(spark):
    rows = spark.createDataFrame([("a" + " " * 50_000 + "b" + " " * 50_000,), ("-" * 50_000,)], "line string")
    started = time.monotonic()
    sizes = [r[0] for r in rows.select(F.size(java_split(F.col("line"), "[^A-Za-z0-9_]+"))).collect()]
    assert sizes == [2, 0] and time.monotonic() - started < 10
