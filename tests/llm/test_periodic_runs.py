"""Periodic runs against brute force over all periods, odd rows included."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.llm.periodic_runs import find_runs, runs_of, strongest_run


def runs_by_period(words, min_length, min_exponent):
    """Every maximal stretch of each period whose smallest period it is."""
    found, ids = [], np.unique(np.array(words, dtype=object), return_inverse=True)[1] if words else np.empty(0, int)
    for q in range(1, len(words) // min_exponent + 1):
        same = np.concatenate(([0], ids[:-q] == ids[q:], [0])).astype(int)
        for first, after in zip(np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)):
            length = int(after - first + q)
            part = ids[first:first + length]
            if length < max(min_length, min_exponent * q):
                continue
            if not any((part[:-p] == part[p:]).all() for p in range(1, q)):
                found.append((int(first), length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


cycles = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9)), max_size=4)


@settings(max_examples=300, deadline=None)
@given(st.lists(cycles, min_size=1, max_size=3), st.sampled_from([(2, 2), (6, 3), (8, 2), (24, 3)]))
def test_runs_of_several_texts(texts, limits):
    texts = [[word for cycle, times in parts for word in cycle * times] for parts in texts]
    ends = np.cumsum([len(t) for t in texts])
    symbols = np.array([word + (i << 32) for i, text in enumerate(texts) for word in text], np.int64)
    expected = [(s + end - len(t), n, q) for t, end in zip(texts, ends.tolist()) for s, n, q in runs_by_period(t, *limits)]
    assert [tuple(r) for r in runs_of(symbols, ends, *limits).tolist()] == expected


def test_documents(spark):
    draw = random.Random(5)  # made-up words
    plain = [draw.choice("abcdefgh") + str(draw.randrange(400)) for _ in range(30_000)]
    texts = {
        1: " \n".join(plain), 2: " ".join(plain[:50] + plain[50:57] * 9 + plain[60:90]), 3: None, 4: "", 5: " \t\x0b ",
        6: "ja " * 24, 7: "ja\x0c" * 23, 8: " ".join(plain[:40] * 3 + plain[:5] + ["x"] * 30), 9: "één " * 40 + "één  één",
        10: " ".join(plain[:9] * 20_000),
    }
    rows = [(i, t, "clash") for i, t in texts.items()] + [(2, texts[2], "again"), (None, "no id " * 12, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = find_runs(docs).withColumn("best", strongest_run()).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = [(0, 180_000, 9)] if row.doc_id == 10 else runs_by_period(words, 24, 3)
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.collapsed == (" ".join(words[:9]) if row.doc_id == 10 else collapse(words, runs))
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.best and tuple(row.best)) == best
    assert sum(len(row.runs) for row in found) >= 7


def test_empty_table_and_wrong_limits(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_runs(docs).select(F.size("runs"), "collapsed").collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, min_exponent=1)
