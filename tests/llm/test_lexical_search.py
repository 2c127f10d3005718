"""Block-Max MaxScore against scoring every document, over tables and made-up odd rows."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from kestrel.llm.lexical_search import benchmark_neighbours, search, write_index
from kestrel.llm.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def score_everything(docs, queries, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    lengths = [c.total() for _, c in counted]
    total, n = sum(lengths), sum(x > 0 for x in lengths)
    df = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for query, text in queries:
        asked[query].update(terms(text))
    rows = set()
    for query, wanted in asked.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in wanted if t in df}
        scored = []
        for (doc_id, tf), length in zip(counted, lengths):
            m = 50 + 50 * length * n // total if total else 0
            score = sum(w * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t, w in weights.items() if t in tf)
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("window, slice_bytes, k", [(4096, 16_000_000, 50), (64, 20_000, 5)])
def test_made_up_documents(spark, out_dir, window, slice_bytes, k):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Één", "ß", "日本"]
    common = [words[int(400 * draw.random() ** 3)] for _ in range(60_000)]
    docs = [(i, " ".join(common[at:at + draw.choice([3, 20, 200])])) for i, at in enumerate(draw.choices(range(59_000), k=1500))]
    docs += [(5000 + i, docs[3][1]) for i in range(80)] + [(2, docs[2][1]), (None, "w1"), (-4, None), (-5, ""), (-6, " .,\x7f\n")]
    docs += [(9000, "W7-w8_w9 " * 60_000), (9001, "één ß日本 ß")]
    queries = [(i, " ".join(draw.choices(common + words, k=draw.choice([1, 5, 40])))) for i in range(40)]
    queries += [(3, "w399 ß"), (3, "w399 ß"), (90, None), (91, "zzz"), (None, "w1"), (92, "ÉÉN één SS ß")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "'clash' AS term")
    index = write_index(table, f"{out_dir}/index", slice_bytes=slice_bytes)
    found = search(index, spark.createDataFrame(queries, "item_id long, text string"), k, queries_at_once=15,
                   documents_at_once=window).collect()
    expected = score_everything(docs, [q for q in queries if q[0] is not None], k)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_benchmark_items(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    docs, items = ([tuple(r)[:2] for r in read_table(spark, tables, t).collect()] for t in ("documents", "benchmark"))
    assert {tuple(r) for r in benchmark_neighbours(spark, tables).collect()} == score_everything(docs, items, 50)


def test_empty_tables(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(write_index(docs, f"{out_dir}/none"), queries).collect() == []
    some = write_index(spark.createDataFrame([(1, "a")], "doc_id long, text string"), f"{out_dir}/one")
    assert search(some, queries.limit(0)).collect() == []
