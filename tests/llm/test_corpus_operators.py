"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import base64
import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import (
    attention_lm, byte_bpe, decontamination, fingerprints, hilbert_sharding, lm_scoring, packing, simhash_dedup, substring_dedup,
    toxicity, warc,
)
from kestrel.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string"


def _words(seed, n):
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


LONG = _words(1, 30_000)
COPY = _words(2, 60)
ROWS = [
    (1, COPY, "en"), (2, COPY + " end", None), (3, COPY.upper(), "en"), (4, None, None), (5, "", "en"), (6, " \n\t ", "de"),
    (7, _words(3, 80), "en"), (7, _words(3, 80), "en"), (8, LONG, "fr"), (9, "één  zin hier, 'tis\n\n", "nl"), (None, "no id", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).withColumn("n_words", F.lit("clash"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_matches_the_tokenizer_library_and_decodes(docs, empty):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.with_token_ids(docs).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "") and row.n_tokens == len(row.token_ids) // 4
    assert byte_bpe.with_token_ids(empty).count() == 0


def test_long_pieces_have_the_ids_of_the_tokenizer_library():
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    codec = byte_bpe._Codec(byte_bpe.read_ranks())
    for letters, n in (("abcdehinorst", 20_000), ("a", 5_000), ("ab", 5_000), ("éüñ漢字のがк", 3_000), ("theration", 900)):
        piece = "".join(draw.choice(letters) for _ in range(n))
        expected = library.encode_ordinary(piece)
        assert np.frombuffer(byte_bpe.merge_long(piece.encode(), ranks), "<u4").tolist() == expected
        assert np.frombuffer(codec.encode([piece])[0], "<u4").tolist() == expected
    long = "".join(draw.choice("abcdehinorst") for _ in range(200_000))
    assert codec.decode(codec.encode([long])) == [long.encode()]


def test_results_leave_a_batch_in_small_parts():
    texts = pa.array([_words(i, 20_000) for i in range(40)] + [None, ""])
    parts = list(byte_bpe.coded_slices(iter([texts, texts[:0], texts[:3]]), byte_bpe.read_ranks()))
    assert max(len(b"".join(part.field("decoded").to_pylist())) for part in parts) < 2_000_000
    decoded = [bytes(text).decode() for part in parts for text in part.field("decoded").to_pylist()]
    assert decoded == [text or "" for text in texts.to_pylist() + texts[:3].to_pylist()]


def test_packing_loses_no_token(docs, empty):
    ranks, parts, length = byte_bpe.read_ranks(), {}, 256
    for row in packing.pack_documents(docs.filter("doc_id != 7"), length=length).collect():
        ids, positions, start = np.frombuffer(row.token_ids, "<u4"), np.frombuffer(row.positions, "<u4"), 0
        assert len(ids) == length and row.segment_ends[-1] == row.n_tokens <= length
        for end, doc_id, part in zip(row.segment_ends, row.doc_ids, row.parts):
            assert positions[start:end].tolist() == list(range(end - start))
            parts[doc_id, part], start = ids[start:end], end
    texts = {i: t or "" for i, t, _ in ROWS if i not in (7, None)}
    for doc_id, text in texts.items():
        ids = np.concatenate([parts[k] for k in sorted(k for k in parts if k[0] == doc_id)]).tolist()
        assert packing._encoding(ranks).decode(ids[:-1]) == text
    assert packing.pack_documents(empty).count() == 0


def test_packed_documents_are_stored(spark, docs, out_dir):
    docs.select("doc_id", "text").write.parquet(f"{out_dir}/documents.parquet")
    packed = packing.packed_documents(spark, out_dir)
    assert packed.inputFiles() and not set(packed.inputFiles()) & set(docs.sparkSession.read.parquet(f"{out_dir}/documents.parquet").inputFiles())
    assert sorted(packed.collect()) == sorted(packing.pack_documents(spark.read.parquet(f"{out_dir}/documents.parquet")).collect())


def test_best_fit_decreasing_takes_the_tightest_sequence():
    draw = random.Random(5)
    lengths, capacity, free = [draw.randint(1, 50) for _ in range(300)], 50, []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(free) if room >= n]
        if not fitting:
            free.append(capacity)
        free[min(fitting, key=free.__getitem__) if fitting else -1] -= n
    packed = packing.best_fit_decreasing(lengths, capacity)
    assert sorted(i for members in packed for i in members) == list(range(300))
    assert sorted(capacity - sum(lengths[i] for i in m) for m in packed) == sorted(free)


def test_repeated_windows_are_cut(docs, empty):
    window, counts = 5, Counter()
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in ROWS]
    for _, words in texts:
        counts.update(tuple(words[k:k + window]) for k in range(len(words) - window + 1))
    expected = Counter()
    for doc_id, words in texts:
        gone = {j for k in range(len(words) - window + 1) if counts[tuple(words[k:k + window])] > 1 for j in range(k, k + window)}
        expected[doc_id, len(words), len(gone)] += 1
    cut = substring_dedup.remove_repeated_passages(docs, window=window, chunks=3)
    assert cut.columns == ["doc_id", "text", "lang", "n_words", "n_removed"]
    rows = cut.collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed) for r in rows) == expected
    assert {r.doc_id: r.text for r in rows if r.n_removed == 0}.items() <= {i: t for i, t, _ in ROWS}.items()
    assert {r.text for r in rows if r.doc_id == 2} == {"end"}
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_near_duplicate_groups(spark, docs, empty):
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert got[1] == got[3] == 1 and got[4] == got[5] == got[6] == 4 and got[7] == 7
    kept = [r.doc_id for r in simhash_dedup.drop_near_duplicates(docs).collect()]
    assert Counter(kept)[7] == 1 and None in kept and 3 not in kept and 5 not in kept
    assert simhash_dedup.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_exactly_the_fingerprints_within_the_radius(spark, radius):
    draw = random.Random(radius)
    values = [draw.getrandbits(63) for _ in range(8)]
    values += [v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values for _ in range(4)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == root


def test_simhash_uses_the_standard_hash():
    assert simhash_dedup._fingerprint(b"One", 3) & (2**64 - 1) == xxhash.xxh64_intdigest(b"one", seed=42)


def test_shards_follow_the_curve(spark, empty):
    grid = spark.range(512).select(*[F.expr(f"cast(shiftright(id, {3 * i}) & 7 AS int)").alias(f"x{i}") for i in range(3)])
    cells = sorted((r.hilbert, r[:3]) for r in hilbert_sharding.with_hilbert_index(grid, [F.col(f"x{i}") for i in range(3)], 3).collect())
    assert [h for h, _ in cells] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for (_, x), (_, y) in zip(cells, cells[1:]))
    rows = hilbert_sharding.assign_shards(grid.withColumn("shard", F.lit("clash")), ["x0", "x1"], ["x2"], shards=5).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert hilbert_sharding.assign_shards(empty, ["lang", "doc_id"], ["doc_id"]).count() == 0


def test_benchmark_passages_survive_substitutions(spark, docs, empty):
    item = _words(9, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    planted = docs.drop("n_words").unionByName(spark.createDataFrame([
        (20, _words(10, 50) + " " + " ".join(item).title() + "!", "en"), (21, " ".join(changed), "en"), (22, " ".join(item[:8]), "en")], SCHEMA))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(planted, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(20, 1), (21, 1)}
    assert decontamination.drop_contaminated(planted, benchmark).count() == planted.count() - 2
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    # Made-up items of 5 to 12 words, copied into longer texts, cut short by one third, or alone.
    items = {n: _words(n, n) for n in range(5, 13)}
    rows = [(n, f"{_words(50 + n, 30)} {text} {_words(70 + n, 30)}") for n, text in items.items()]
    rows += [(100 + n, text) for n, text in items.items()]
    rows += [(200 + n, " ".join(text.split()[: 2 * n // 3]) + " " + _words(90 + n, 20)) for n, text in items.items()]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n + more, n) for n in range(6, 13) for more in (0, 100)}


def test_hits_too_many_to_broadcast_give_the_same_overlaps(spark, monkeypatch):
    item = _words(1, 20)
    docs = spark.createDataFrame([(i, f"{_words(i, 10)} {item}" if i % 2 else _words(i, 40)) for i in range(20)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    broadcast = decontamination.benchmark_overlaps(docs, benchmark).collect()
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HITS", 0)
    assert sorted(decontamination.benchmark_overlaps(docs, benchmark).collect()) == sorted(broadcast)
    assert {r.doc_id for r in broadcast} == set(range(1, 20, 2))


def test_archives_give_back_every_page(spark, out_dir):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a/3", page), (1, "http://a/1\n", page), (2, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", page), (6, "u", "é" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name, part in (("all", pages), ("none", pages.limit(0))):
        warc.write_archives(part, f"{out_dir}/{name}", roll_bytes=500)
    got = {r.page_id: r for r in warc.read_archives(spark, f"{out_dir}/all").collect()}
    assert len(got) == 7 and warc.read_archives(spark, f"{out_dir}/none").count() == 0
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type != "response"} == {3: ("revisit", 1)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id].payload_digest == hashlib.sha256(payload).hexdigest() and got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload is None if page_id == 3 else bytes(got[page_id].payload) == payload


def test_archives_do_not_depend_on_partitions(spark, out_dir, monkeypatch):
    monkeypatch.setattr(warc, "PAGES_PER_RANGE", 30)
    pages = spark.range(200).selectExpr("id * id AS page_id", "'u' AS url", "repeat(cast(id % 150 AS string), 60) AS html")
    written = []
    for partitions in (3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        warc.write_archives(pages.repartition(partitions), f"{out_dir}/{partitions}")
        written.append(sorted(spark.read.parquet(f"{out_dir}/{partitions}/manifest").select("file", "records", "sha256").collect()))
    assert written[0] == written[1] and [r.records for r in written[0]] == [30] * 6 + [20]


def test_toxic_documents_score_higher(spark):
    # Made-up insults in made-up prose.
    rows = [(i, _words(i, 60) + (" zqinsult" * 2 if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    labelled = spark.createDataFrame([*rows, (None, None, 0), (900, "", 0), (901, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    fresh = spark.createDataFrame([(1, _words(999, 60) + " zqinsult zqinsult"), (2, _words(998, 60)), (3, None)], "i int, text string")
    scores = {r.i: r.s for r in fresh.select("i", model.score(F.col("text")).alias("s")).collect()}
    assert scores[1] > 0.7 > 0.3 > max(scores[2], scores[3]) >= 0
    assert toxicity.fit_toxicity(labelled.limit(0)).slope == 0


def test_likeness_of_fingerprints(docs):
    ranks = fingerprints.entropy_ranks(docs)
    half = LONG[:len(LONG) // 2] + _words(77, 15_000)
    pairs = docs.sparkSession.createDataFrame(
        [("same", LONG, LONG), ("half", LONG, half), ("other", LONG, _words(78, 30_000)), ("none", None, ""), ("short", "a b", "c d")],
        "name string, a string, b string")
    got = {r.name: r.s for r in pairs.select("name", fingerprints.likeness(
        fingerprints.fingerprint(F.col("a"), ranks), fingerprints.fingerprint(F.col("b"), ranks)).alias("s")).collect()}
    assert got["same"] == got["none"] == 1 and got["short"] < 0.5
    assert got["other"] < 0.2 < 0.35 < got["half"] < 0.8


def test_short_texts_differ_beyond_their_beginning(docs):
    ranks, start = fingerprints.entropy_ranks(docs), "The same first words of a template: "
    texts = [start + "one ending, red.", start + "one ending, tea.", start + "quite another", start, "a" * 50_000, "b" * 50_000, "", "ab"]
    texts = [t.encode() for t in texts]
    made = fingerprints._filters(texts, ranks)
    assert len(set(made)) == len(texts) and made == [fingerprints._filters([t], ranks)[0] for t in texts]
    assert 0.5 < fingerprints._likeness(made[0], made[1]) < 1 and fingerprints._likeness(made[0], made[2]) < 0.5
    assert len(made[4]) == len(made[7])


def test_windows_score_each_id_once():
    draw = np.random.default_rng(3)
    model = attention_lm.train([draw.integers(0, 40, (4, attention_lm.CONTEXT + 1))], np.ones(40))
    documents = [draw.integers(0, 40, n) for n in (2, 100, 33, 1 + attention_lm.STRIDE)]
    tables = model.tables()
    together = attention_lm.log10_probabilities(tables, documents)
    assert len(together) == sum(len(d) - 1 for d in documents)
    assert np.allclose(together, np.concatenate([attention_lm.log10_probabilities(tables, [d]) for d in documents]), atol=1e-4)
    context = documents[0][:1]
    total = sum(10 ** attention_lm.log10_probabilities(tables, [np.append(context, i)])[0] for i in range(40))
    assert abs(total - 1) < 1e-3


def test_chances_of_all_next_words_sum_to_one():
    # Ids 0, 1 and the end mark 4 open a word, 2 and 3 go on with it.
    draw, opens = np.random.default_rng(6), np.array([True, True, False, False, True])
    weights = attention_lm.train([draw.integers(0, 5, (4, attention_lm.CONTEXT + 1))] * 20, np.array([9, 5, 1, 1, 3]))
    tables, context, total = weights.tables(), [4, 0, 2, 1], 0
    words = [[4]] + [[first, *rest] for n in range(7) for first in (0, 1) for rest in itertools.product((2, 3), repeat=n)]
    documents = [np.array([*context, *word, *([] if word == [4] else [4])]) for word in words]
    scores = np.split(attention_lm.log10_probabilities(tables, documents, opens), np.cumsum([len(d) - 1 for d in documents])[:-1])
    for word, values in zip(words, scores):
        total += 10 ** values[len(context) - 1:len(context) - 1 + len(word)].sum()
    assert 0.95 < total <= 1 + 1e-4


def test_every_id_is_scored_with_sixteen_before_it():
    draw = np.random.default_rng(4)
    tables = attention_lm.train([draw.integers(0, 40, (4, attention_lm.CONTEXT + 1))], np.ones(40)).tables()
    ids = draw.integers(0, 40, 150)
    scores = attention_lm.log10_probabilities(tables, [ids])
    for at in range(16, len(ids) - 1):
        changed = ids.copy()
        changed[at - 15] = (ids[at - 15] + 1) % 40
        assert attention_lm.log10_probabilities(tables, [changed])[at] != scores[at]


def test_far_apart_attention_scores_stay_finite():
    draw = np.random.default_rng(5)
    model = attention_lm.train([draw.integers(0, 40, (4, attention_lm.CONTEXT + 1))], np.ones(40))
    for name in ("query", "key", "gate"):
        model.weights[name] *= 3000
    documents = [draw.integers(0, 40, n) for n in (2, 100, 33)]
    assert np.isfinite(attention_lm.log10_probabilities(model.tables(), documents)).all()


def test_document_scores(docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TRAINING_STEPS", 3)
    rows = lm_scoring.score_documents(docs, F.coalesce(F.col("doc_id") != 9, F.lit(True))).collect()
    tokens = Counter(w for i, t, _ in ROWS if i != 9 for w in [*(t or "").encode().lower().split(), "end"])
    assert len(rows) == len(ROWS) and {r.train_tokens for r in rows} == {sum(tokens.values())}
    for row in rows:
        text = next((t or "") for i, t, _ in ROWS if i == row.doc_id)
        words = [*text.encode().lower().split(), "end"]
        base = sum(np.log10((tokens[w] + 0.1) / (sum(tokens.values()) + 0.1 * (len(tokens) + 1))) for w in words)
        assert row.n_tokens == len(words) and row.n_known == sum(tokens[w] > 0 for w in words)
        assert abs(row.base_score - base) < 1e-6 * len(words) + 1e-6 and row.score < 0


def test_every_training_text_reaches_the_attention_weights(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SAMPLE_DOCUMENTS", 2)
    monkeypatch.setattr(lm_scoring, "TRAINING_STEPS", 3)
    ranks, texts = byte_bpe.read_ranks(), [_words(i, 40) for i in range(60)]
    model = lm_scoring.fit_attention(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), ranks)
    untrained = attention_lm.train([], np.zeros(len(model.log_frequency))).weights["embed"]
    read = {i for t in texts for i in packing._encoding(ranks).encode_ordinary(" " + t)}
    assert (model.weights["embed"] != untrained).any(axis=1)[sorted(read)].all()
    assert all(np.isfinite(w).all() for w in model.weights.values())


def test_stored_token_ids_decode_on_their_own(docs):
    ranks = byte_bpe.read_ranks()
    for row in byte_bpe.with_token_ids(docs).withColumn("again", byte_bpe.decode(F.col("token_ids"), ranks)).collect():
        assert row.again == row.decoded


def test_training_texts_stay_where_they_are_read_if_that_keeps_all_cores_busy(spark):
    texts = spark.range(0, 80, 1, 16).select(F.col("id").cast("string").alias("text"))
    held = lm_scoring.spread(texts, 8).rdd.map(lambda row: int(row.text)).glom().collect()
    assert len(held) == 8 and sorted(sum(held, [])) == list(range(80))
    # Each partition of the input held five neighbours.
    assert all(part[i:i + 5] == list(range(part[i], part[i] + 5)) for part in held for i in range(0, len(part), 5))
    assert lm_scoring.spread(texts.coalesce(1), 8).rdd.getNumPartitions() == 8
