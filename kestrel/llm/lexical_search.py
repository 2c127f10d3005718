"""Ranked search for words over a whole corpus, on a compressed index in blocks.

:func:`write_index` turns documents into posting blocks: up to 128 documents that hold a term, packed, with
the pairs of occurrences and document length that can give the block's highest score.  The blocks of a run of
documents form a shard.

:func:`search` scores each query in each shard by Block-Max MaxScore.  Lists whose highest scores together stay
under the k-th best score so far are not essential: they add to documents that other lists found, but find none.
Before a block of such a list is unpacked, the block's own highest score rejects the documents that it cannot lift
into the best k.  The best k of the shards are then merged.

Scores are integers.  A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``; a document adds to it
``1000000000 tf / (1000 tf + 20 m)`` with length norm ``m = 50 + 50 n N / L``, all divisions rounding down.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import ascii_lower
from kestrel.llm.tables import read_table
from kestrel.session import output_dir

BLOCK = 128
# Characters between terms; every other one, all beyond ASCII included, belongs to a term.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEX_SCHEMA = (
    "shard long, term string, documents int, occurrences long, first int, last int, places binary, counts binary, peaks binary"
)
HIT_SCHEMA = "query long, doc_id long, score long"
QUERIES_AT_ONCE = 2000
SLICE_BYTES = 8_000_000
_SLICES_PER_SHARD = 8
DOCUMENTS_AT_ONCE = 4096

_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _first, _last in ("09", "az"):
    _FOLD[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms end to end, and the number of the text that each comes from."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    folded = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_FOLD[raw]))
    lists = pc.ascii_split_whitespace(folded)
    terms, owner = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(terms), 0)
    return terms.filter(real), owner.filter(real).to_numpy()


def _pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary per block of ``counts`` values, which take 1, 2 or 4 bytes each as its largest needs."""
    largest = np.maximum.reduceat(values, np.cumsum(counts) - counts)
    width = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
    used = np.arange(4) < np.repeat(width, counts)[:, None]
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    offsets = np.concatenate(([0], np.cumsum(width * counts))).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpack(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int64)


def _peaks(block: np.ndarray, tf: np.ndarray, length: np.ndarray, blocks: int) -> pa.Array:
    """Per block, the ``(tf, length)`` pairs that no other pair beats in both: one of them scores highest."""
    order = np.lexsort((length, -tf, block))
    falling = length[order] - block[order] * (int(length.max()) + 1)
    shortest = np.minimum.accumulate(falling)
    kept = order[np.concatenate(([True], falling[1:] < shortest[:-1]))]
    offsets = np.concatenate(([0], np.cumsum(np.bincount(block[kept], minlength=blocks)))).astype(np.int32) * 8
    pairs = np.stack([tf[kept], length[kept]], axis=1).astype("<u4")
    return pa.BinaryArray.from_buffers(pa.binary(), blocks, [None, pa.py_buffer(offsets), pa.py_buffer(pairs)])


def _index_rows(ids: pa.Array, texts: pa.Array, shard: int, offset: int) -> pa.RecordBatch:
    """The blocks of some documents, which are numbered from ``offset``, and a row with their ids and lengths."""
    terms, owner = _terms(texts)
    n = len(ids)
    lengths = np.bincount(owner, minlength=n)
    listing = pa.RecordBatch.from_pydict({
        "shard": [shard], "term": [""], "documents": pa.array([int((lengths > 0).sum())], pa.int32()),
        "occurrences": [len(terms)], "first": pa.array([offset], pa.int32()), "last": pa.array([offset + n - 1], pa.int32()),
        "places": [ids.to_numpy().astype("<i8").tobytes()], "counts": [lengths.astype("<u4").tobytes()], "peaks": [b""],
    })
    if not len(terms):
        return listing
    encoded = terms.dictionary_encode()
    pairs, tf = np.unique(encoded.indices.to_numpy().astype(np.int64) * n + owner, return_counts=True)
    term, place = pairs // n, pairs % n
    opens = np.flatnonzero(np.diff(term, prepend=-1))
    in_list = np.arange(len(term)) - np.repeat(opens, np.diff(opens, append=len(term)))
    starts = np.flatnonzero(in_list % BLOCK == 0)
    counts = np.diff(starts, append=len(term))
    block = np.repeat(np.arange(len(starts)), counts)
    steps = np.diff(place, prepend=0)
    steps[starts] = 0
    blocks = pa.RecordBatch.from_pydict({
        "shard": pa.array(np.full(len(starts), shard), pa.int64()), "term": encoded.dictionary.take(pa.array(term[starts])),
        "documents": pa.array(counts, pa.int32()), "occurrences": pa.array(np.add.reduceat(tf, starts), pa.int64()),
        "first": pa.array(place[starts] + offset, pa.int32()), "last": pa.array(place[starts + counts - 1] + offset, pa.int32()),
        "places": _pack(steps, counts), "counts": _pack(tf, counts), "peaks": _peaks(block, tf, lengths[place], len(starts)),
    })
    return pa.Table.from_batches([listing, blocks]).combine_chunks().to_batches()[0]


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Index whole texts in the new folder ``path`` and return the index, for :func:`search`.

    Ids are integers; rows without one cannot be named in a result and are left out.  Repeated rows are documents
    of their own.  Null and empty texts hold no term.  Each task indexes about ``slice_bytes`` of text at a time.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, slices, offset = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // slice_bytes, prepend=0)) + 1
            for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
                if a == b:
                    continue
                if slices % _SLICES_PER_SHARD == 0:
                    offset = 0
                shard = (partition << 32) + slices // _SLICES_PER_SHARD
                yield _index_rows(batch["id"][a:b], batch["text"][a:b], shard, offset)
                slices, offset = slices + 1, offset + b - a

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna(subset=["id"])
    rows.mapInArrow(index, INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


class _List:
    """The blocks of one term in a shard, unpacked when they are first needed."""

    def __init__(self, rows: list[dict], peaks: np.ndarray, norms: np.ndarray):
        self.rows, self.peaks, self.norms, self.top = rows, peaks, norms, int(peaks.max())
        self.first = np.array([r["first"] for r in rows])
        self.last = np.array([r["last"] for r in rows])
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Document numbers of a block and what each scores there, before the term's weight."""
        if i not in self.open:
            row = self.rows[i]
            places = row["first"] + np.cumsum(_unpack(row["places"], row["documents"]))
            self.open[i] = places, _impact(_unpack(row["counts"], row["documents"]), self.norms[places])
        return self.open[i]


def _impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 20 * norm)


class _Shard:
    def __init__(self, table: pa.Table, documents: int, occurrences: int):
        def norm(length: np.ndarray) -> np.ndarray:
            return 50 + 50 * length.astype(np.int64) * documents // occurrences

        rows = sorted(table.to_pylist(), key=lambda r: r["first"])
        listings = [r for r in rows if not r["term"]]
        self.ids = np.frombuffer(b"".join(r["places"] for r in listings), "<i8")
        norms = norm(np.frombuffer(b"".join(r["counts"] for r in listings), "<u4"))
        blocks = [r for r in rows if r["term"]]
        self.lists: dict[str, _List] = {}
        if blocks:
            pairs = np.frombuffer(b"".join(r["peaks"] for r in blocks), "<u4").reshape(-1, 2)
            starts = np.cumsum([0] + [len(r["peaks"]) // 8 for r in blocks[:-1]])
            peaks = np.maximum.reduceat(_impact(pairs[:, 0].astype(np.int64), norm(pairs[:, 1])), starts)
            by_term = defaultdict(list)
            for i, row in enumerate(blocks):
                by_term[row["term"]].append(i)
            self.lists = {t: _List([blocks[i] for i in at], peaks[at], norms) for t, at in by_term.items()}

    def best(self, weights: dict[str, int], k: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, scores)`` of the ``k`` best documents for terms with ``weights``, looked for among ``step`` at a time."""
        lists = sorted(((w * self.lists[t].top, w, self.lists[t]) for t, w in weights.items() if w > 0 and t in self.lists),
                       key=lambda x: x[0])
        bounds = np.cumsum([0] + [top for top, _, _ in lists])
        ids, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        for start in range(0, len(self.ids) if lists else 0, step):
            end = min(start + step, len(self.ids))
            essential = int(np.searchsorted(bounds[1:], least))
            total = np.zeros(end - start, np.int64)
            for _, weight, listed in lists[essential:]:
                for i in range(np.searchsorted(listed.last, start), np.searchsorted(listed.first, end)):
                    places, impact = listed.block(i)
                    inside = slice(*np.searchsorted(places, (start, end)))
                    total[places[inside] - start] += weight * impact[inside]
            found = np.flatnonzero(total)
            for rest in range(essential - 1, -1, -1):
                found = found[total[found] + bounds[rest + 1] >= least]
                _, weight, listed = lists[rest]
                at = np.minimum(np.searchsorted(listed.last, found + start), len(listed.last) - 1)
                covered = (listed.first[at] <= found + start) & (found + start <= listed.last[at])
                promising = total[found] + bounds[rest] + np.where(covered, weight * listed.peaks[at], 0) >= least
                found, at, covered = found[promising], at[promising], covered[promising]
                for i in np.unique(at[covered]):
                    places, impact = listed.block(i)
                    here = found[covered & (at == i)]
                    spot = np.searchsorted(places, here + start)
                    hit = places[spot] == here + start
                    total[here[hit]] += weight * impact[spot[hit]]
            found = found[total[found] >= least]
            ids, scores = np.append(ids, self.ids[found + start]), np.append(scores, total[found])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                least = max(least, int(scores[-1]))
        return ids, scores


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(query, term)``: the distinct terms of each query; rows with the same id make up one query."""
    words = F.explode(F.split(ascii_lower(F.col(text_col)), SEPARATORS))
    return queries.select(F.col(id_col).cast("long").alias("query"), words.alias("term")).filter(
        "query IS NOT NULL AND term != ''").distinct()


def search(
    index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text",
    queries_at_once: int = QUERIES_AT_ONCE, documents_at_once: int = DOCUMENTS_AT_ONCE,
) -> DataFrame:
    """``(query, rank, doc_id, score)``: the ``k`` best documents of each query with a score above 0.

    Ties go to the smallest id.  Queries without an id or without a term have no result.  Queries are taken in
    blocks of about ``queries_at_once``, so that the terms that travel to every shard stay few, and the
    documents of a shard ``documents_at_once``, after which the bar to reach the best ``k`` rises.
    """
    wanted = query_terms(queries, id_col, text_col)
    corpus = index.filter("term = ''").agg(F.sum("documents"), F.sum("occurrences")).first()
    documents, occurrences = (int(x or 0) for x in corpus)
    blocks = max(1, math.ceil(wanted.select("query").distinct().count() / queries_at_once))
    hits = index.sparkSession.createDataFrame([], HIT_SCHEMA)
    for number in range(blocks if documents else 0):
        part = wanted.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number)
        asked_terms = part.collect()
        # The block's terms are on the driver already, so a broadcast of them is as bounded as the block is.
        terms = sorted({row.term for row in asked_terms})
        listed = F.broadcast(index.sparkSession.createDataFrame([("",), *((t,) for t in terms)], "term string"))
        chosen = index.join(listed, "term", "left_semi")
        spread = chosen.groupBy("term").agg(F.sum("documents").alias("df"))
        weights = {r.term: math.floor(1000 * math.log((2 * documents + 2) / (2 * r.df + 1))) for r in spread.collect()}
        asked = defaultdict(dict)
        for row in asked_terms:
            if row.term in weights:
                asked[row["query"]][row.term] = weights[row.term]
        hits = hits.unionByName(_search_shards(chosen, dict(asked), k, documents_at_once, documents, occurrences))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query", "rank", "doc_id", "score")


def _search_shards(
    blocks: DataFrame, asked: dict, k: int, step: int, documents: int, occurrences: int
) -> DataFrame:
    """The ``k`` best documents of every shard for the queries in ``asked``."""
    def score(table: pa.Table) -> pa.Table:
        shard = _Shard(table, documents, occurrences)
        found = {query: shard.best(weights, k, step) for query, weights in asked.items()}
        queries = np.repeat(list(found), [len(ids) for ids, _ in found.values()]) if found else []
        return pa.table({
            "query": pa.array(queries, pa.int64()),
            "doc_id": pa.array(np.concatenate([ids for ids, _ in found.values()] or [[]]), pa.int64()),
            "score": pa.array(np.concatenate([scores for _, scores in found.values()] or [[]]), pa.int64()),
        })

    return blocks.groupBy("shard").applyInArrow(score, HIT_SCHEMA)


def benchmark_neighbours(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents most like each benchmark item in their words, to see where its passages may come from."""
    index = write_index(read_table(spark, tables_dir, "documents"), output_dir(spark, "lexical-index"))
    found = search(index, read_table(spark, tables_dir, "benchmark"), k)
    return found.select(F.col("query").alias("item_id"), "rank", "doc_id", "score")
