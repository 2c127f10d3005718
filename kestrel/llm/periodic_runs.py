"""Periodic runs in documents: stretches of words that repeat one cycle again and again.

A run is a stretch of consecutive words with a smallest period ``q`` (words ``q`` apart are equal)
that no neighbouring word extends.  Every run starts at two suffixes ``q`` words apart whose longest
common prefix (LCP) is the run's length less ``q``.  The suffixes of a text are therefore united in
order of falling LCP, as Kruskal's algorithm unites vertices.  Each class keeps its positions in order;
when a union makes two positions neighbours and they lie no further apart than the LCP, a run starts there.

Only positions inside a window of words that occurs twice in the document can take part, so texts
without repetition cost little more than splitting them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MIN_LENGTH = 24
MIN_EXPONENT = 3
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_ARROW_RUN = pa.struct([(name, pa.int64()) for name in RUN.names])
_SLICE_BYTES = 4_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slices(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows that hold about ``_SLICE_BYTES`` of text each; a longer text has its own."""
    sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=0)) + 1
    return (batch.slice(a, b - a) for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]) if a < b)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, end to end, and the position at which each text's words end."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(owner.filter(real).to_numpy(), minlength=len(texts))
    return words.filter(real), np.cumsum(counts)


def _repeated(symbols: np.ndarray, least: int) -> np.ndarray:
    """Positions inside some window that occurs again, for windows of at most ``least`` words."""
    hashes, width = symbols.astype(np.uint64) * _MIX, 1
    hashes ^= hashes >> np.uint64(29)
    while 2 * width <= min(least, len(symbols)):
        hashes = hashes[:-width] * _MIX + (hashes[width:] ^ (hashes[width:] >> np.uint64(31)))
        width *= 2
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    again = order[np.append(same, False) | np.insert(same, 0, False)]
    depth = np.zeros(len(symbols) + 1, np.int64)
    depth[again] += 1
    np.subtract.at(depth, again + width, 1)
    return np.flatnonzero(np.cumsum(depth[:-1]) > 0)


def _suffixes(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the suffixes that start there, and the LCP of each with the next.

    ``places`` are whole stretches of positions; a suffix ends with its stretch.  Ranks of prefixes
    are doubled in length until no two suffixes have the same one.
    """
    n = len(places)
    distinct, rank = np.unique(symbols[places], return_inverse=True)
    ranks, width, own = [rank.astype(np.int32)], 1, n + np.arange(n)

    def following(at: np.ndarray, step: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``step`` positions on are listed, and whether they lie in the same stretch."""
        there = np.minimum(at + step, n - 1)
        return there, places[there] - places[at] == step

    while len(distinct) < n:
        there, inside = following(np.arange(n), width)
        distinct, rank = np.unique(rank * (2 * n + 1) + np.where(inside, rank[there], own), return_inverse=True)
        ranks.append(rank.astype(np.int32))
        width *= 2
    order = np.argsort(rank)
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        (a, a_inside), (b, b_inside) = following(left, common), following(right, common)
        common += (a_inside & b_inside & (ranks[level][a] == ranks[level][b])).astype(np.int64) << level
    return places[order], common


def _seeds(places: list[int], common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(first, second, lcp)`` for positions that become neighbours in a class no further apart than the LCP."""
    parent, members = list(range(len(places))), [[p] for p in places]

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = np.flatnonzero(common >= least)
    for link in links[np.argsort(-common[links], kind="stable")].tolist():
        lcp, into, gone = int(common[link]), find(link), find(link + 1)
        if len(members[into]) < len(members[gone]):
            into, gone = gone, into
        large, small = members[into], members[gone]
        parent[gone], members[gone] = into, []
        spot = 0
        for place, later in zip(small, [*small[1:], None]):
            before = spot
            spot = bisect_left(large, place, before)
            if spot > before and place - large[spot - 1] <= lcp:
                yield large[spot - 1], place, lcp
            if spot < len(large) and (later is None or large[spot] < later) and large[spot] - place <= lcp:
                yield place, large[spot], lcp
            large.insert(spot, place)
            spot += 1


def runs_of(symbols: np.ndarray, ends: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """``(start, length, period)`` of every run, by start, then period.

    ``symbols`` are the words of several texts end to end, with no symbol in two texts; starts count
    from the beginning of ``symbols``.
    """
    none = np.empty((0, 3), np.int64)
    periods = np.arange(1, min_length + 1)
    least = int(np.maximum(min_length - periods, (min_exponent - 1) * periods).min())
    if len(symbols) < min_length:
        return none
    places = _repeated(symbols, least)
    if len(places) < 2:
        return none
    order, common = _suffixes(symbols, places)
    found = np.array(list(_seeds(order.tolist(), common, least)), np.int64).reshape(-1, 3)
    first, second, lcp = found.T
    period = second - first
    opens = (first == 0) | (symbols[first - 1] != symbols[second - 1]) | np.isin(first, ends)
    kept = opens & (period + lcp >= np.maximum(min_length, min_exponent * period))
    runs = np.stack([first, period + lcp, period], axis=1)[kept]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batch: pa.RecordBatch, text_col: str, min_length: int, min_exponent: int) -> pa.RecordBatch:
    words, ends = _words(batch[text_col])
    starts = np.concatenate(([0], ends[:-1]))
    counts = ends - starts
    symbols = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    symbols += np.repeat(np.arange(len(ends)), counts) << 32
    runs = runs_of(symbols, ends, min_length, min_exponent)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    depth = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(depth, runs[:, 0] + runs[:, 1], 1)
    kept = np.cumsum(depth[:-1]) == 0
    offsets = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept))), " ")
    columns = [runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2]]
    spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_ARROW_RUN))
    per_text = pa.array(np.searchsorted(owner, np.arange(len(ends) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(counts, pa.int64()), pa.ListArray.from_arrays(per_text, spans), collapsed],
        [*batch.schema.names, "n_words", "runs", "collapsed"],
    )


def find_runs(
    docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """``docs`` plus ``n_words``, ``runs`` and ``collapsed``, which replace columns of those names.

    ``runs`` lists ``(start, length, period)`` in words from 0, by start, then period: every run of at
    least ``min_length`` words that holds its cycle ``min_exponent`` times or more.  ``collapsed`` is the
    text with one cycle of each run left, its words joined by one space: a word goes if any run holds
    it after that run's first cycle.  Words are separated by ASCII white space.  A null text has no words, no runs
    and an empty ``collapsed``.  Rows are handled one by one: repeated rows and null ids stay as they are.
    """
    if min_length < 2 or min_exponent < 2:
        raise ValueError("min_length and min_exponent must be 2 or more")
    docs = docs.drop("n_words", "runs", "collapsed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, text_col):
                yield _search(part, text_col, min_length, min_exponent)

    added = [StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    return docs.mapInArrow(search, StructType(docs.schema.fields + added))


def strongest_run(runs: str = "runs"):
    """The run of ``runs`` that repeats its cycle most often (length by period, compared exactly); ties go to
    the smallest start, then period; null without runs."""
    def better(best, run):
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUN), better)
