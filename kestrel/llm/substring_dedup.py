"""Removal of passages that occur more than once in a corpus, by rolling hashes of word windows.

Documents are dealt into chunks.  Every chunk hashes all of its windows (Rabin-Karp), and sends
each distinct hash once to the task that counts that range of hash values; the answer is one bit
per hash saying whether it occurs elsewhere.  A passage that a third of all documents share
therefore costs one hash per chunk and window, and windows never carry document ids or text.
Windows are matched by 64-bit hash: among 10^9 windows the odds of any false match are about 3 %.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.tables import read_table

WINDOW_WORDS = 35
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK_WORDS = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _blocks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Words of each text, in blocks of documents with about a million words."""
    block, size = [], 0
    for text in texts:
        words = (text or b"").split()
        block.append(words)
        size += len(words)
        if size >= _BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _window_hashes(block: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start position (over the block's words laid end to end) and rolling hash of every window."""
    lengths = np.array([len(words) for words in block], np.int64)
    n = int(lengths.sum())
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for words in block for w in words), np.uint64, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(_INVERSE, n), out=sums[1:])
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = np.flatnonzero(np.arange(n) + window <= ends)
    return starts, (sums[starts + window] - sums[starts]) * _powers(_BASE, n)[starts]


def _edges(ranges: int) -> np.ndarray:
    """Lower bounds of the equal ranges that hash values are counted in."""
    return np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)


def _repeated_words(words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``words`` positions lie in one of the windows at ``starts``: merged intervals."""
    depth = np.zeros(words + 1, np.int64)
    depth[starts] += 1
    np.subtract.at(depth, starts + window, 1)
    return np.cumsum(depth[:-1]) > 0


def _cut(text: bytes, words: list[bytes], removed: np.ndarray, single_space: bool) -> bytes:
    if single_space:
        return b" ".join(w for w, gone in zip(words, removed) if not gone)
    pieces, last = [], 0
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], removed.view(np.int8), [0]))))
    for first, after in zip(edges[::2], edges[1::2]):
        pieces.append(text[last:spans[first][0]])
        last = spans[after][0] if after < len(spans) else len(text)
    return b"".join([*pieces, text[last:]])


def remove_repeated_passages(
    docs: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS, single_space: bool = False,
    chunks: int | None = None,
) -> DataFrame:
    """``docs`` without the words of any ``window``-word passage that occurs more than once.

    A word goes if some window over it has the same word sequence as a window that starts
    anywhere else, in the same document or another; the first occurrence goes too.  Windows are
    judged on the input.  Words are separated by ASCII white space.  The spacing of kept words
    stays, or becomes one space each with ``single_space``.

    All columns are kept and ``n_words`` (before removal) and ``n_removed`` are added, replacing
    columns of those names.  A null text has no words and stays null (empty with
    ``single_space``).  ``chunks`` is the number of document groups and of hash ranges; by default
    it follows the row count so that neither a chunk nor a range outgrows a task.
    """
    docs = docs.drop("n_words", "n_removed")
    if chunks is None:
        rows = docs.count()
        chunks = max(1, math.isqrt(rows), rows // 20_000)
    key = F.pmod(F.xxhash64(*[c for c, kind in docs.dtypes if kind in ("bigint", "int", "string")]), F.lit(chunks))
    dealt = docs.withColumn("_chunk", key)

    def send(table: pa.Table) -> pa.Table:
        texts = table[text_col].cast(pa.binary()).to_pylist()
        found = [_window_hashes(block, window)[1] for block in _blocks(texts)]
        hashes = np.unique(np.concatenate(found))
        bounds = np.append(np.searchsorted(hashes, _edges(chunks)), len(hashes))
        full = np.flatnonzero(np.diff(bounds))
        return pa.table({
            "range": pa.array(full, pa.int64()),
            "_chunk": pa.array(np.full(len(full), table["_chunk"][0].as_py()), pa.int64()),
            "hashes": pa.array([hashes[bounds[i]:bounds[i + 1]].tobytes() for i in full], pa.binary()),
        })

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        same = np.diff(hashes[order]) == 0
        repeated = np.empty(len(hashes), bool)
        repeated[order] = np.append(same, False) | np.insert(same, 0, False)
        ends = np.cumsum([len(x) for x in parts])
        bits = [np.packbits(x).tobytes() for x in np.split(repeated, ends[:-1])]
        return pa.table({"_chunk": table["_chunk"], "range": table["range"], "repeated": pa.array(bits, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = table[text_col].cast(pa.binary()).to_pylist()
        blocks = list(_blocks(texts))
        found = [_window_hashes(block, window) for block in blocks]
        hashes, where, times = np.unique(
            np.concatenate([h for _, h in found] or [np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)
        sizes = np.diff(np.append(np.searchsorted(hashes, _edges(chunks)), len(hashes)))
        elsewhere = [np.empty(0, np.uint8)] + [
            np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[i])
            for i, bits in sorted(zip(answers["range"].to_pylist(), answers["repeated"].to_pylist()))
        ]
        repeated = ((times > 1) | np.concatenate(elsewhere).astype(bool))[where]
        kept, n_words, n_removed, seen, row = [], [], [], 0, 0
        for block, (starts, _) in zip(blocks, found):
            total = sum(map(len, block))
            gone = _repeated_words(total, starts[repeated[seen:seen + len(starts)]], window)
            seen += len(starts)
            first = 0
            for words in block:
                removed = gone[first:first + len(words)]
                first += len(words)
                n = int(removed.sum())
                text = texts[row]
                kept.append(_cut(text or b"", words, removed, single_space) if n or single_space else text)
                n_words.append(len(words))
                n_removed.append(n)
                row += 1
        out = table.drop_columns(["_chunk"])
        at = out.column_names.index(text_col)
        out = out.set_column(at, text_col, pa.array(kept, pa.binary()).cast(table[text_col].type))
        return out.append_column("n_words", pa.array(n_words, pa.int64())).append_column(
            "n_removed", pa.array(n_removed, pa.int64()))

    sent = dealt.groupBy("_chunk").applyInArrow(send, "range long, _chunk long, hashes binary")
    answers = sent.groupBy("range").applyInArrow(count, "_chunk long, range long, repeated binary")
    schema = StructType(docs.schema.fields + [StructField(c, LongType()) for c in ("n_words", "n_removed")])
    return dealt.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(cut, schema)


def document_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(docs, single_space=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
