"""Document fingerprints from improbable byte windows.

Every window of a text is ranked by how rare its entropy is in the corpus.  Windows that stay the
rarest of their neighbourhood over a stretch of the text become features, so texts that share a
passage share its features wherever it stands.  Features go into a chain of Bloom filters, and two
fingerprints are alike as far as their filters have more bits in common than chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

WINDOW_BYTES = 32
NEIGHBOURS = 32
LEAST_STRETCH = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
LEVELS = 256
LEAST_LEVEL = 64
_SLICE_BYTES = 1 << 20
_WINDOWS_AT_ONCE = 1 << 18
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _levels(data: np.ndarray) -> np.ndarray:
    """Entropy of each window of ``data``, from 0 to ``LEVELS - 1``.

    Moving a window on by a byte changes its entropy by how often the new and the old byte occur
    in it; those counts come from comparing the data with itself at every shift within a window.
    """
    n, w = len(data), WINDOW_BYTES
    if n < w:
        return np.empty(0, np.uint8)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for shift in range(1, w + 1):
        same = data[:-shift] == data[shift:]
        ahead[:-shift] += same
        behind[shift:] += same
    counts = np.arange(w + 2)
    weight = np.round(counts * np.log2(np.maximum(counts, 1)) * 1000).astype(np.int64)
    step = np.diff(weight)
    total = np.empty(n - w + 1, np.int64)
    total[0] = weight[np.bincount(data[:w], minlength=256)].sum()
    total[1:] = total[0] + np.cumsum(step[behind[w:]] - step[ahead[:n - w]])
    return ((weight[w] - total) * (LEVELS - 1) // weight[w]).astype(np.uint8)


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts end to end, their offsets, every window's level, and which windows lie in one text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    levels = _levels(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(levels)]
    return data, offsets, levels, np.arange(len(levels)) + WINDOW_BYTES <= ends


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level, the rarest in the corpus first.

    Windows of very low entropy, such as ruled lines, are alike everywhere and rank last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for texts in _slices([t or b"" for t in batch[0].cast(pa.binary()).to_pylist()]):
                _, _, levels, inside = _windows(texts)
                counts += np.bincount(levels[inside], minlength=LEVELS)
        yield pa.record_batch({"level": pa.array(np.arange(LEVELS)), "n": pa.array(counts)})

    found = docs.select(text_col).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS, np.int64)
    for level, n in found.collect():
        counts[level] = n
    order = np.lexsort((np.arange(LEVELS), counts, np.arange(LEVELS) < LEAST_LEVEL))
    ranks = np.empty(LEVELS, np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def _features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every selected window, in text order."""
    data, offsets, levels, inside = _windows(texts)
    data = np.concatenate((data, np.zeros(WINDOW_BYTES, np.uint8)))
    rarest = np.where(inside, ranks[levels], LEVELS) << 40 | np.arange(len(levels))
    width = 1
    while width < NEIGHBOURS and len(rarest) > width:
        rarest = np.minimum(rarest[:-width], rarest[width:])
        width *= 2
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    last = np.arange(len(rarest)) + width - 1
    whole = inside[last] & (owner[last] == owner[:len(rarest)]) if len(rarest) else np.empty(0, bool)
    winners = (rarest & ((1 << 40) - 1))[whole]
    first = np.flatnonzero(np.diff(winners, prepend=-1))
    places = winners[first][np.diff(first, append=len(winners)) >= LEAST_STRETCH]
    # A text too short or too even to have such a window is represented by all of its windows.
    plain = np.ones(len(texts), bool)
    plain[owner[places]] = False
    every = np.flatnonzero(inside & plain[owner[:len(inside)]])
    places = np.unique(np.concatenate((places, every, offsets[:-1][plain & (np.diff(offsets) > 0)])))
    hashed = np.zeros(len(places), np.uint64)
    for at in range(0, len(places), _WINDOWS_AT_ONCE):
        some = places[at:at + _WINDOWS_AT_ONCE]
        hashed[at:at + _WINDOWS_AT_ONCE] = _hashes(data, some, offsets[owner[some] + 1])
    # An even text repeats few windows many times; one of each will do.
    candidates = np.flatnonzero(plain[owner[places]])
    candidates = candidates[np.lexsort((hashed[candidates], owner[places[candidates]]))]
    repeated = (np.diff(hashed[candidates]) == 0) & (np.diff(owner[places[candidates]]) == 0)
    kept = np.ones(len(places), bool)
    kept[candidates[1:][repeated]] = False
    return owner[places[kept]], hashed[kept]


def _hashes(data: np.ndarray, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the window at each place; what lies behind the end of its text counts as zeros."""
    cut = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)[places].copy()
    cut[np.arange(WINDOW_BYTES) >= (ends - places)[:, None]] = 0
    mixed = ((cut.view("<u8") ^ _ODD[::-1]) * _ODD).T
    hashed = np.zeros(len(places), np.uint64)
    for part in mixed:
        hashed = (hashed ^ part ^ (part >> np.uint64(29))) * _ODD[0]
        hashed ^= hashed >> np.uint64(32)
    return hashed


def _filters(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    owner, hashed = _features(texts, ranks)
    counts = np.bincount(owner, minlength=len(texts))
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    chain = -(-counts // FEATURES_PER_FILTER)
    start = np.cumsum(chain) - chain
    row = start[owner] + number // FEATURES_PER_FILTER
    bits = np.zeros((int(chain.sum()), FILTER_BITS), bool)
    for k in range(BITS_PER_FEATURE):
        bits[row, (hashed >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:a + n].tobytes()).decode() for a, n in zip(start, chain)]


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """Bloom filters of a text's features in base64; empty for a null or empty text.

    Only fingerprints made with the same ``ranks`` compare.
    """

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        values = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array([x for part in _slices(values) for x in _filters(part, ranks)], pa.string())

    return digest(text)


def _likeness(a: str | None, b: str | None) -> float:
    if not a or not b:
        return float((a or "") == (b or ""))
    x, y = (np.frombuffer(base64.b64decode(f), np.uint64).reshape(-1, FILTER_BITS // 64) for f in (a, b))
    x, y = sorted((x, y), key=len)
    ones = np.bitwise_count(y).sum(axis=1, dtype=np.int64)
    best = []
    for one in x:
        own = int(np.bitwise_count(one).sum(dtype=np.int64))
        common = np.bitwise_count(y & one).sum(axis=1, dtype=np.int64)
        chance = own * ones / FILTER_BITS
        best.append(np.max((common - chance) / (np.minimum(own, ones) - chance)))
    return float(np.clip(np.mean(best), 0, 1))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprints from 0 to 1: bits in common beyond chance, of those possible.

    Each filter of the shorter chain counts with its best partner in the longer one.  Two empty
    fingerprints are alike, an empty and another are not.
    """
    return pa.array([_likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
