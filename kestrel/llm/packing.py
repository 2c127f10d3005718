"""Token ids packed into fixed-length training sequences by best-fit decreasing.

Each task packs the documents of its partition, a few million tokens at a time, so no shuffle is
needed and memory stays bounded.  Within such a block the longest pieces go first, each into the
sequence that it fills best; a segment tree over free lengths finds that sequence.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from kestrel.llm.tables import read_table
from kestrel.session import output_dir

SEQUENCE_LENGTH = 2048
BLOCK_TOKENS = 1 << 22
SEQUENCES_PER_BATCH = 128
_PACKED = ("n_tokens int, token_ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, parts array<int>")


class FreeLengths:
    """Open sequences by their free length, with a search for the tightest that still fits."""

    def __init__(self, longest: int):
        self.leaves = 1 << longest.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(longest + 1)]

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, free: int, sequence: int) -> None:
        self.sequences[free].append(sequence)
        self._add(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return ``(free, sequence)`` with the smallest free length of at least ``needed``."""
        node = needed + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return free, self.sequences[free].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by sequence; no sequence exceeds ``capacity``."""
    open_sequences, packed = FreeLengths(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, sequence = open_sequences.take(lengths[i]) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(i)
        open_sequences.put(free - lengths[i], sequence)
    return packed


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def packed_batches(pieces: list[tuple[int | None, int, np.ndarray]], length: int, end: int) -> Iterator[pa.RecordBatch]:
    """The sequences of a block of ``(document, part, ids)``, a few at a time: a whole block of rows takes many times
    the memory of its ids, in Python and again in Spark."""
    packed = best_fit_decreasing([len(ids) for _, _, ids in pieces], length)
    for at in range(0, len(packed), SEQUENCES_PER_BATCH):
        rows = []
        for members in packed[at:at + SEQUENCES_PER_BATCH]:
            chosen = [pieces[i] for i in members]
            lengths = np.array([len(ids) for _, _, ids in chosen])
            ends = np.cumsum(lengths)
            matrix_row = np.full(length, end, "<u4")
            matrix_row[:ends[-1]] = np.concatenate([ids for _, _, ids in chosen])
            positions = np.arange(length, dtype="<u4")
            positions -= np.repeat(np.append(ends - lengths, ends[-1]), np.append(lengths, length - ends[-1])).astype("<u4")
            rows.append({
                "n_tokens": int(ends[-1]), "token_ids": matrix_row.tobytes(), "positions": positions.tobytes(),
                "segment_ends": ends.tolist(), "doc_ids": [d for d, _, _ in chosen], "parts": [p for _, p, _ in chosen],
            })
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("n_tokens", pa.int32()), ("token_ids", pa.binary()), ("positions", pa.binary()),
            ("segment_ends", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("parts", pa.list_(pa.int32()))]))


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_LENGTH,
    rank_path: str | None = None,
) -> DataFrame:
    """Training sequences of at most ``length`` tokens, one row each.

    Every document is its token ids and an end token (the first id after the vocabulary); a null
    or empty text is the end token alone.  Longer documents are cut into parts of ``length``
    tokens, and no token is lost.  ``token_ids`` is a row of the id matrix (little-endian unsigned
    32-bit integers, padded with end tokens to ``length``) and ``positions`` counts from zero again at
    each segment.  ``segment_ends`` has the cumulative segment lengths; ``doc_ids`` and ``parts`` say
    which part of which document a segment is.
    """
    ranks = read_ranks(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        end, pieces, held = encoding.n_vocab, [], 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], "<u4")
                pieces += [(doc_id, part, ids[at:at + length]) for part, at in enumerate(range(0, len(ids), length))]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from packed_batches(pieces, length, end)
                    pieces, held = [], 0
        if pieces:
            yield from packed_batches(pieces, length, end)

    return docs.select(id_col, text_col).mapInArrow(run, _PACKED)


def write_packed(docs: DataFrame, path: str, **options) -> None:
    """Write the rows of :func:`pack_documents`, which takes the ``options``, to the new folder ``path`` as Parquet."""
    pack_documents(docs, **options).write.parquet(path)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed training sequences, read from where they were written."""
    folder = output_dir(spark, "packed-documents")
    write_packed(read_table(spark, tables_dir, "documents"), folder)
    return spark.read.parquet(folder)
