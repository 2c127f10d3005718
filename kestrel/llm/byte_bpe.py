"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

Texts are split by the tokenizer's pattern, and the distinct pieces of a batch are merged by one
recursive query: each round joins token pairs with the merge table and contracts every piece's
leftmost pair of lowest rank, until no pair merges.  Pieces repeat across documents, so a bounded
cache in each Python worker keeps their ids.  A round copies its piece, so a piece of more than
``LONG_PIECE`` bytes, such as a page of letters without a break, is contracted in the same order
with a heap instead, in near-linear time.  Token ids travel as binary columns of little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
LONG_PIECE = 1000
_SLICE_BYTES = 1_000_000
_NO_MERGE = 2**31 - 1

# One row per piece: its tokens and, for every two neighbours, the id they merge into.  Ids are
# ranks: the smallest merged id marks the pair to contract, and only the two pairs beside the
# contracted one have to be looked up again.
MERGE_SQL = f"""
WITH RECURSIVE merged(piece, tokens, pairs) AS (
    SELECT piece, list(token ORDER BY position), (list(coalesce(id, {_NO_MERGE}) ORDER BY position))[:-2]
    FROM start LEFT JOIN merges USING (pair)
    GROUP BY piece
  UNION ALL
    SELECT piece, tokens,
           list_concat(CASE WHEN spot > 1 THEN list_concat(pairs[:spot - 2], [coalesce(l.id, {_NO_MERGE})]) ELSE []::INT[] END,
                       CASE WHEN spot < len(pairs) THEN list_concat([coalesce(r.id, {_NO_MERGE})], pairs[spot + 2:])
                            ELSE []::INT[] END)
    FROM (
        SELECT piece, pairs, spot, list_concat(tokens[:spot - 1], [best], tokens[spot + 2:]) AS tokens,
               (tokens[spot - 1]::BIGINT << 32) | best AS left_pair,
               (best::BIGINT << 32) | tokens[spot + 2] AS right_pair
        FROM (SELECT piece, tokens, pairs, best, list_position(pairs, best)::INT AS spot
              FROM (SELECT piece, tokens, pairs, list_min(pairs) AS best FROM merged)
              WHERE best < {_NO_MERGE})
    ) LEFT JOIN merges l ON l.pair = left_pair LEFT JOIN merges r ON r.pair = right_pair
)
SELECT piece, tokens FROM merged WHERE coalesce(list_min(pairs), {_NO_MERGE}) = {_NO_MERGE}
"""

# Token bytes are joined in the order of the ids; hex digits keep bytes that are no valid text alone.
DECODE_SQL = """
WITH vocabulary AS MATERIALIZED (SELECT list(digits ORDER BY id) AS digits FROM tokens)
SELECT unhex(coalesce(list_aggregate(list_transform(ids, lambda id: digits[id + 1]), 'string_agg', ''), '')) AS bytes
FROM encoded, vocabulary ORDER BY document
"""


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows that hold about ``_SLICE_BYTES`` each, so that few values are Python objects at once."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // _SLICE_BYTES, prepend=0)) + 1
    return (column[a:b] for a, b in pairwise([0, *cuts.tolist(), len(column)]) if a < b)


def merge_long(raw: bytes, ranks: dict[bytes, int]) -> bytes:
    """Ids of one piece: the leftmost pair of lowest rank is contracted until no pair merges."""
    size = len(raw)
    # A token starts at i and ends where the next one starts; contracted starts have no end.
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))

    def rank(i: int) -> int | None:
        return ranks.get(raw[i:end[end[i]]]) if i >= 0 and end[i] and end[i] < size else None

    pairs = [(r, i) for i in range(size) if (r := rank(i)) is not None]
    heapify(pairs)
    while pairs:
        best, i = heappop(pairs)
        if rank(i) != best:
            continue
        gone = end[i]
        end[i], end[gone] = end[gone], 0
        if end[i] < size:
            before[end[i]] = i
        for start in (before[i], i):
            if (r := rank(start)) is not None:
                heappush(pairs, (r, start))
    return np.array([ranks[raw[i:e]] for i, e in enumerate(end) if e], "<u4").tobytes()


class _Codec:
    """Merge table, vocabulary and piece cache of one rank file, for one Python worker."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.pieces: dict[str, bytes] = {}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1})
        pairs = [
            ((self.ranks[token[:i]] << 32) | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        by_rank = sorted((rank, token.hex()) for token, rank in self.ranks.items())
        self._table("merges", pair=pa.array([p for p, _ in pairs], pa.int64()), id=pa.array([i for _, i in pairs], pa.int32()))
        self._table("tokens", id=pa.array([i for i, _ in by_rank], pa.int32()), digits=[t for _, t in by_rank])

    def _table(self, table: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {table} AS SELECT * FROM given")
        self.db.unregister("given")

    def _learn(self, pieces: list[str]) -> None:
        """Put the ids of new pieces into the cache: whole tokens directly, the rest by merging."""
        todo = []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.pieces[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                self.pieces[piece] = merge_long(raw, self.ranks)
            else:
                todo.append((piece, raw))
        if not todo:
            return
        lengths = np.array([len(raw) for _, raw in todo])
        tokens = self.bytes[np.frombuffer(b"".join(raw for _, raw in todo), np.uint8)]
        following = np.append(tokens[1:], 0).astype(np.int64)
        following[np.cumsum(lengths) - 1] = -1
        pair = np.where(following < 0, -1, (tokens.astype(np.int64) << 32) | following)
        self._table("start", piece=np.repeat(np.arange(len(todo)), lengths), position=np.arange(len(tokens)),
                    token=tokens, pair=pair)
        merged = self.db.sql(MERGE_SQL).to_arrow_table()
        ids = merged["tokens"].combine_chunks()
        values, offsets = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy() * 4
        for row, first, after in zip(merged["piece"].to_pylist(), offsets, offsets[1:]):
            self.pieces[todo[row][0]] = values[first:after]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self.pattern.findall(text or "") for text in texts]
        if len(self.pieces) > CACHED_PIECES:
            # Frequent pieces are met early, so the first half is the one worth keeping.
            self.pieces = dict(islice(self.pieces.items(), CACHED_PIECES // 2))
        self._learn([p for p in {p for pieces in split for p in pieces} if p not in self.pieces])
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(b"".join(encoded), "<u4")
        if len(ids) and ids.max() >= len(self.ranks):
            raise ValueError(f"token id {ids.max()} is not in the vocabulary")
        offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in encoded]))).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
        self.db.register("encoded", pa.table({"document": np.arange(len(encoded)), "ids": lists}))
        return self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].to_pylist()


@lru_cache(maxsize=1)
def _codec(rank_file: bytes) -> _Codec:
    return _Codec(rank_file)


def read_ranks(path: str | None = None) -> bytes:
    """Contents of a rank file (``token in base64, rank`` lines), by default the multilingual one
    in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def coded_slices(batches: Iterator[pa.Array], rank_file: bytes) -> Iterator[pa.Array]:
    """Token ids and decoded bytes of all texts in order, handed on slice by slice: a whole batch of
    results would take several times the memory of its texts, here and where Spark receives it."""
    codec = _codec(rank_file)
    for texts in batches:
        for part in _slices(texts):
            ids = codec.encode(part.to_pylist())
            columns = [pa.array(values, pa.binary()) for values in (ids, codec.decode(ids))]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])


def code(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text as binary ``token_ids``, four little-endian bytes each, and the bytes they
    decode to as ``decoded``; special tokens are ordinary text.

    A null or empty text has no ids.
    """

    @F.arrow_udf("token_ids binary, decoded binary")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return coded_slices(batches, rank_file)

    # Spark copies a deterministic function into every expression that uses its result.
    return coded.asNondeterministic()(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """Bytes of the text that token ids stand for; empty for null ids."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in batches:
            for part in _slices(encoded):
                yield pa.array(_codec(rank_file).decode([x or b"" for x in part.to_pylist()]), pa.binary())

    return decoded(ids)


def with_token_ids(docs: DataFrame, text_col: str = "text", rank_path: str | None = None) -> DataFrame:
    """``docs`` plus ``token_ids`` (binary), ``n_tokens`` and ``decoded`` (the bytes the ids stand for).

    Existing columns of those names are replaced.
    """
    coded = docs.drop("token_ids", "n_tokens", "decoded").withColumn("_coded", code(F.col(text_col), read_ranks(rank_path)))
    return coded.select("*", "_coded.*").drop("_coded").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = with_token_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
