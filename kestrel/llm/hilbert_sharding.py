"""Shards along a Hilbert curve over document metadata.

Sorting by a Hilbert index keeps rows that are close in several columns close together, so the
files of one shard cover a small range of every column at once and Parquet's minimum/maximum
statistics prune reads that filter on any of them.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.operators.ranking import global_position

SHARDS = 8
CELL_BITS = 5
_PREFIX_BYTES = 7


def _as_number(df: DataFrame, column: str) -> Column:
    """An order-preserving number for a column: itself, or a string's first bytes after the
    prefix that all of its values share."""
    if dict(df.dtypes)[column] != "string":
        return F.col(column).cast("double")
    low, high = df.agg(F.min(column), F.max(column)).first()
    low, high = (low or "").encode(), (high or "").encode()
    shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    tail = F.substring(F.col(column).cast("binary"), shared + 1, _PREFIX_BYTES)
    return F.conv(F.rpad(F.hex(tail), 2 * _PREFIX_BYTES, "0"), 16, 10).cast("double")


def quantised(df: DataFrame, columns: list[str], bits: int = CELL_BITS) -> list[Column]:
    """Each column as a cell number below ``2**bits``, with cells that hold about equal shares of the rows.

    Cells are cut at approximate quantiles.  Nulls take cell 0; a value that fills several
    quantiles takes one cell.  A column without any value cannot order rows and is left out.
    """
    numbers = [_as_number(df, c) for c in columns]
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(*[F.percentile_approx(n, shares, 10_000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    return [
        F.coalesce(reduce(add, [(n > F.lit(c)).cast("int") for c in sorted(set(cut))]), F.lit(0))
        for n, cut in zip(numbers, cuts) if cut
    ]


def with_hilbert_index(df: DataFrame, cells: list[Column], bits: int = CELL_BITS, name: str = "hilbert") -> DataFrame:
    """``df`` plus ``name``, the position of the cell coordinates on a Hilbert curve.

    ``cells`` are integers from 0 to ``2**bits - 1``.  From the highest bit down, each axis either
    flips the lower bits of the first axis or swaps them with its own, which turns the curve's
    sub-cubes to fit end to end; a Gray code over the axes then orders them.
    """
    if not cells:
        return df.withColumn(name, F.lit(0).cast("long"))
    axes = [f"_axis{i}" for i in range(len(cells))]
    first = F.col(axes[0])
    df = df.withColumns(dict(zip(axes, cells)))
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:
            own = F.col(axis)
            is_set = F.shiftright(own, level).bitwiseAND(F.lit(1)) == 1
            swap = first.bitwiseXOR(own).bitwiseAND(F.lit(lower))
            changed = {axes[0]: F.when(is_set, first.bitwiseXOR(F.lit(lower))).otherwise(first.bitwiseXOR(swap))}
            if axis != axes[0]:
                changed[axis] = F.when(is_set, own).otherwise(own.bitwiseXOR(swap))
            df = df.withColumns(changed)
    for before, axis in zip(axes, axes[1:]):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    last = F.col(axes[-1])
    turn = reduce(Column.bitwiseXOR, [
        F.when(F.shiftright(last, level).bitwiseAND(F.lit(1)) == 1, F.lit((1 << level) - 1)).otherwise(F.lit(0))
        for level in range(1, bits)
    ], F.lit(0))
    df = df.withColumn("_turn", turn)
    digits = [
        F.shiftleft(F.shiftright(F.col(axis).bitwiseXOR(F.col("_turn")), level).bitwiseAND(F.lit(1)).cast("long"),
                    level * len(axes) + len(axes) - 1 - i)
        for level in range(bits) for i, axis in enumerate(axes)
    ]
    return df.withColumn(name, reduce(add, digits)).drop("_turn", *axes)


def assign_shards(
    df: DataFrame, columns: list[str], tie_break: list[str], shards: int = SHARDS, bits: int = CELL_BITS,
) -> DataFrame:
    """``df`` plus ``hilbert``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2... in its shard).

    Rows are sorted by their Hilbert index over ``columns``, ties by ``tie_break``, and the order
    is cut into runs whose row counts differ by one at most.  The order comes from a distributed
    sort.  An empty table stays empty.  Existing columns of the added names are replaced.
    """
    df = df.drop("hilbert", "shard", "slot")
    placed = with_hilbert_index(df, quantised(df, columns, bits), bits)
    numbered = global_position(placed, ["hilbert", *tie_break], "_position")
    rows = numbered.count()
    shard = F.expr(f"(_position - 1) * {shards} div {max(rows, 1)}")
    start = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("_position") - 1 - start).drop("_position")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write rows with ``shard`` and ``slot`` to ``path``, one folder per shard, files in curve order."""
    block = F.floor(F.col("slot") / rows_per_file)
    (sharded.repartition("shard", block).sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document along a curve over source, language and size."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    placed = assign_shards(sized, ["source", "lang", "size"], ["size", "text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
