"""Global ordering helpers that stay distributed.

A ``row_number()`` over an unpartitioned window runs in one task.  :func:`global_position`
numbers rows 1..n in a total order without that bottleneck:

1. ``orderBy`` range-partitions the rows (Spark samples the full sort key, so a hot leading
   value is split by the later keys) and sorts each partition;
2. ``monotonically_increasing_id`` then encodes (partition index, offset in partition), both in
   sorted order;
3. the result is checkpointed to the shared folder so it is computed once and survives the loss
   of an executor;
4. per-partition row counts – one row per partition, a size bounded by the partition count –
   give each partition's starting offset, broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

_OFFSET_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` plus column ``name`` = 1-based position in ``order`` (ties in any order)."""
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _OFFSET_BITS)
    offset_in_part = F.col("_mid") - F.shiftleft(part, _OFFSET_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    ).fillna(0, subset=["_start"])
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + offset_in_part + 1)
        .drop("_part", "_start", "_mid")
    )


def running_count(df: DataFrame, order: list[Column], flag: Column, name: str) -> DataFrame:
    """``df`` plus column ``name`` = rows up to this one, itself included, where ``flag`` is true.

    ``order`` must tell all rows apart.  Each partition counts its own rows and adds what the ones before hold.
    """
    shared_dir(df.sparkSession)
    flagged = df.withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long"))
    tagged = flagged.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _OFFSET_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = tagged.groupBy("_part").agg(F.sum("_flag").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    so_far = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = tagged.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.sum("_flag").over(so_far))
    return counted.drop("_part", "_start", "_mid", "_flag")


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1 in ``rank_name``.

    ``orderBy().limit(k)`` plans as a distributed take-ordered; only ``k`` rows reach the
    final single-partition numbering.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
