"""Re-expanding rows that carry a multiplicity.

Several operators collapse identical rows into one row with a count, so that a huge group of
copies costs one row in every shuffle.  When the copies must come back as rows, expanding a
group of a billion copies in the task that holds it would make that task a straggler.
:func:`expand_copies` expands small counts in place and cuts large ones into chunks of at most
``chunk_rows`` copies; only the chunk rows of the large groups (one row per chunk) are
shuffled, to spread the chunks over the cluster before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 20


def expand_copies(
    df: DataFrame, count: str, index: str = "_copy", chunk_rows: int = DEFAULT_CHUNK_ROWS,
    max_count: int | None = None,
) -> DataFrame:
    """One row per copy: ``df`` without ``count`` plus ``index`` running 1..count per row.

    ``max_count``, when known, bounds ``count``: if no count can exceed a chunk the large-group
    branch is left out, so ``df`` is computed once instead of once per branch.
    """
    columns = [c for c in df.columns if c != count]
    small = df.filter(F.col(count) <= chunk_rows).select(
        *columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(count).cast("long"))).alias(index)
    )
    if max_count is not None and max_count <= chunk_rows:
        return small
    chunks = df.filter(F.col(count) > chunk_rows).select(
        *columns, count,
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / F.lit(chunk_rows)).cast("long") - 1))
        .alias("_chunk"),
    )
    first = F.col("_chunk") * F.lit(chunk_rows) + 1
    last = F.least(F.col(count).cast("long"), (F.col("_chunk") + 1) * F.lit(chunk_rows))
    large = chunks.repartition(*[F.col(c) for c in columns], F.col("_chunk")).select(
        *columns, F.explode(F.sequence(first, last)).alias(index)
    )
    return small.unionByName(large)
