"""Connected components of a large graph, computed with joins and map-side aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is the component's smallest node.

    Alternates two contractions until the edge set stops changing: every node's larger
    neighbours are attached to the smallest node it sees, then every node's smaller neighbours
    are.  The rounds needed grow with the logarithm of the component size.  Minima are combined
    before the shuffle and attached by a join, so a hub's neighbours never have to fit one task.
    Self-loops and rows with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    current = (
        edges.filter(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    )
    state = _signature(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        lifted = (
            both.join(nearest, "a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        smallest = lifted.groupBy("a").agg(F.min("b").alias("m"))
        current = (
            lifted.join(smallest, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b")))
            .distinct().checkpoint()
        )
        previous, state = state, _signature(current)
        if state == previous:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    """Edge count and an order-free checksum: equal for equal edge sets."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 32))).first())
