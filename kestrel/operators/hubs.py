"""Spreading the rows of the busiest keys over several partitions, for joins that repeat on the same key.

A table laid out by ``(key, salt)`` stays where it is while each step joins new values to it.  A value has to
reach every salt of its key, so only keys with very many rows get more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_HUBS = 200


def salt_count(rows: DataFrame, key: str, salts: int, most: int = MOST_HUBS) -> Column:
    """Salts of each ``key``: ``salts`` for the ``most`` keys with the most ``rows``, 1 for all others.

    None of the others has more than one in ``most`` of the rows, so it fills no task by itself.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hubs = [row[0] for row in counts.orderBy(F.desc("n"), key).limit(most).collect()]
    return F.when(F.col(key).isin(hubs), F.lit(salts)).otherwise(F.lit(1))


def salt_of(other: str, count: Column) -> Column:
    """The salt of a row, by its column ``other``."""
    return F.pmod(F.xxhash64(other), count).cast("int").alias("salt")


def every_salt(count: Column) -> Column:
    """One row for each salt of a key."""
    return F.explode(F.sequence(F.lit(0), count - 1)).alias("salt")
