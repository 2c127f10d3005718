"""Spending per customer over ``(customer_id, amount)`` with exact decimal money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import global_position


def customer_totals(purchases: DataFrame) -> DataFrame:
    """``(customer_id, total)``: exact decimal sum of non-null amounts, refunds included."""
    return purchases.groupBy("customer_id").agg(F.sum("amount").alias("total"))


def customer_totals_sorted(purchases: DataFrame) -> DataFrame:
    """``(position, customer_id, total)`` ranked by total ascending (nulls last), then id.

    The position is a distributed global numbering, not a single-task window.
    """
    ranked = global_position(
        customer_totals(purchases),
        [F.asc_nulls_last("total"), F.asc("customer_id")],
        name="position",
    )
    return ranked.select("position", "customer_id", "total")
