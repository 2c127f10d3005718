"""Unit conversions used by the weather reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_celsius_to_fahrenheit(value: Column) -> Column:
    """``value * 0.1 * 9 / 5 + 32`` in double precision, evaluated left to right.

    The cast comes first so that Spark does not switch to decimal arithmetic for the
    ``0.1`` literal.
    """
    return value.cast("double") * F.lit(0.1).cast("double") * 9.0 / 5.0 + 32.0
