"""Per-station temperature and precipitation summaries over ``(station_id, element, value)``.

Extremes are taken on the raw integer value and converted once per station: the conversion is
monotonic, so ``f(min(v)) == min(f(v))`` bit for bit, and the aggregate stays a cheap partial
``min``/``max`` that a station holding a tenth of all rows cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.units import tenths_celsius_to_fahrenheit

# Text report line: station, the fixed caption, the temperature with two decimals, the unit.
REPORT_FORMAT = "%s minimum temperature: %.2f F"


def _element(readings: DataFrame, element: str) -> DataFrame:
    return readings.filter((F.col("element") == F.lit(element)) & F.col("value").isNotNull())


def readings_fahrenheit(readings: DataFrame, element: str) -> DataFrame:
    """``(station_id, temp_f)`` for every reading of ``element`` (matched exactly)."""
    return _element(readings, element).select(
        "station_id", tenths_celsius_to_fahrenheit(F.col("value")).alias("temp_f")
    )


def _extreme(readings: DataFrame, element: str, pick) -> DataFrame:
    return (
        _element(readings, element)
        .groupBy("station_id")
        .agg(pick("value").alias("_v"))
        .select("station_id", tenths_celsius_to_fahrenheit(F.col("_v")).alias("temp_f"))
        .orderBy("station_id")
    )


def min_temperature(readings: DataFrame, element: str = "TMIN") -> DataFrame:
    """Lowest ``TMIN`` per station in °F, by station."""
    return _extreme(readings, element, F.min)


def max_temperature(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Highest ``TMAX`` per station in °F, by station."""
    return _extreme(readings, element, F.max)


def max_precipitation(readings: DataFrame, element: str = "PRCP") -> DataFrame:
    """``(station_id, max_value, max_converted)``: the raw maximum, and the same maximum
    passed through the temperature formula, the figure existing precipitation reports show."""
    return (
        _element(readings, element)
        .groupBy("station_id")
        .agg(F.max("value").cast("double").alias("max_value"))
        .select("station_id", "max_value",
                tenths_celsius_to_fahrenheit(F.col("max_value")).alias("max_converted"))
        .orderBy("station_id")
    )


def temperature_report_lines(minimums: DataFrame) -> DataFrame:
    """One formatted text line per station of a ``(station_id, temp_f)`` table."""
    return minimums.select(
        F.format_string(REPORT_FORMAT, F.col("station_id"), F.col("temp_f")).alias("line"),
        "station_id",
    )


def monthly_anomalies(readings: DataFrame, elements: tuple[str, ...] = ("TMIN", "TMAX")) -> DataFrame:
    """``(station_id, element, year, month, n_days, mean_f, normal_f, anomaly_f)``: each month's mean temperature
    against what the calendar month usually has at that station.

    ``readings`` has ``station_id, obs_date, element, value, q_flag``; rows without a value or date, or with a
    quality flag, are left out.  A day counts once, with the mean of its different values.  The normal is the mean over all
    years with that calendar month, each year weighing the same, so the anomalies of a calendar month sum to 0.
    """
    sound = readings.filter(
        F.col("element").isin(*elements) & F.col("value").isNotNull() & F.col("obs_date").isNotNull()
        & (F.coalesce("q_flag", F.lit("")) == ""))
    day = ["station_id", "element", "obs_date"]
    daily = sound.select(*day, "value").distinct().groupBy(*day).agg(F.avg("value").alias("value"))
    month = ["station_id", "element", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")]
    monthly = daily.groupBy(*month).agg(
        F.count(F.lit(1)).alias("n_days"), tenths_celsius_to_fahrenheit(F.avg("value")).alias("mean_f"))
    normal = F.avg("mean_f").over(Window.partitionBy("station_id", "element", "month"))
    return monthly.withColumn("normal_f", normal).withColumn("anomaly_f", F.col("mean_f") - F.col("normal_f"))


def suspect_readings(
    readings: DataFrame, factor: float = 8, min_off: float = 100, elements: tuple[str, ...] = ("TMIN", "TMAX")
) -> DataFrame:
    """``(station_id, obs_date, element, value, usual, spread, flagged)``: readings far from their station's season.

    ``usual`` is the median of all different readings of a station, element and calendar month, ``spread`` the median
    distance from it.  A reading is suspect when it is more than ``min_off`` and more than ``factor * spread`` off.
    ``flagged`` tells whether any of its rows has a quality flag.

    Both medians are taken from counts per value, so a station with a large share of all rows is combined before
    the shuffle and its group holds at most one row per value.
    """
    reading, group = ["station_id", "obs_date", "element", "value"], ["station_id", "element", "month"]
    flagged = F.max(F.coalesce("q_flag", F.lit("")) != "").alias("flagged")
    different = (
        readings.filter(F.col("element").isin(*elements) & F.col("value").isNotNull() & F.col("obs_date").isNotNull())
        .groupBy(*reading).agg(flagged).withColumn("month", F.month("obs_date"))
    )
    counts = different.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy(*group).agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("usual"))
    off = F.abs(F.col("value") - F.col("usual"))
    limits = counts.join(usual, group).withColumn("off", off).groupBy(*group, "usual").agg(
        F.percentile("off", F.lit(0.5), F.col("n")).alias("spread"))
    far = different.join(limits, group).filter((off > F.lit(factor) * F.col("spread")) & (off > min_off))
    return far.select(*reading, "usual", "spread", "flagged")
