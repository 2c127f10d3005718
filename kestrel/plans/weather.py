"""Jobs over daily weather observations: loader, conversions, per-station extremes, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import weather as ops
from kestrel.session import output_dir
from kestrel.sources import loaders
from kestrel.sources.sinks import mark_complete, write_text_lines
from kestrel.sources.tables import read_table


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station_id, element, value double)`` straight from the raw table, value kept null."""
    raw = read_table(spark, tables_dir, "station_readings")
    return raw.select("station_id", "element", raw["value"].cast("double").alias("value"))


def load_station_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write station, element and raw value of every reading with a value; readings without
    one go to the quarantine.  One pass, into a new run folder.  Returns the clean rows."""
    path = output_dir(spark, "load_station_readings", out_dir)
    tagged = loaders.check_readings(read_table(spark, tables_dir, "station_readings"))
    loaders.write_checked(tagged, loaders.READING_COLUMNS, path)
    mark_complete(spark, path)
    return loaders.read_valid(spark, path, loaders.READING_COLUMNS)


LOAD_STATION_READINGS_SQL = """
SELECT station_id, element, CAST(value AS DOUBLE) AS value FROM station_readings WHERE value IS NOT NULL
"""

_F = "CAST(value AS DOUBLE) * CAST(0.1 AS DOUBLE) * 9.0 / 5.0 + 32.0"


def station_readings_fahrenheit(spark: SparkSession, tables_dir: str, *, element: str) -> DataFrame:
    """Every reading of ``element`` per station, converted to Fahrenheit."""
    return ops.readings_fahrenheit(readings_table(spark, tables_dir), element)


STATION_READINGS_FAHRENHEIT_SQL = (
    f"SELECT station_id, {_F} AS temp_f FROM station_readings WHERE element = '{{element}}' AND value IS NOT NULL"
)


def min_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.min_temperature(readings_table(spark, tables_dir))


def max_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.max_temperature(readings_table(spark, tables_dir))


def _extreme_sql(pick: str, element: str) -> str:
    return (
        f"SELECT station_id, {pick}({_F}) AS temp_f FROM station_readings "
        f"WHERE element = '{element}' AND value IS NOT NULL GROUP BY station_id ORDER BY station_id"
    )


MIN_TEMPERATURE_SQL = _extreme_sql("min", "TMIN")
MAX_TEMPERATURE_SQL = _extreme_sql("max", "TMAX")


def max_precipitation_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.max_precipitation(readings_table(spark, tables_dir))


MAX_PRECIPITATION_SQL = f"""
SELECT station_id, max(CAST(value AS DOUBLE)) AS max_value, max({_F}) AS max_converted
FROM station_readings WHERE element = 'PRCP' AND value IS NOT NULL GROUP BY station_id ORDER BY station_id
"""


def temperature_report_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the minimum-temperature report as text lines in station order; returns the
    lines."""
    path = output_dir(spark, "temperature_report_lines", out_dir)
    lines = ops.temperature_report_lines(ops.min_temperature(readings_table(spark, tables_dir)))
    write_text_lines(lines.select("line", "station_id"), path, sort_by=["station_id"])
    mark_complete(spark, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


TEMPERATURE_REPORT_LINES_SQL = f"""
SELECT station_id || ' minimum temperature: ' || printf('%.2f', min({_F})) || ' F' AS line
FROM station_readings WHERE element = 'TMIN' AND value IS NOT NULL GROUP BY station_id
"""


def monthly_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much warmer or colder each month was at each station than that calendar month usually is."""
    return ops.monthly_anomalies(read_table(spark, tables_dir, "station_readings"))


MONTHLY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH v AS (
  SELECT DISTINCT station_id, element, obs_date, value FROM station_readings
  WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL AND coalesce(q_flag, '') = ''
),
d AS (SELECT station_id, element, obs_date, avg(value) AS value FROM v GROUP BY ALL),
t AS (
  SELECT station_id, element, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         count(*) AS n_days, avg(value) AS value FROM d GROUP BY ALL
),
m AS (SELECT * EXCLUDE (value), {_F} AS mean_f FROM t)
SELECT *, avg(mean_f) OVER (PARTITION BY station_id, element, month) AS normal_f,
       mean_f - avg(mean_f) OVER (PARTITION BY station_id, element, month) AS anomaly_f FROM m
"""


def suspect_readings(
    spark: SparkSession, tables_dir: str, factor: float = 8, min_off: float = 100, out_dir: str | None = None
) -> DataFrame:
    """Write temperature readings far from what is usual to ``suspect``, and all other rows of the table, unchanged,
    to ``cleaned``, in a new run folder.  Returns the suspect readings."""
    path = output_dir(spark, "suspect_readings", out_dir)
    readings = read_table(spark, tables_dir, "station_readings")
    ops.suspect_readings(readings, factor, min_off).write.parquet(f"{path}/suspect")
    suspect = spark.read.parquet(f"{path}/suspect")
    readings.join(suspect, ["station_id", "obs_date", "element", "value"], "left_anti").select(readings.columns).write.parquet(
        f"{path}/cleaned")
    mark_complete(spark, path)
    return suspect


SUSPECT_READINGS_SQL = """
WITH r AS (
  SELECT station_id, obs_date, element, value, bool_or(coalesce(q_flag, '') <> '') AS flagged FROM station_readings
  WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL GROUP BY ALL
),
u AS (SELECT *, median(value) OVER (PARTITION BY station_id, element, month(obs_date)) AS usual FROM r),
s AS (SELECT *, median(abs(value - usual)) OVER (PARTITION BY station_id, element, month(obs_date)) AS spread FROM u)
SELECT station_id, obs_date, element, value, usual, spread, flagged FROM s
WHERE abs(value - usual) > {factor} * spread AND abs(value - usual) > {min_off}
"""
