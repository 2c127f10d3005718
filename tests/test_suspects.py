"""Suspect readings and their cleaned table, and the cross-validated regressions."""

import math

import pytest

from kestrel.operators.regression import compare_regressions, fit_elastic_net, ridge_descent
from kestrel.operators.weather import suspect_readings
from kestrel.plans import weather
from kestrel.sources.sinks import latest_output
from kestrel.sources.tables import STATION_SCHEMA, read_table
from sql_check import assert_same, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_suspects_match_sql_and_the_rest_is_kept(spark, data_dir, out_dir, scale):
    tables = f"{data_dir}/{scale}"
    found = weather.suspect_readings(spark, tables, factor=5, min_off=90, out_dir=out_dir)
    sql = weather.SUSPECT_READINGS_SQL.format(factor=5, min_off=90)
    assert assert_same(found, duckdb_over(tables), sql) > 0
    rest = f"SELECT r.* FROM station_readings r ANTI JOIN ({sql}) s USING (station_id, obs_date, element, value)"
    assert_same(spark.read.parquet(latest_output(spark, out_dir) + "/cleaned"), duckdb_over(tables), rest)


def test_spike(spark):
    rows = [f"('A', DATE'20{i:02}-03-05', 'TMIN', {v}, {flag})" for i, (v, flag) in enumerate(
        [(10, "''"), (20, "NULL"), (20, "'X'"), (30, "NULL"), (999, "NULL"), (999, "NULL")])]
    rows.append(rows[4].replace("NULL", "'G'"))
    table = spark.sql(f"SELECT *, CAST(NULL AS STRING) AS m_flag FROM VALUES {', '.join(rows[:5] + rows[6:])} AS t(station_id, obs_date, element, value, q_flag)")
    assert [tuple(r)[3:] for r in suspect_readings(table).collect()] == [(999, 20.0, 10.0, True)]
    assert suspect_readings(spark.createDataFrame([], STATION_SCHEMA)).collect() == []


def test_regressions_without_training_points(spark):
    schema = "point_id long, label double, feature double"
    for rows in ([], [(5, 1.0, 2.0), (10, 2.0, 1.0)], [(1, None, 2.0)]):
        assert {tuple(r)[1:] for r in compare_regressions(spark.createDataFrame(rows, schema)).collect()} == {(0, None)}
    flat = spark.createDataFrame([(i, 3.0, 1.0) for i in range(10)], schema)
    found = {r.model: r.rmse for r in compare_regressions(flat).collect()}
    assert found["mean"] < 1e-6 and found["elastic_net"] < 1e-6
