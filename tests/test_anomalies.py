"""Monthly temperature anomalies against SQL, and their law."""

import pytest

from kestrel.plans import weather
from sql_check import assert_same, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_monthly_temperature_anomalies(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    found = weather.monthly_temperature_anomalies(spark, tables)
    assert assert_same(found, duckdb_over(tables), weather.MONTHLY_TEMPERATURE_ANOMALIES_SQL, digits=9)
    sums = found.groupBy("station_id", "element", "month").sum("anomaly_f").collect()
    assert max(abs(row[3]) for row in sums) < 1e-6
