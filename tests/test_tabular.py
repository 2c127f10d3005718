import decimal

from kestrel.operators import people, spending, weather


def _people(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, age int, num_friends int")


def test_average_friends_truncates(spark):
    rows = people.avg_friends_by_age(_people(spark, [(1, "A", 30, 1), (2, "B", 30, 2), (3, "C", None, 9)])).collect()
    assert [tuple(r) for r in rows] == [(30, 1)]


def test_age_bounds(spark):
    df = _people(spark, [(i, "P", age, 0) for i, age in enumerate([12, 13, 19, 20, 21, None])])
    assert sorted(r.age for r in people.people_younger_than(df).collect()) == [12, 13, 19, 20]
    assert sorted(r.age for r in people.people_in_age_range(df).collect()) == [13, 19]
    assert [r.age_later for r in people.people_aged_by(df).orderBy("id").collect()] == [22, 23, 29, 30, 31, None]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "station_id string, element string, value double")


def test_temperature_extremes_and_report(spark):
    df = _readings(spark, [("S1", "TMIN", -150.0), ("S1", "TMIN", -100.0), ("S1", "TMAX", -200.0),
                           ("S1", "tmin", -999.0), ("S1", "TMIN ", -999.0)])
    assert [tuple(r) for r in weather.min_temperature(df).collect()] == [("S1", 5.0)]
    assert [tuple(r) for r in weather.max_temperature(df).collect()] == [("S1", -4.0)]
    lines = [r.line for r in weather.temperature_report_lines(weather.min_temperature(df)).collect()]
    assert lines == ["S1 minimum temperature: 5.00 F"]


def test_precipitation_keeps_the_printed_figure(spark):
    rows = weather.max_precipitation(_readings(spark, [("S1", "PRCP", 0.0), ("S1", "PRCP", 100.0)])).collect()
    assert [tuple(r) for r in rows] == [("S1", 100.0, 50.0)]


def test_totals_are_exact_to_the_cent(spark):
    df = spark.createDataFrame(
        [(1, decimal.Decimal("0.10")), (1, decimal.Decimal("0.20")), (2, None), (3, decimal.Decimal("-5.00"))],
        "customer_id long, amount decimal(12,2)")
    assert dict(spending.customer_totals(df).collect()) == {1: decimal.Decimal("0.30"), 2: None, 3: decimal.Decimal("-5.00")}
    ranked = [tuple(r) for r in spending.customer_totals_sorted(df).orderBy("position").collect()]
    assert ranked == [(1, 3, decimal.Decimal("-5.00")), (2, 1, decimal.Decimal("0.30")), (3, 2, None)]
