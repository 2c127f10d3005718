import pytest

from kestrel.operators import regression

POINTS = [(1, -1.0, 1.0), (2, 1.0, -1.0)]


def _points(spark, rows):
    return spark.createDataFrame(rows, "point_id long, label double, feature double")


def test_ridge_gradient_descent_limit(spark):
    weight = regression.ridge_gd_weights(_points(spark, POINTS)).first()["weight"]
    assert abs(weight - (-1 / 1.01)) < 1e-3


def test_ridge_descent_matches_closed_form_limit():
    a, b = 0.986, 0.4
    assert abs(regression.ridge_descent(a, b, iterations=10_000) - b / (a + 0.01)) < 1e-3


def test_elastic_net_closed_form(spark):
    model = regression.fit_elastic_net(_points(spark, POINTS))
    assert model.coefficients[0] == pytest.approx(-0.76 / 1.06, abs=1e-6)
    assert model.intercept == pytest.approx(0.0, abs=1e-9)
