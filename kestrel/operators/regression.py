"""Linear regression of ``label`` on one pre-scaled ``feature``.

* Ridge by full-batch gradient descent, no intercept: the gradient of the mean squared loss
  only needs the moments ``a = E[x²]`` and ``b = E[xy]``, so one distributed aggregate replaces
  a pass over the data per iteration, and the descent itself runs on two numbers.
* Elastic net with intercept and standardisation: ``pyspark.ml.regression.LinearRegression``.
* Cross-validation of both: the sums of each fold give every training set's line and every test set's squared error, so
  one pass over the points serves all models and folds.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def complete_points(points: DataFrame) -> DataFrame:
    """Points with both label and feature present."""
    return points.filter(F.col("label").isNotNull() & F.col("feature").isNotNull())


def ridge_moments(points: DataFrame) -> tuple[float, float, int]:
    """``(E[x²], E[xy], n)`` over complete points, in one aggregate."""
    row = complete_points(points).agg(
        F.avg(F.col("feature") * F.col("feature")).alias("a"),
        F.avg(F.col("feature") * F.col("label")).alias("b"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return (row["a"] or 0.0, row["b"] or 0.0, int(row["n"]))


def ridge_descent(a: float, b: float, iterations: int = 100, step: float = 1.0, reg: float = 0.01) -> float:
    """Gradient descent on ``(a w² - 2 b w) / 2 + reg w² / 2`` from ``w = 0`` with step
    ``step / √t``; stops once the update is below ``0.001 · max(|w|, 1)`` (from the second
    step on) or after ``iterations`` steps."""
    w = 0.0
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        new_w = w * (1.0 - eta * reg) - eta * (a * w - b)
        converged = t >= 2 and abs(new_w - w) < 0.001 * max(abs(new_w), 1.0)
        w = new_w
        if converged:
            break
    return w


def ridge_gd_weights(points: DataFrame, iterations: int = 100, step: float = 1.0, reg: float = 0.01) -> DataFrame:
    """One row ``(weight, n)``."""
    a, b, n = ridge_moments(points)
    weight = ridge_descent(a, b, iterations, step, reg) if n else 0.0
    return points.sparkSession.createDataFrame([(float(weight), n)], "weight double, n bigint")


def ridge_gd_predictions(points: DataFrame, weight: float) -> DataFrame:
    """``(point_id, label, prediction = weight · feature)`` for every complete point."""
    return complete_points(points).select(
        "point_id", "label", (F.lit(weight) * F.col("feature")).alias("prediction")
    )


def fit_elastic_net(
    points: DataFrame, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 100, tol: float = 1e-6
) -> LinearRegressionModel:
    """Elastic-net fit with intercept and standardisation (Spark's defaults)."""
    data = complete_points(points).select(
        "label", array_to_vector(F.array("feature")).alias("features")
    )
    estimator = LinearRegression(
        regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter, tol=tol,
        fitIntercept=True, standardization=True,
    )
    return estimator.fit(data)


def elastic_net_coefficients(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """One row ``(weight, intercept)``."""
    return spark.createDataFrame(
        [(float(model.coefficients[0]), float(model.intercept))], "weight double, intercept double"
    )


def elastic_net_predictions(points: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """``(point_id, label, prediction)`` for complete points, scored by ``model``."""
    weight = float(model.coefficients[0])
    return complete_points(points).select(
        "point_id", "label",
        (F.lit(weight) * F.col("feature") + F.lit(float(model.intercept))).alias("prediction"),
    )


class Sums(NamedTuple):
    """Sums over points ``(x, y)``, enough for the fit and the squared error of a line."""

    n: int = 0
    x: float = 0.0
    y: float = 0.0
    xx: float = 0.0
    xy: float = 0.0
    yy: float = 0.0

    def without(self, other: Sums) -> Sums:
        return Sums(*(a - b for a, b in zip(self, other)))

    def squared_error(self, weight: float, intercept: float) -> float:
        """Sum of ``(y - weight x - intercept)^2``."""
        return (self.yy - 2 * weight * self.xy - 2 * intercept * self.y + weight * weight * self.xx
                + 2 * weight * intercept * self.x + self.n * intercept * intercept)


def elastic_net_line(points: Sums, reg: float = 0.3, l1_ratio: float = 0.8) -> tuple[float, float]:
    """``(weight, intercept)`` that :func:`fit_elastic_net` tends to; a constant feature or label gives weight 0."""
    mean_x, mean_y = points.x / points.n, points.y / points.n
    spread_x, spread_y = (math.sqrt(max(square / points.n - mean * mean, 0)) for square, mean in ((points.xx, mean_x), (points.yy, mean_y)))
    if spread_x < 1e-9 or spread_y < 1e-9:
        return 0.0, mean_y
    slope = (points.xy / points.n - mean_x * mean_y) / spread_x
    kept = math.copysign(max(abs(slope) - reg * l1_ratio, 0), slope)
    weight = kept / (spread_x * (1 + reg * (1 - l1_ratio) / spread_y))
    return weight, mean_y - weight * mean_x


def compare_regressions(points: DataFrame, k: int = 5) -> DataFrame:
    """``(model, n, rmse)`` of 'mean', 'ridge_gd' and 'elastic_net' on points they were not trained on.

    Point ids deal the complete points into ``k`` folds, copies of a point into the same one.  Each fold is predicted
    by models trained on all others; without any it is left out.  Without predictions ``rmse`` is null.
    """
    x, y = F.col("feature"), F.col("label")
    sums = [F.count(F.lit(1)), *(F.sum(e) for e in (x, y, x * x, x * y, y * y))]
    rows = complete_points(points).groupBy(F.pmod("point_id", F.lit(k)).alias("fold")).agg(*sums).collect()
    folds = [Sums(*row[1:]) for row in rows]
    total = Sums(*map(sum, zip(*folds))) if folds else Sums()
    errors, n = {"mean": 0.0, "ridge_gd": 0.0, "elastic_net": 0.0}, 0
    for fold in folds:
        training = total.without(fold)
        if not training.n:
            continue
        n += fold.n
        errors["mean"] += fold.squared_error(0.0, training.y / training.n)
        errors["ridge_gd"] += fold.squared_error(ridge_descent(training.xx / training.n, training.xy / training.n), 0.0)
        errors["elastic_net"] += fold.squared_error(*elastic_net_line(training))
    compared = [(model, n, math.sqrt(max(error, 0) / n) if n else None) for model, error in errors.items()]
    return points.sparkSession.createDataFrame(compared, "model string, n bigint, rmse double")
