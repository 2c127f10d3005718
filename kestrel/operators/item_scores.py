"""Item scores freed from each user's habit of rating high or low.

A rating is taken as ``mean + habit of the user + effect of the item``.  Each habit and each effect is
the average of what the other two leave unexplained, over its own rows and ``reg`` rows of zero, so
thin evidence counts for less.  These equations have one solution.

Without the habits they are a symmetric positive definite system in the item effects, which conjugate
gradients solve in a few steps.  A step multiplies the table of (user, item) counts with a value per
item, then with a value per user.  The counts are laid out once for either direction, so a
step moves only the values.  The busiest users and items are spread by salt: one with a third of all ratings fills no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.hubs import every_salt, salt_count, salt_of
from kestrel.session import shared_dir

DEFAULT_SALTS = 8


def _laid_out(cells: DataFrame, key: str, other: str, salts: Column) -> DataFrame:
    partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = cells.select(key, other, "m", salt_of(other, salts))
    return salted.repartition(partitions, key, "salt").persist()


def _times(cells: DataFrame, key: str, other: str, values: DataFrame, salts: Column) -> DataFrame:
    """``(other, total)``: the sum of ``m * value`` over the cells of each ``other``; ``values`` is ``(key, value)``."""
    moved = values.select(key, "value", every_salt(salts))
    return cells.join(moved, [key, "salt"]).groupBy(other).agg(F.sum(F.col("m") * F.col("value")).alias("total"))


def item_scores(ratings: DataFrame, reg: float = 10.0, tolerance: float = 5e-4, salts: int = DEFAULT_SALTS) -> DataFrame:
    """``(item_id, n, mean, score)`` for every item of ``ratings(user_id, item_id, rating)``, repeated rows counting.

    No eigenvalue of the system is below ``reg``, so no effect is further from the solution than the length of
    the residual divided by ``reg``.  The search stops once that is within the share ``tolerance`` of every score.
    """
    if reg <= 0:
        raise ValueError("reg must be above 0")
    shared_dir(ratings.sparkSession)
    cells = ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("m"), F.sum("rating").alias("s")).checkpoint()
    n, total = cells.agg(F.sum("m"), F.sum("s")).first()
    mu = total / n if n else 0.0
    user_salts, item_salts = salt_count(cells, "user_id", salts), salt_count(cells, "item_id", salts)
    by_user, by_item = _laid_out(cells, "user_id", "item_id", user_salts), _laid_out(cells, "item_id", "user_id", item_salts)
    try:
        excess = (F.sum("s") - mu * F.sum("m"))
        users = cells.groupBy("user_id").agg((F.sum("m") + reg).alias("weight"), excess.alias("excess")).checkpoint()
        explained = _times(by_user, "user_id", "item_id", users.select("user_id", (F.col("excess") / F.col("weight")).alias("value")), user_salts)
        state = cells.groupBy("item_id").agg(F.sum("m").alias("n"), F.sum("s").alias("s"), excess.alias("excess")).join(explained, "item_id").select(
            "item_id", "n", "s", (F.col("n") + reg).alias("d"), F.lit(0.0).alias("c"), (F.col("excess") - F.col("total")).alias("r"),
        ).withColumn("p", F.col("r") / F.col("d")).checkpoint()
        while True:
            residual, lowest = state.agg(F.sqrt(F.sum(F.col("r") * F.col("r"))), F.min(F.abs(F.col("c") + mu))).first()
            error = (residual or 0.0) / reg
            # Rounding leaves a residual of about 1e-16 of the ratings' sum; a score of nearly 0 asks for no less.
            if error <= tolerance * max((lowest or 0.0) - error, 0.0) or error * reg <= 1e-13 * abs(total or 0.0):
                return state.select("item_id", "n", (F.col("s") / F.col("n")).alias("mean"), (F.col("c") + mu).alias("score"))
            habits = _times(by_item, "item_id", "user_id", state.select("item_id", F.col("p").alias("value")), item_salts)
            habits = habits.join(users, "user_id").select("user_id", (F.col("total") / F.col("weight")).alias("value"))
            step = state.join(_times(by_user, "user_id", "item_id", habits, user_salts), "item_id").withColumn(
                "q", F.col("d") * F.col("p") - F.col("total")).drop("total").checkpoint()
            rz, pq, rq, qq = step.agg(*[F.sum(F.expr(x)) for x in ("r * r / d", "p * q", "r * q / d", "q * q / d")]).first()
            along = rz / pq
            turn = max(rz - 2 * along * rq + along * along * qq, 0.0) / rz
            left = F.col("r") - along * F.col("q")
            state = step.select("item_id", "n", "s", "d", (F.col("c") + along * F.col("p")).alias("c"), left.alias("r"),
                                (left / F.col("d") + turn * F.col("p")).alias("p"))
    finally:
        by_user.unpersist()
        by_item.unpersist()


def fair_item_ranking(ratings: DataFrame, titles: DataFrame, reg: float = 10.0) -> DataFrame:
    """``(item_id, title, n, mean, score)``: :func:`item_scores` with titles, best score first, ties by item id."""
    return item_scores(ratings, reg).join(titles, "item_id", "left").select(
        "item_id", "title", "n", "mean", "score").orderBy(F.desc("score"), "item_id")
