"""Products that the same customers buy.

Only products with enough customers of their own can be part of a pair, so rarer ones are dropped before
customers' products are paired.  Pairing is quadratic in a customer's products, which a few wholesale customers
would dominate.  The ``min_customers - 1`` widest customers are therefore left out of it: a pair that qualifies has
another customer who puts it on the list, and the widest are then counted from one bit per customer and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_dir

MAX_WIDE_CUSTOMERS = 63  # bits of a long that can be shifted without touching its sign


def bought_together(purchases: DataFrame, min_customers: int = 10) -> DataFrame:
    """``(product_id, other_id, n, confidence, lift)`` for both directions of every pair of products that at
    least ``min_customers`` customers bought.

    ``n`` counts those customers, ``confidence`` is their share of the buyers of ``product_id``, and ``lift`` that
    share over the share of all customers who bought ``other_id``.  Refunds and rows without an amount are no
    purchases; repeated purchases count once.
    """
    if min_customers < 1:
        raise ValueError("min_customers must be 1 or more")
    shared_dir(purchases.sparkSession)
    bought = purchases.filter("amount >= 0").select("customer_id", "product_id").dropna().distinct().checkpoint()
    customers = bought.agg(F.countDistinct("customer_id")).first()[0]
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).filter(F.col("buyers") >= min_customers)
    baskets = bought.join(buyers, "product_id").select("customer_id", "product_id")
    by_width = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products")).orderBy(F.desc("products"), "customer_id")
    wide = [row.customer_id for row in by_width.limit(min(min_customers - 1, MAX_WIDE_CUSTOMERS)).collect()]
    spark = purchases.sparkSession
    bits = F.broadcast(spark.createDataFrame([(c, 1 << i) for i, c in enumerate(wide)], "customer_id long, bit long"))
    by_wide = baskets.join(bits, "customer_id").groupBy("product_id").agg(F.bit_or("bit").alias("wide"))
    products = buyers.join(by_wide, "product_id", "left").fillna(0, ["wide"])

    narrow = baskets.join(bits, "customer_id", "left_anti")
    other = narrow.select("customer_id", F.col("product_id").alias("other_id"))
    pairs = narrow.join(other, "customer_id").filter("product_id < other_id")
    counted = pairs.groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("narrow"))
    others = products.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers"), F.col("wide").alias("other_wide"))
    n = F.col("narrow") + F.bit_count(F.col("wide").bitwiseAND(F.col("other_wide")))
    linked = counted.join(products, "product_id").join(others, "other_id").withColumn("n", n).filter(F.col("n") >= min_customers)
    lift = F.col("n") * F.lit(customers) / (F.col("buyers") * F.col("other_buyers"))
    both = F.array(*[
        F.struct(F.col(one).alias("product_id"), F.col(other).alias("other_id"), (F.col("n") / F.col(size)).alias("confidence"))
        for one, other, size in (("product_id", "other_id", "buyers"), ("other_id", "product_id", "other_buyers"))])
    return linked.select("n", lift.alias("lift"), F.inline(both)).select("product_id", "other_id", "n", "confidence", "lift")
