"""Jobs over purchase lines: loader and spend per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import baskets
from kestrel.operators import spending as ops
from kestrel.session import output_dir
from kestrel.sources import loaders
from kestrel.sources.sinks import mark_complete
from kestrel.sources.tables import read_table


def purchases_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_records")


def load_purchases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``(customer_id, amount)`` for every line with an amount (refunds and zeros
    included); lines without one go to the quarantine.  Returns the clean rows."""
    path = output_dir(spark, "load_purchases", out_dir)
    loaders.write_checked(loaders.check_purchases(purchases_table(spark, tables_dir)), loaders.PURCHASE_COLUMNS, path)
    mark_complete(spark, path)
    return loaders.read_valid(spark, path, loaders.PURCHASE_COLUMNS)


LOAD_PURCHASES_SQL = "SELECT customer_id, amount FROM purchase_records WHERE amount IS NOT NULL"


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_totals(purchases_table(spark, tables_dir))


CUSTOMER_TOTALS_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total FROM purchase_records GROUP BY customer_id
"""


def customer_totals_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_totals_sorted(purchases_table(spark, tables_dir))


CUSTOMER_TOTALS_SORTED_SQL = """
WITH t AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total FROM purchase_records GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY total ASC NULLS LAST, customer_id) AS position, customer_id, total FROM t
"""


def bought_together(spark: SparkSession, tables_dir: str, min_customers: int = 10) -> DataFrame:
    """Pairs of products that the same customers buy, for cross-selling."""
    return baskets.bought_together(purchases_table(spark, tables_dir), min_customers)


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchase_records WHERE amount >= 0),
p AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
n AS (
  SELECT x.product_id, y.product_id AS other_id, count(*) AS n
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL
)
SELECT n.product_id, n.other_id, n.n, n.n / p.buyers AS confidence,
       (n.n / p.buyers) / (q.buyers / (SELECT count(DISTINCT customer_id) FROM b)) AS lift
FROM n JOIN p USING (product_id) JOIN p q ON q.product_id = n.other_id WHERE n.n >= {min_customers}
"""
