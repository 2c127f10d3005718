"""Products bought together, by hand and against SQL that pairs everything."""

import pytest

from kestrel.operators.baskets import bought_together
from kestrel.plans import spending
from sql_check import assert_same, duckdb_over

PURCHASES = "customer_id long, product_id long, amount decimal(12,2)"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("min_customers", [1, 2, 10])
def test_matches_sql(spark, data_dir, scale, min_customers):
    if (scale, min_customers) == ("sf0.01", 1):
        pytest.skip("every pair of the wholesale customer would qualify")
    tables = f"{data_dir}/{scale}"
    found = spending.bought_together(spark, tables, min_customers)
    assert_same(found, duckdb_over(tables), spending.BOUGHT_TOGETHER_SQL.format(min_customers=min_customers))


def test_small_case_and_a_customer_with_very_many_products(spark):
    small = spark.sql("SELECT 1L AS customer_id, explode(array(1L, 2L, 2L)) AS product_id, 1.0BD AS amount UNION ALL SELECT 2L, 1L, 0BD "
                      "UNION ALL SELECT 2L, 2L, -1BD UNION ALL SELECT 3L, 2L, NULL")
    assert {tuple(r) for r in bought_together(small, 1).collect()} == {(1, 2, 1, 0.5, 1.0), (2, 1, 1, 1.0, 1.0)}
    # One customer buys 200,000 products: all of their pairs would be 4 * 10^10 rows.
    many = spark.sql("SELECT 7L AS customer_id, id AS product_id, 1.0BD AS amount FROM range(200000) UNION ALL "
                     "SELECT 10 + id % 2, id, 1.0BD FROM range(200000) WHERE id < 6")
    found = {tuple(r)[:3] for r in bought_together(many, 2).collect()}
    assert found == {(a, b, 2) for a in range(6) for b in range(6) if a != b and a % 2 == b % 2}
    assert bought_together(spark.createDataFrame([], PURCHASES)).collect() == []
