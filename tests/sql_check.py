"""Comparison of Spark results with DuckDB SQL stating the expected result, over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "movie_ratings", "movie_catalog", "friend_profiles", "station_readings", "purchase_records",
    "book_lines", "stop_words", "hero_adjacency", "hero_names", "regression_points", "social_posts",
]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table, named after the table, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm_value(x, digits) for x in v), key=repr))
    return v


def normalise(rows, digits: int = 9) -> Counter:
    """Rows as a multiset of tuples with rounded doubles and naive UTC timestamps."""
    return Counter(tuple(_norm_value(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 9) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the DuckDB result."""
    got, exp = normalise(spark_rows, digits), normalise(duck_rows, digits)
    return list((got - exp).elements()), list((exp - got).elements())


def assert_same(df, con, sql: str, digits: int = 9) -> int:
    """Assert that DataFrame ``df`` holds the rows of ``sql`` as a multiset; return the count."""
    got = [tuple(r) for r in df.collect()]
    exp = con.execute(sql).fetchall()
    only_spark, only_duck = diff(got, exp, digits)
    assert not only_spark and not only_duck, (
        f"{len(got)} vs {len(exp)} rows; only in Spark {only_spark[:5]}; only in DuckDB {only_duck[:5]}"
    )
    return len(got)
