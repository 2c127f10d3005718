import datetime as dt

T0 = dt.datetime(2020, 1, 1)


def _ratings(spark, users):
    rows = [(u, i, 4.0, T0 + dt.timedelta(seconds=i)) for i, u in enumerate(users, 1)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp")


def test_expand_copies_in_chunks_matches_plain_expansion(spark):
    from kestrel.operators.copies import expand_copies

    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 25), ("d", 3)], "key string, n long")
    for chunk in (1, 4, 100):
        rows = sorted((r.key, r._copy) for r in expand_copies(df, "n", chunk_rows=chunk).collect())
        assert rows == sorted((k, i) for k, n in [("a", 1), ("b", 7), ("c", 25), ("d", 3)] for i in range(1, n + 1))
