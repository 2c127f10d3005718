"""Readers of the delimited text layouts, over small files written by the tests."""

import datetime as dt
import decimal
import os

from kestrel.sources import text_formats as tf
from kestrel.sources.loaders import consolidate_adjacency


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as handle:
        handle.write(data)
    return path


def test_read_ratings_tab_and_double_colon(spark, out_dir):
    tab = _write(out_dir, "u.data", b"1\t10\t4\t0\n2\t20\t5\t60\n")
    colons = _write(out_dir, "ratings.dat", b"1::10::4::0\n")
    rows = [tuple(r) for r in tf.read_ratings(spark, tab).orderBy("user_id").collect()]
    assert rows == [(1, 10, 4.0, dt.datetime(1970, 1, 1)), (2, 20, 5.0, dt.datetime(1970, 1, 1, 0, 1))]
    assert [tuple(r)[:3] for r in tf.read_ratings(spark, colons, "::").collect()] == [(1, 10, 4.0)]


def test_read_items_skips_short_lines_repairs_bytes_and_keeps_last(spark, out_dir):
    # Made-up listing: a repeated id, a title with a malformed byte, a line without a title.
    path = _write(out_dir, "items.dat", b"1::Old\n1::Caf\xe9\n2\n3::\n")
    got = {r.item_id: r.title for r in tf.read_items(spark, path, "::").collect()}
    assert got == {1: "Caf�"}


def test_read_people_weather_purchases_points(spark, out_dir):
    people = _write(out_dir, "people.csv", b"7,Ana,41,12\n8,Mary-Lou,19,0\n")
    assert [tuple(r) for r in tf.read_people(spark, people).orderBy("id").collect()] == [
        (7, "Ana", 41, 12), (8, "Mary-Lou", 19, 0)]
    weather = _write(out_dir, "weather.csv", b"XXM00000009,20200229,TMAX,-31,,,Z,\n")
    assert [tuple(r) for r in tf.read_weather(spark, weather).collect()] == [("XXM00000009", "TMAX", -31.0)]
    purchases = _write(out_dir, "orders.csv", b"9,71,12.50\n3,70,4.05\n")
    assert sorted(tuple(r) for r in tf.read_purchases(spark, purchases).collect()) == [
        (3, decimal.Decimal("4.05")), (9, decimal.Decimal("12.50"))]
    points = _write(out_dir, "regression.txt", b"-0.25,3.5\n0.5,1 2\n")
    assert [tuple(r) for r in tf.read_points(spark, points).orderBy("label").collect()] == [
        (-0.25, [3.5]), (0.5, [1.0, 2.0])]


def test_read_adjacency_and_vertices(spark, out_dir):
    adjacency = _write(out_dir, "graph.txt", b"1 2 \n1 3\n2 4 4\n6\n")
    merged = {r.hero_id: sorted(r.neighbor_ids)
              for r in consolidate_adjacency(tf.read_adjacency(spark, adjacency)).collect()}
    assert merged == {1: [2, 3], 2: [4, 4], 6: []}
    names = _write(out_dir, "names.txt", b'1 "ONE/1"\n2 "TWO"\n7000 "BIG"\n3\n')
    assert sorted(tuple(r) for r in tf.read_vertices(spark, names, id_below=6487).collect()) == [
        (1, "ONE/1"), (2, "TWO")]
    lines = _write(out_dir, "book.txt", b"a b\n\n")
    assert [r.line for r in tf.read_lines(spark, lines).collect()] == ["a b", ""]


def test_malformed_number_fails_the_load(spark, out_dir):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    # Made-up ratings file with a deliberately malformed rating.
    path = _write(out_dir, "bad.data", b"1\t10\tfour\t0\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        tf.read_ratings(spark, path).collect()


def test_later_listing_file_wins(spark, out_dir):
    folder = os.path.join(out_dir, "listing")
    os.makedirs(folder)
    _write(folder, "part-1.txt", b"1|First|x\n2|Only|x\n")
    _write(folder, "part-2.txt", b"1|Second|x\n")
    got = {r.item_id: r.title for r in tf.read_items(spark, folder).collect()}
    assert got == {1: "Second", 2: "Only"}
