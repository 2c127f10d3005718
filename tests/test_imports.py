"""Import of rating files: made-up good and bad lines with both separators."""

import pathlib
from collections import Counter

import pytest

from kestrel.sources.imports import import_catalog_files, import_rating_files
from kestrel.sources.sinks import latest_output

GOOD = ["1|2|3.0|100", "1|2|3.0|100", "-7|9|4.5|-5", "1|2|5|253402300799", "1|2|1.0E0|0"]
BAD = {
    "": "wrong_number_of_fields", "1|2|3": "wrong_number_of_fields", "1|2|3|4|5": "wrong_number_of_fields",
    "x|2|3|4": "user_id_not_a_number", "1|2.5|3|4": "item_id_not_a_number", "1|2||4": "null_rating",
    "1|2|good|4": "rating_not_a_number", "1|2|NaN|4": "rating_not_a_number", "1|2|3|late": "time_not_a_number",
    "1|2|3| 4": "time_not_a_number", "1|2|6.0|4": "rating_out_of_range", "1|2|0|4": "rating_out_of_range",
    "99999999999999999999|2|3|4": "user_id_not_a_number", "1|2|3|999999999999999": "time_out_of_range",
    "één|2|3|4": "user_id_not_a_number",
}


@pytest.mark.parametrize("sep", ["\t", "::", "|"])
def test_every_line_is_accepted_or_rejected(spark, out_dir, sep):
    lines = [line.replace("|", sep) for line in GOOD * 2 + list(BAD)]
    folder = pathlib.Path(out_dir, "files")
    folder.mkdir()
    for i in range(3):
        (folder / f"{i}.txt").write_text("".join(line + "\n" for line in lines[i::3]), newline="")
    found = import_rating_files(spark, str(folder), out_dir=f"{out_dir}/imported", sep=sep)
    rows = found.selectExpr("user_id", "item_id", "rating", "unix_seconds(rated_at)").collect()
    assert Counter(tuple(r) for r in rows) == Counter(
        {(1, 2, 3.0, 100): 4, (-7, 9, 4.5, -5): 2, (1, 2, 5.0, 253402300799): 2, (1, 2, 1.0, 0): 2})
    rejects = spark.read.parquet(latest_output(spark, f"{out_dir}/imported") + "/rejects").collect()
    assert Counter(tuple(r) for r in rejects) == Counter((line.replace("|", sep), reason) for line, reason in BAD.items())


def test_no_files(spark, out_dir):
    pathlib.Path(out_dir, "files").mkdir()
    assert import_rating_files(spark, f"{out_dir}/files", out_dir=f"{out_dir}/imported").collect() == []


@pytest.mark.parametrize("sep", ["|", "::"])
def test_listings_with_damaged_characters(spark, out_dir, sep):
    first = [b"1|old (1999)|u", b"2|caf\xe9 \xe9\xe8|", b"3", b"4||u", b"", b"x|title|u"]
    second = ["1|n\u00e9w|u|more".encode(), b"5|a:b", b"1"]
    folder = pathlib.Path(out_dir, "files")
    folder.mkdir()
    for name, lines in (("a.txt", first), ("b.txt", second)):
        (folder / name).write_bytes(b"".join(line.replace(b"|", sep.encode()) + b"\n" for line in lines))
    found = import_catalog_files(spark, str(folder), out_dir=f"{out_dir}/imported", sep=sep)
    assert {tuple(r) for r in found.collect()} == {(1, "n\u00e9w"), (2, "caf\ufffd \ufffd\ufffd"), (4, ""), (5, "a:b")}
    rejects = spark.read.parquet(latest_output(spark, f"{out_dir}/imported") + "/rejects").collect()
    assert Counter(r.reason for r in rejects) == {"no_title": 2, "item_id_not_a_number": 2}
