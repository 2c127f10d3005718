"""Written outputs: sorted where the job promises an order, and published as new runs."""

import glob

import pyarrow.parquet as pq

from kestrel.plans import similarity, splits, weather
from kestrel.sources.sinks import latest_output


def _local(path):
    return path.replace("file:", "")


def _keys_in_file_order(folder, columns):
    keys = []
    for f in sorted(glob.glob(f"{folder}/part-*.parquet")):
        table = pq.read_table(f, columns=columns)
        keys += list(zip(*(table.column(c).to_pylist() for c in columns)))
    return keys


def test_split_sets_are_written_sorted(spark, data_dir, out_dir):
    tables = f"{data_dir}/sf0.001"
    splits.holdout_split(spark, tables, out_dir=f"{out_dir}/holdout")
    splits.kfold_split(spark, tables, out_dir=f"{out_dir}/kfold")
    folders = []
    for base in ("holdout", "kfold"):
        run = _local(latest_output(spark, f"{out_dir}/{base}"))
        folders += sorted(glob.glob(f"{run}/*=*"))
    assert len(folders) == 2 + 10
    for folder in folders:
        keys = _keys_in_file_order(folder, ["user_id", "item_id"])
        assert keys and keys == sorted(keys), folder


def test_similarity_matrix_and_report_are_written_in_order(spark, data_dir, out_dir):
    tables = f"{data_dir}/sf0.001"
    similarity.write_item_similarities(spark, tables, out_dir=f"{out_dir}/sims")
    run = _local(latest_output(spark, f"{out_dir}/sims"))
    pairs = _keys_in_file_order(run, ["item_a", "item_b"])
    assert pairs and pairs == sorted(pairs)
    weather.temperature_report_lines(spark, tables, out_dir=f"{out_dir}/report")
    run = _local(latest_output(spark, f"{out_dir}/report"))
    lines = [line for f in sorted(glob.glob(f"{run}/part-*")) for line in open(f, encoding="utf-8").read().splitlines()]
    stations = [line.split(" ", 1)[0] for line in lines]
    assert stations and stations == sorted(stations)
    assert all(line.endswith(" F") and " minimum temperature: " in line for line in lines)
