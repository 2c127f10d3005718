import pytest

from kestrel.__main__ import main


def test_lookup_prints_a_titled_report(spark, data_dir, capsys):
    assert main(["similar_items", "--tables", f"{data_dir}/sf0.001", "--set", "item_id=1"]) == 0
    out = capsys.readouterr().out
    assert out.startswith("Top similar items for ")


def test_lookup_without_item_computes_nothing(spark, data_dir, capsys):
    with pytest.raises(SystemExit):
        main(["similar_items", "--tables", f"{data_dir}/sf0.001"])
    assert "nothing was computed" in capsys.readouterr().err


def test_result_written_to_out(spark, data_dir, out_dir):
    target = f"{out_dir}/counts"
    assert main(["connection_counts", "--tables", f"{data_dir}/sf0.001", "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_large_lookup_writes_its_own_output(spark, data_dir, out_dir, capsys):
    arguments = ["similar_items_large", "--tables", f"{data_dir}/sf0.001", "--set", "item_id=1", "--set", "min_strength=5"]
    assert main([*arguments, "--out", f"{out_dir}/similar"]) == 0
    assert capsys.readouterr().out.startswith("Top similar items for ")


def test_results_are_printed_in_full(spark, data_dir, capsys):
    assert main(["people_names", "--tables", f"{data_dir}/sf0.001"]) == 0
    assert len(capsys.readouterr().out.splitlines()) > 50


def test_streams_and_imports(spark, out_dir, capsys):
    # Made-up posts and rating lines.
    posts = spark.sql("SELECT id AS post_id, 1L AS user_id, t AS posted_at, t AS received_at, 'en' AS lang, '#a #b' AS text "
                      "FROM (SELECT id, timestamp_seconds(1772323200 + 1000 * id) AS t FROM range(8))")
    posts.coalesce(1).write.parquet(f"{out_dir}/feed")
    for job in ("rising_hashtags_stream", "trending_hashtags_stream"):
        arguments = [job, "--input", f"{out_dir}/feed", "--set", f"state_dir={out_dir}/state-{job}"]
        with pytest.raises(SystemExit):
            main(arguments)
        assert "--out DIR" in capsys.readouterr().err
        assert main([*arguments, "--out", f"{out_dir}/{job}"]) == 0
        assert "#a" in capsys.readouterr().out
    spark.createDataFrame([("1::2::3::4",), ("bad",)], "line string").write.text(f"{out_dir}/lines")
    assert main(["import_rating_files", "--input", f"{out_dir}/lines", "--set", "sep=::", "--out", f"{out_dir}/ratings"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2
