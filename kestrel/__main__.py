"""Run one kestrel job from the command line.

    python -m kestrel JOB --tables DIR [--out DIR] [--master URL] [--set NAME=VALUE ...]

``--tables`` is the folder holding one ``<table>.parquet`` per raw table.  Jobs that read files of their own, the
imports and the streams, take their folder as ``--input``, which means the same.  Jobs with required
arguments take them as ``--set``: ``--set item_id=1`` for the item lookups, ``--set user_ids=42,7``
for recommendations, ``--set source=1 --set target=14`` for graph searches, ``--set state_dir=DIR`` for streams.  A job
that writes tables writes them under ``--out`` (default: a folder per job under ``spark.checkpoint.dir``);
other results are written to ``--out`` as Parquet when given, or printed in full.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kestrel.plans import graph, hashtags, models, people, ratings, similarity, spending, splits, text, weather
from kestrel.session import build_session
from kestrel.sources import imports
from kestrel.streaming import hashtags as post_stream
from kestrel.streaming import hourly

MODULES = [ratings, similarity, people, weather, spending, text, graph, splits, models, hashtags, imports, post_stream, hourly]
JOB_PARAMETERS = (["spark", "tables_dir"], ["spark", "source_dir"])


def _jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            helper = name.endswith("_table") or name == "item_title"
            if fn.__module__ == module.__name__ and params[:2] in JOB_PARAMETERS and not helper:
                jobs[name] = fn
    return jobs


def _value(text_value: str):
    if text_value in ("true", "false"):
        return text_value == "true"
    for cast in (int, float):
        try:
            return cast(text_value)
        except ValueError:
            pass
    return text_value


def _arguments(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        out[key] = [_value(v) for v in raw.split(",")] if key == "user_ids" else _value(raw)
    return out


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", "--input", required=True)
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    kwargs = _arguments(args.set)
    takes_out = "out_dir" in inspect.signature(fn).parameters
    if takes_out and args.out:
        kwargs["out_dir"] = args.out
    required = [p.name for p in inspect.signature(fn).parameters.values()
                if p.kind is p.KEYWORD_ONLY and p.default is p.empty]
    missing = [name for name in required if name not in kwargs]
    if missing:
        wanted = ["--out DIR" if name == "out_dir" else f"--set {name}=..." for name in missing]
        parser.error(f"{args.job} needs {' '.join(wanted)}; nothing was computed")

    existing = SparkSession.getActiveSession()
    spark = build_session(f"kestrel-{args.job}", args.master)
    if args.job == "als_recommendations":
        history = ratings.user_rating_history
        for user in kwargs["user_ids"]:
            print(f"Ratings of user {user}:")
            for row in history(spark, args.tables, user_id=user).toLocalIterator():
                print(*row, sep="\t")
    result = fn(spark, args.tables, **kwargs)
    if args.job in ("similar_items", "similar_items_large"):
        title = similarity.item_title(spark, args.tables, kwargs["item_id"])
        print("\n".join(similarity.report_lines(result, title, kwargs["item_id"])))
    if args.out and not takes_out:
        result.write.parquet(args.out)
        print(f"wrote {args.out}")
    elif args.job not in ("similar_items", "similar_items_large"):
        print(*result.columns, sep="\t")
        for row in result.toLocalIterator():
            print(*row, sep="\t")
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
