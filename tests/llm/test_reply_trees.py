"""Reply trees against a walk in Python, and the exact round trip of the written text.  All messages are made up."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm.reply_trees import format_conversations, read_learned, read_turns, thread

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TRICKY = ["</turn>\n", "<role>user<turn>", "<\\turn>", "\\<\\\\/turn>", "$1 \\1", "<<turn>turn>", "één\n\n", "", None, "\\", "</turn", ">"]


def read_back(written):
    return written.select("tree_id", "rank", "n_turns", "loss_spans", read_turns(F.col("text")).alias("turns"),
                          read_learned(F.col("text"), F.col("loss_spans")).alias("learned")).collect()


@pytest.mark.parametrize("per_tree", [1, 2, None])
def test_best_branches_and_their_texts(spark, per_tree):
    draw, rows = random.Random(3), []
    for tree in range(12):
        for i in range(draw.randint(1, 40)):
            parent = draw.choice([i - 1, draw.randrange(i)]) if i else draw.choice([None, 999])
            text = "".join(draw.choice(TRICKY) or "" for _ in range(draw.randint(0, 4))) or draw.choice(["", None])
            rows.append((tree, i, parent, draw.choice(["user", "assistant", "<turn>", None]), text, draw.choice([None, 1.0, 2.0, 4.0])))
    messages = spark.createDataFrame(rows + [(None, 1, None, "user", "no tree", 1.0)], SCHEMA).withColumn("rank", F.lit("clash"))
    by_id = {row[:2]: row for row in rows}
    expected = {}
    for tree in range(12):
        branches = []
        for leaf in {i for t, i, *_ in rows if t == tree} - {p for t, _, p, *_ in rows if t == tree}:
            path, at = [], leaf
            while (tree, at) in by_id:
                path.insert(0, by_id[tree, at])
                at = by_id[tree, at][2]
            branches.append((-sum(row[5] or 0 for row in path) / len(path), leaf, path))
        for rank, (_, _, path) in enumerate(sorted(branches)[:per_tree], 1):
            expected[tree, rank] = [(row[3] or "", row[4] or "") for row in path]
    found = {(r.tree_id, r["rank"]): r for r in read_back(format_conversations(messages, per_tree))}
    assert found.keys() == expected.keys()
    for key, turns in expected.items():
        assert [tuple(t) for t in found[key].turns] == turns and found[key].n_turns == len(turns)
        assert found[key].learned == [text for role, text in turns if role == "assistant"]


def test_long_thread_with_odd_rows(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i} " + "x" * (i % 7)) for i in range(700)]
    odd = [(2, 5, "user", "b"), (2, 5, "user", "b"), (2, None, "assistant", None), (2, 1, None, "a"), (None, 1, "user", "gone")]
    turns = spark.createDataFrame(rows + odd, "conv_id long, turn long, role string, text string").repartition(4)
    long, short = sorted(read_back(format_conversations(thread(turns))), key=lambda r: r.tree_id)
    assert [tuple(t) for t in long.turns] == [row[2:] for row in rows]
    assert long.learned == [text for _, _, role, text in rows if role == "assistant"]
    assert [tuple(t) for t in short.turns] == [("", "a"), ("user", "b"), ("user", "b"), ("assistant", "")]


def test_circle_and_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    circle = spark.createDataFrame([(1, 1, 2, "user", "a", 1.0), (1, 2, 1, "user", "b", 1.0), (1, 3, 1, "user", "c", 1.0)], SCHEMA)
    with pytest.raises(ValueError):
        format_conversations(circle)
