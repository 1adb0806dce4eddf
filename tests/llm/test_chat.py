"""Examples are read back and compared with the conversations. All turns here are made up for the tests."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from mirante.llm.chat import conversation_digests, read_turns, reply_examples
from mirante.sources.tables import read_table

SCHEMA = "conv_id long, turn long, role string, text string"
ODD = [
    (1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "\\h \\\\b ####</turn></turn>"), (1, 2, "user", "bye"),
    (2, 0, "user", None), (3, 0, "assistant", ""), (4, 1, "assistant", "b 😀\n"), (4, 0, "sys\ntem\\l", "a"), (4, 1, "assistant", "b 😀\n"),
    (5, None, None, "no role"), (5, 3, "assistant", "</tu" + "rn>" * 50),
]


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    out = {}
    for conv, said in turns.items():
        said.sort()
        loss = "".join(t for _, r, t in said if r == "assistant")
        lines = "".join(f"{r}\n{t}\n" for _, r, t in said)
        out[conv] = (len(said), hashlib.sha256(lines.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_digests_equal_the_conversations(spark, tables_dir):
    given = [(r.conv_id + 100, r.turn, r.role, r.text) for r in read_table(spark, tables_dir, "conversations").collect()] + ODD
    examples = reply_examples(spark.createDataFrame(given, SCHEMA))
    assert {r[0]: tuple(r[1:5]) for r in conversation_digests(examples).collect()} == expected(given)


def test_each_reply_is_trained_once_with_all_turns_before_it(spark):
    rows = [(1, 0, "user", "q1"), (1, 1, "assistant", "a1"), (1, 2, "user", "q2"), (1, 3, "assistant", "a2"), (1, 4, "user", "q3")]
    found = reply_examples(spark.createDataFrame(rows, SCHEMA)).withColumn("turns", read_turns(F.col("formatted"))).orderBy("n_turns").collect()
    assert [r.formatted[r.loss_start : r.loss_end] for r in found] == ["a1", "a2", ""]
    assert [[t.text for t in r.turns] for r in found] == [["q1", "a1"], ["q1", "a1", "q2", "a2"], ["q1", "a1", "q2", "a2", "q3"]]


def test_empty_table(spark):
    assert conversation_digests(reply_examples(spark.createDataFrame([], SCHEMA + ", turns int"))).count() == 0
