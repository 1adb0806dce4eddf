"""Training examples from conversations, one for each assistant turn.

An example holds a conversation up to one assistant turn, as one text; only
that last reply is trainable. Turns after the last assistant turn, and
conversations without one, give an example without a trainable part, so that
no text is lost.

A turn is written as ``### role``, a line end, the text and ``</turn>``. Inside
texts and roles a backslash becomes ``\\b``, ``###`` becomes ``\\h`` and
``</turn>`` becomes ``\\e``, so texts cannot imitate a turn and read back exactly.

Null texts and roles count as empty. Turns are ordered by number (null first),
then role, then text; repeated rows stay. Rows with a null conversation id form
one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "### "
END = "</turn>"
#: In the order in which they are escaped; reading back goes the other way.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), (END, "\\e"))
LINE_END = ("\n", "\\l")


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), *map(F.lit, LINE_END)), F.lit("\n"))


def reply_examples(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trainable: str = "assistant"
) -> DataFrame:
    """One row per example: ``conv_id``, ``n_turns``, ``formatted``, and the trainable part's ``loss_start`` and ``loss_end``.

    Positions are code points from 0, the end exclusive; both are equal if nothing is trainable.
    """
    said = conversations.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("t"),
    )
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    replies = F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == trainable, i + 1)), F.isnotnull)
    ends = F.array_union(replies, F.array(F.size("turns")))
    cut = whole.select("conv_id", "turns", F.explode(ends).alias("n_turns")).select("conv_id", F.slice("turns", 1, F.col("n_turns")).alias("turns"), "n_turns")
    last = F.element_at("turns", -1)
    reply = F.when(last["role"] == trainable, escape(last["text"])).otherwise("")
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(_header(t["role"]), escape(t["text"]), F.lit(END))), "")
    written = cut.select("conv_id", "n_turns", formatted.alias("formatted"), F.length(reply).alias("size"))
    end = F.length("formatted") - len(END)
    return written.select("conv_id", "n_turns", "formatted", (end - F.col("size")).alias("loss_start"), end.alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of structs of role and text."""
    def turn(part: Column) -> Column:
        line = F.instr(part, F.lit("\n"))
        name = F.substring(part, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(
            unescape(F.replace(name, F.lit(LINE_END[1]), F.lit(LINE_END[0]))).alias("role"), unescape(F.substring(part, line + 1, F.length(part))).alias("text")
        )

    parts = F.split(formatted, END, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their formatted texts.

    One row per conversation: its turns (from the longest example) and all trainable text, as counts and digests.
    """
    loss = unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select("conv_id", "n_turns", "formatted", loss.alias("loss"))
    whole = read.groupBy("conv_id").agg(
        read_turns(F.max_by("formatted", "n_turns")).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n_turns", "loss"))), lambda e: e["loss"]), "").alias("loss"),
        F.sum(F.length("formatted")).cast("bigint").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
