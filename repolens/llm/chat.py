r"""Training examples from conversations: one for each reply of the assistant.

An example holds all turns before the reply as context and the reply itself, which
alone is trained on. Turns are marked ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. In roles and texts a backslash goes between ``<`` and ``|``, also where
backslashes stand there already, so that no text can look like a mark and every text
can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LINE_BREAK = "<|n|>"  # a line break within a role


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def examples(conversations: DataFrame) -> DataFrame:
    """One row per training example of conversations (conv_id, turn, role, text).

    Returns conv_id, example (from 1), text, and the characters that are trained on
    as loss_start (from 0) and loss_chars. Turns go by ``turn`` (null first), then role and text.
    Turns after the last reply, or without any, form a last example that trains on nothing, so no turn
    is lost. Null roles and texts are empty; rows without a conversation id form one conversation.
    Every example repeats its context, so a conversation's examples grow with the square of its turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    header = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), header.alias("header"), escape(text).alias("body"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    one = whole.select("conv_id", "turns", F.posexplode(ends).alias("place", "end"))
    last = F.element_at("turns", F.col("end"))
    context = F.concat_ws("", F.transform(F.slice("turns", 1, F.col("end") - 1),
                                          lambda t: F.concat(t["header"], t["body"], F.lit(END))))
    return one.select(
        "conv_id", (F.col("place") + 1).alias("example"), context.alias("context"), last.alias("last")).select(
        "conv_id", "example", F.concat("context", "last.header", "last.body", F.lit(END)).alias("text"),
        (F.char_length("context") + F.char_length("last.header")).alias("loss_start"),
        F.when(F.col("last.role") == "assistant", F.char_length("last.body")).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    marked = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")
    body = F.transform(marked, lambda part: F.substr(part, F.lit(len(START) + 1)))
    return F.transform(body, lambda part: F.struct(
        unescape(F.replace(F.substring_index(part, "\n", 1), F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text")))


def summarize(formatted: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts and loss spans.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each with a line break, of all turns),
    loss_chars and loss_sha256 (of all replies that are trained on, in order) and formatted_chars.
    """
    trained = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = formatted.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"), F.sum(F.char_length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("replies"))
    turns = read.select("conv_id", read_turns(F.col("longest")).alias("turns"), "formatted_chars",
                        F.concat_ws("", "replies.text").alias("replies"))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
