"""Conversations as training examples: one for each assistant turn, with all that came before as context.

A formatted turn is `<|turn|>role<|text|>text<|end|>`. Roles and texts may themselves hold control strings,
of this template or of common chat tokenizers; a backslash after their first character makes them ordinary
text, and removing one backslash gives the original back, whatever it was.

Everything here is a Spark expression. An example is only put together when it is emitted, so a long
conversation never stands in memory more than twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: `<|`, `<s>`, `</s>`, `[INST]` and `[/INST]`, each with any number of backslashes after the first character.
_CONTROL = r"(<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\]))"
_ESCAPED = r"(<(?=\\+(?:\||/?s>))|\[(?=\\+/?INST\]))\\"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One example for each assistant turn of `conversations` (conv_id, turn, role, text).

    Columns: conv_id; example, from 0; text, all turns up to and with the reply; reply_start and reply_chars,
    the part to train on (code points, the reply's text without its marks); whole, true on the row that holds
    the conversation to its end. Turns after the last reply, and conversations without one, give a row without
    a reply, so that nothing is lost. Turns are ordered by turn, then role and text; null roles and texts are
    empty, null turns come first, and rows without a conv_id make up one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    last = F.size("turns")
    numbered = F.sequence(F.lit(1), last)
    ends = F.filter(numbered, lambda k: (F.element_at("turns", k)["role"] == "assistant") | (k == last))
    marked = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))).alias("marked"),
        F.element_at("turns", last)["role"].alias("last_role"),
        F.posexplode(ends).alias("example", "end"),
    )
    whole = F.col("end") == F.size("marked")
    replied = ~whole | (F.col("last_role") == "assistant")
    example = F.array_join(F.slice("marked", 1, F.col("end")), "")
    tail = F.length(F.substring_index(F.element_at("marked", F.col("end")), TEXT, -1))
    made = marked.select("conv_id", "example", example.alias("text"), tail.alias("tail"), whole.alias("whole"), replied.alias("replied"))
    return made.select(
        "conv_id",
        "example",
        "text",
        F.when(F.col("replied"), F.length("text") - F.col("tail")).alias("reply_start"),
        F.when(F.col("replied"), F.col("tail") - len(END)).alias("reply_chars"),
        "whole",
    )


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    marked = F.slice(F.split(text, r"<\|turn\|>"), 2, F.greatest(F.size(F.split(text, r"<\|turn\|>")) - 1, F.lit(0)))
    return F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them: its turns and its trainable text."""
    reply = unescape(F.substr("text", F.col("reply_start") + 1, F.col("reply_chars")))
    parts = examples.select(
        "conv_id",
        F.length("text").cast("long").alias("chars"),
        F.when(F.col("whole"), F.col("text")).alias("conversation"),
        F.when(F.col("reply_start").isNotNull(), F.struct("example", reply.alias("reply"))).alias("reply"),
    )
    grouped = parts.groupBy("conv_id").agg(
        turns_of(F.max("conversation")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list("reply")), lambda r: r["reply"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return grouped.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
