"""Format conversations as training text with a loss mask, by Spark expressions only.

Turns are collected per conversation and sorted; neighbours of the same role
share one block.  The text reads

    <|user|>first text<|end|><|assistant|>one text<|next|>another text<|end|>

Inside texts and roles, every control string of this template and of common
other ones gets a backslash behind its first character (a second one if it
already has one, and so on), so no text can pose as markup and every text can
be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"

# What may follow "<" or "[" in a control string: "|" of this template, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def escape_role(role: Column) -> Column:
    """Make a role safe between ``<|`` and ``|>``: it neither closes the mark nor reads as one of the template's own."""
    closed = F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>")
    return F.regexp_replace(closed, r"^(\\*(?:end|next))\z", r"\\$1")


def unescape_role(role: Column) -> Column:
    """Undo :func:`escape_role`."""
    named = F.regexp_replace(role, r"^\\(\\*(?:end|next))\z", "$1")
    return unescape(F.regexp_replace(named, r"\|\\(\\*)>", r"|$1>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation: ``conv_id, formatted, segments``.

    ``turns`` has ``conv_id, turn, role, text``.  ``segments`` cuts
    ``formatted`` into pieces with a flag ``loss``: true for exactly the texts
    of the assistant.  Turns are ordered by number, then role and text; NULL
    texts and roles read as empty, and turns without a conversation id form
    one conversation.  A conversation becomes one value, so it must fit in a
    row.
    """
    turn = F.struct(
        F.col("turn"), escape_role(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    numbers = F.sequence(F.lit(1), F.size("turns"))

    def pieces(i: Column) -> Column:
        here, before = F.element_at("turns", i), F.get("turns", i - 2)
        opening = F.concat(F.when(i > 1, F.lit(END)).otherwise(F.lit("")), F.lit("<|"), here["role"], F.lit("|>"))
        mark = F.when((i > 1) & (before["role"] == here["role"]), F.lit(NEXT)).otherwise(opening)
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(here["text"].alias("text"), (here["role"] == TRAINED_ROLE).alias("loss")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform(numbers, pieces)), closing)
    return collected.select("conv_id", segments.alias("segments")).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        # The first "|>" closes the role: an escaped role holds neither "<|" nor "|>".
        role = F.regexp_extract(block, r"(?s)^<\|(.*?)\|>", 1)
        texts = F.split(F.regexp_replace(block, r"(?s)^<\|.*?\|>", ""), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
