"""Conversations gathered from their turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import word_count


def turn_digest() -> Column:
    """Digest of role and text, 32 hex digits; NULL reads as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def turn_words() -> Column:
    """Words of a turn, as cut at ASCII white space."""
    return word_count(F.col("text")).cast("int")


def gather_turns(turns: DataFrame, turn: Column, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, turns``: the structs ``turn`` of each conversation, sorted, NULL first.

    Conversations that only ``conversations`` names have no turns.  Each
    conversation becomes one row.
    """
    rows = turns.select("conv_id", turn.alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("_turn")).alias("turns"))
