"""Repair the order of roles in conversations at the lowest cost.

A well-formed conversation is an optional system turn, then one or more pairs
of a user and an assistant turn; nothing at all is well-formed too.  Turns can
be kept, given another role, deleted or inserted.  The cheapest repair is a
lightest derivation (Knuth, "A generalization of Dijkstra's algorithm", 1977):

* An item says that a span of turns can be edited so that it leads from one
  state (the last role so far) to another.  Spans of one turn are axioms.
* Two neighbouring spans that meet in a state derive the span of both.  Costs
  add up and the letters of the edits are joined.
* Items leave the agenda in the order of (cost, height, letters).  A derived
  item costs no less than its parts and stands higher, so what leaves the
  agenda first is final, and the search ends with the whole conversation.

Spans double in length, so a long conversation takes about ``n log n`` steps.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.turns import gather_turns, turn_digest

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# How many inserted turns lead from one state to another.
INSERTED = {
    START: {START: 0, USER: 1, ASSISTANT: 2},
    SYSTEM: {SYSTEM: 0, USER: 1, ASSISTANT: 2},
    USER: {USER: 0, ASSISTANT: 1},
    ASSISTANT: {ASSISTANT: 0, USER: 1},
}

# A turn's first fault, and the white space that a blank one consists of.
FINE, BLANK, DUPLICATE, CUT = ".bdt"
WHITESPACE = " \t\n\x0b\f\r"

REPAIR = "blank bigint, duplicate bigint, truncated bigint, cost bigint, audit string, edits array<struct<place: int, role: string>>"


def turn_axioms(role: str, fault: str) -> Iterator[tuple[int, int, int, str]]:
    """``before, after, cost, letters`` of every way through one turn, with turns inserted ahead of it."""
    for before, gaps in INSERTED.items():
        for state, n in gaps.items():
            cost, letters = n * INSERT, "I" * n
            yield before, state, cost + DELETE, letters + "D"
            if fault in (FINE, CUT):
                cost += TRUNCATED * (fault == CUT)
                if state in NEXT.get(role, ()):
                    yield before, NEXT[role][state], cost, letters + "K"
                for other in "ua":
                    if state in NEXT[other]:
                        yield before, NEXT[other][state], cost + RELABEL, letters + "R"


@lru_cache(maxsize=50_000)
def lightest_repair(pattern: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, of equal ones the first in ASCII order.

    ``pattern`` has two characters a turn: the initial of its role and its fault.
    """
    widths = [len(pattern) // 2]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // 2))
    agenda = [(cost, 0, letters, i, before, after) for i in range(widths[0]) for before, after, cost, letters in turn_axioms(*pattern[2 * i : 2 * i + 2])]
    if not agenda:
        return 0, ""
    heapq.heapify(agenda)
    # Final items by span, then by the state in which they can meet a neighbour.
    final: dict[tuple[int, int], dict[tuple[int, int], tuple[int, str]]] = {}

    def derive(cost: int, height: int, letters: str, i: int, before: int, after: int) -> None:
        heapq.heappush(agenda, (cost, height, letters, i, before, after))

    while agenda:
        cost, height, letters, i, before, after = heapq.heappop(agenda)
        if height == len(widths):
            return cost, letters
        found = final.setdefault((height, i), {})
        if (before, after) in found:
            continue
        found[before, after] = cost, letters
        if height == len(widths) - 1:
            if before == START:
                for end, n in INSERTED[after].items():
                    if end in FINAL:
                        derive(cost + n * INSERT, height + 1, letters + "I" * n, 0, START, end)
        elif i ^ 1 >= widths[height]:
            derive(cost, height + 1, letters, i // 2, before, after)
        else:
            for (first, last), (other_cost, other) in final.get((height, i ^ 1), {}).items():
                if i % 2 == 0 and first == after:
                    derive(cost + other_cost, height + 1, letters + other, i // 2, before, last)
                elif i % 2 and last == before:
                    derive(cost + other_cost, height + 1, other + letters, i // 2, first, after)
    raise AssertionError("every conversation can be deleted")


def edits(audit: str, roles: str) -> list[dict]:
    """The turns after the repair: their place among the old turns (NULL if inserted) and their new role (NULL if kept)."""
    state, place, turns = START, 0, []
    for letter in audit:
        if letter == "D":
            place += 1
            continue
        if letter == "K":
            state = NEXT[roles[place]][state]
        else:
            state = ASSISTANT if state == USER else USER
        turns.append({"place": None if letter == "I" else place, "role": None if letter == "K" else ROLES[state]})
        place += letter != "I"
    return turns


def _repair(roles: pd.Series, faults: pd.Series, digests: pd.Series) -> pd.DataFrame:
    rows = []
    for role, found, digest in zip(roles, faults, digests, strict=True):
        first = {d: i for i, d in reversed(list(enumerate(digest)))}
        fault = [DUPLICATE if f != BLANK and first[d] < i else f for i, (f, d) in enumerate(zip(found, digest, strict=True))]
        cost, audit = lightest_repair("".join(r + f for r, f in zip(role, fault, strict=True)))
        rows.append((*map(fault.count, (BLANK, DUPLICATE, CUT)), cost, audit, edits(audit, role)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "cost", "audit", "edits"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Returns one row a conversation:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate`` (role and text of an earlier turn) and
      ``truncated`` (no closing ``.``, ``!`` or ``?``): turns by their first fault;
    * ``illegal``: neighbours that are not system and user, user and assistant or
      assistant and user;
    * ``cost`` and ``audit`` of the repair, one letter an edit (Keep, Relabel,
      Delete, Insert), and ``repaired``, its turns with ``role, text``.

    Relabelling and inserting cost 3, deleting 4, and 3 more is due for a
    truncated turn that stays.  Blank and duplicate turns have to go.  Turns
    are ordered by number (NULL first), then role and text.  NULL roles and
    texts read as empty; a role is known by its first letter.  Conversations
    that only ``conversations`` names have no turns and need no repair.  A
    conversation becomes one row, so it must fit in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.substring(F.rtrim(text, F.lit(WHITESPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), FINE).otherwise(CUT)
    initial = F.rpad(F.substring(role, 1, 1), 1, " ")
    turn = F.struct("turn", role.alias("role"), text.alias("text"), initial.alias("initial"), fault.alias("fault"), turn_digest().alias("digest"))
    gathered = gather_turns(turns, turn, conversations)
    repair = F.pandas_udf(_repair, REPAIR)(F.array_join("turns.initial", ""), F.array_join("turns.fault", ""), F.col("turns.digest"))
    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    pairs = F.transform("turns.initial", lambda here, i: F.concat(F.get("turns", i - 1)["initial"], here))
    repaired = F.transform(
        "repair.edits",
        lambda e: F.struct(
            F.coalesce(e["role"], F.get("turns", e["place"])["role"]).alias("role"), F.coalesce(F.get("turns", e["place"])["text"], F.lit("")).alias("text")
        ),
    )
    return gathered.withColumn("repair", repair).select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("bigint").alias("gaps"),
        "repair.blank",
        "repair.duplicate",
        "repair.truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        repaired.alias("repaired"),
    )
