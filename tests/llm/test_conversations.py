"""Repair and prefix tree of conversations against brute-force versions; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from ledgerlens.llm import prefix_trie, structure_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, cost string, path string"


def _plain_repair(pattern: str) -> tuple[int, str]:
    """Try all edits, turn by turn, with up to two inserted turns in each gap."""
    best = {"": (0, "")}
    legal = {"", "s", "su", "u", "sua", "ua"}

    def grown(done: str, role: str) -> str | None:
        # Only the system turn and the last pair matter for what may follow.
        longer = {"sua": "s", "ua": ""}.get(done, done) + role if done in ("sua", "ua") and role == "u" else done + role
        return longer if longer in legal else None

    def put(found: dict, done: str | None, value: tuple[int, str]) -> None:
        if done is not None and (done not in found or value < found[done]):
            found[done] = value

    def inserted(found: dict) -> dict:
        for _ in range(2):
            for done, (cost, audit) in list(found.items()):
                for role in "ua":
                    put(found, grown(done, role), (cost + 3, audit + "I"))
        return found

    for role, fault in zip(pattern[::2], pattern[1::2], strict=True):
        after: dict = {}
        for done, (cost, audit) in inserted(best).items():
            put(after, done, (cost + 4, audit + "D"))
            if fault in ".t":
                more = 3 * (fault == "t")
                put(after, grown(done, role), (cost + more, audit + "K"))
                for other in "ua":
                    put(after, grown(done, other), (cost + more + 3, audit + "R"))
        best = after
    return min(v for done, v in inserted(best).items() if done in ("", "ua", "sua"))


def test_repairs_are_the_cheapest():
    for n in range(4):
        for turns in itertools.product(["s.", "u.", "a.", "ut", "ab", " ."], repeat=n):
            pattern = "".join(turns)
            assert structure_repair.lightest_repair(pattern) == _plain_repair(pattern), pattern
    for seed in range(60):
        rng = random.Random(seed)
        pattern = "".join(rng.choice("suaua") + rng.choice("....tbd") for _ in range(rng.randint(5, 40)))
        assert structure_repair.lightest_repair(pattern) == _plain_repair(pattern), pattern


def test_a_very_long_conversation_is_repaired():
    cost, audit = structure_repair.lightest_repair("u.a." * 5000 + "a.")
    assert (cost, audit) == (3, "K" * 10_000 + "IK")


@pytest.fixture(scope="module")
def turns(spark):
    """Conversations with repeated, NULL, empty and blank turns, and columns that bear names used inside."""
    texts = ["Yes.", "No?", " \t", "", None, "cut of"]
    roles = ["user", "assistant", "system", None, ""]
    rng = random.Random(3)
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(roles[: 2 + 3 * (c % 2)]), rng.choice(texts[: 2 + 4 * (c % 3 == 0)])) for c in range(60) for _ in range(c % 7)]
    return spark.createDataFrame([(*r, "x", "y") for r in [*rows, *rows[:9]]], TURNS)


def test_faults_and_repaired_turns(spark):
    rows = [(1, None, "system", "Be kind."), (1, 1, "user", "One"), (1, 1, "user", "One"), (1, 4, "assistant", " \n"), (1, 5, "assistant", "Two."), (2, 7, None, None)]
    made = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id bigint")
    got = {r["conv_id"]: r.asDict(recursive=True) for r in structure_repair.repair_conversations(made, ids).collect()}
    assert [got[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 1, 1, 1, 2]
    assert (got[1]["cost"], got[1]["audit"]) == (11, "KKDDK")
    assert [(t["role"], t["text"]) for t in got[1]["repaired"]] == [("system", "Be kind."), ("user", "One"), ("assistant", "Two.")]
    assert (got[2]["cost"], got[2]["audit"], got[2]["gaps"], got[2]["repaired"]) == (4, "D", 0, [])
    assert (got[3]["cost"], got[3]["audit"], got[3]["gaps"], got[3]["repaired"]) == (0, "", 0, [])


def test_every_repaired_conversation_is_well_formed(turns):
    got = structure_repair.repair_conversations(turns).collect()
    assert len(got) == turns.select("conv_id").distinct().count()
    for r in got:
        roles = "".join(t["role"][0] for t in r["repaired"])
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def _plain_tree(rows, ids) -> list[tuple]:
    conversations = defaultdict(list) | {i: [] for i in ids}
    for r in rows:
        role, text = r["role"] or "", r["text"] or ""
        digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
        conversations[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, digest, len(text.split())))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, found in sorted(conversations.items()):
        path = tuple(t[2:] for t in sorted(found))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, found in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(found) - 1) * path[-1][1] if path else 0
    digest = lambda path: hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in list(members.items())
    )


def _nodes(tree) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


def test_tree_matches_all_beginnings(spark, turns):
    ids = spark.createDataFrame([(i,) for i in range(60)], "conv_id bigint")
    assert _nodes(prefix_trie.prefix_trie(turns, ids)) == _plain_tree(turns.collect(), range(60))


def test_tree_is_the_same_however_it_is_cut(spark):
    """One turn starts most conversations, a third are equal, and long ones share all but their last turn."""
    rows = [(c, t, "user", f"turn {t if t < 3 or c % 3 == 0 else (c * t) % 5} .") for c in range(300) for t in range(2 + c % 5 if c % 3 else 6)]
    rows += [(c, t, "user", f"long {t if t < 150 else c}") for c in range(300, 330) for t in range(151)]
    made = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    expected = _plain_tree(made.collect(), [])
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert _nodes(prefix_trie.prefix_trie(made)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_empty_conversation_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    assert structure_repair.repair_conversations(none).count() == 0
