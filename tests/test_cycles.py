"""Transfer cycles against a walk over all combinations."""

from __future__ import annotations

import math
import random

import pytest

from ledgerlens.plans.cycles import _banded, transfer_cycles
from ledgerlens.sources.parse import parse_transactions
from tests.ledger import line_table


def _bands(value: int) -> set[int]:
    band = math.floor(math.log(value) / (math.log1p(0.05) / 2))
    return {band, band - 1}


def _plain_cycles(rows, max_hops: int) -> dict:
    rows, found = sorted(rows), {}
    for i, first in enumerate(rows):
        ways = [[i]]
        for _ in range(max_hops):
            longer = []
            for way in ways:
                for j in range(way[-1] + 1, len(rows)):
                    last, step = rows[way[-1]], rows[j]
                    if step[3] != last[4] or step[0] - first[0] > 86400 or not set.intersection(*[_bands(rows[k][5]) for k in [*way, j]]):
                        continue
                    if step[4] == first[3]:
                        end = (step[0], len(way), *step[1:3])
                        found[first[1:3]] = min(found.get(first[1:3], end), end)
                    elif step[4] not in {rows[k][3] for k in way} | {last[4]} and len(way) + 1 < max_hops:
                        longer.append([*way, j])
            ways = longer
    return found


@pytest.mark.parametrize("max_hops", [2, 3])
def test_cycles_match_all_combinations(spark, max_hops):
    rng = random.Random(7)
    lines, rows = [], []
    for i in range(260):
        # One address takes part in a third of all transfers.
        a, b = (("hub", rng.choice("abcdefg")) if i % 6 == 0 else (rng.choice("abcdefg"), "hub")) if i % 3 == 0 else rng.choices("abcdefg", k=2)
        value, at = rng.choice([100, 1000]) * rng.randint(95, 106), 1500000000 + rng.randrange(0, 300000, 500)
        lines.append(f"1,{a},{b},{value},1,1,{at}")
        if a != b:
            rows.append((at, "t.csv", i + 1, a, b, value))
    lines += ["1,a,null,100,1,1,1500000000", "1,a,b,0,1,1,1500000000", "1,b,a,100,1,1,", "1,b,b,100,1,1,1500000000"]
    got = transfer_cycles(parse_transactions(line_table(spark, "t.csv", lines)), max_hops).collect()
    ends = {(r["src_file"], r["line_no"]): (r["started_at"] + r["seconds"], r["hops"] - 1, *r["transfers"][-1]) for r in got}
    assert len(got) == len(ends)
    expected = _plain_cycles(rows, max_hops)
    assert ends == expected and len(expected) > 30
    by_line = {r[2]: r for r in rows}
    for r in got:
        way = [by_line[t["line_no"]] for t in r["transfers"]]
        assert [w[3] for w in way] == r["path"] and [w[4] for w in way] == [*r["path"][1:], r["address"]]
        assert way == sorted(way)


def test_only_transfers_that_a_cycle_can_pass_are_carried_on(spark):
    ways = [("a", "b", 100, 0), ("b", "c", 100, 50), ("d", "a", 100, 90), ("c", "d", 900, 95), ("x", "y", 100, 10), ("y", "x", 100, 20)]
    lines = [f"1,{a},{b},{value},1,1,{1500000000 + at}" for a, b, value, at in ways]
    banded = _banded(parse_transactions(line_table(spark, "t.csv", lines)), 0.05)
    # Of the first four, only the one from a to b has a sender that receives and a recipient that sends in its band.
    assert {r["line_no"] for r in banded.collect()} == {5, 6, 1}
