"""Closed transfer groups against reachability by brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from ledgerlens.plans.groups import closed_transfer_groups
from ledgerlens.sources.parse import parse_transactions
from tests.ledger import line_table


def _plain_groups(rows) -> set:
    found, days = set(), defaultdict(list)
    for at, a, b, value in rows:
        days[at // 86400].append((a, b, value))
    for day, flows in days.items():
        reach = {n: {n} for a, b, _ in flows for n in (a, b)}
        for _ in reach:
            for a, b, _ in flows:
                reach[a] |= reach[b]
        for node in reach:
            group = sorted(n for n in reach[node] if node in reach[n])
            if node != group[0] or len(group) < 2:
                continue
            sums = {n: (sum(v for a, b, v in flows if b == n and a in group), sum(v for a, b, v in flows if a == n and b in group)) for n in group}
            if all(95 * s < 100 * r < 105 * s for r, s in sums.values()):
                found |= {(dt.date(1970, 1, 1) + dt.timedelta(days=day), n, node, len(group), *sums[n]) for n in group}
    return found


def test_groups_match_reachability(spark):
    rng, rows = random.Random(4), []
    for day in range(12):
        at = 1500000000 + day * 86400
        names = [f"n{i:02}" for i in range(14)]
        rng.shuffle(names)
        for ring in (names[:2], names[2:5], names[5:9]):
            for a, b in zip(ring, [*ring[1:], ring[0]], strict=True):
                rows.append((at + rng.randrange(3000), a, b, rng.randint(980, 1000)))
        for _ in range(rng.choice([0, 3, 12])):
            rows.append((at + rng.randrange(3000), *rng.sample(names, 2), rng.choice([1, 500])))
    lines = [f"1,{a},{b},{v},1,1,{at}" for at, a, b, v in rows]
    got = closed_transfer_groups(parse_transactions(line_table(spark, "t.csv", [*lines, "1,a,null,5,1,1,1500000000", "1,a,a,5,1,1,1500000000"]))).collect()
    expected = _plain_groups(rows)
    assert {(*r[:4], int(r["received"]), int(r["sent"])) for r in got} == expected and len(got) == len(expected) > 20


def test_no_groups_without_transfers(spark):
    assert closed_transfer_groups(parse_transactions(line_table(spark, "t.csv", ["1,a,b,5,1,1,1500000000", "x"]))).count() == 0
