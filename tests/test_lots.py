"""First-in-first-out lots against a plain walk."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

from ledgerlens.operators.chunks import CHUNK, range_chunks
from ledgerlens.plans.lots import transfer_lots
from ledgerlens.sources.parse import parse_transactions
from tests.ledger import line_table


def _plain_lots(rows) -> Counter:
    legs = defaultdict(list)
    for at, file, line, a, b, value in rows:
        legs[b].append((at, 0, file, line, value))
        legs[a].append((at, 1, file, line, value))
    found = Counter()
    for address, walked in legs.items():
        lots = deque()
        for at, sent, file, line, value in sorted(walked):
            if not sent:
                lots.append([file, line, at, value])
                continue
            while value and lots:
                lot = lots[0]
                drawn = min(value, lot[3])
                found[file, line, lot[0], lot[1], address, drawn, at - lot[2]] += 1
                value, lot[3] = value - drawn, lot[3] - drawn
                if not lot[3]:
                    lots.popleft()
    return found


def test_lots_match_a_plain_walk(spark):
    """One address takes part in half of all transfers, so it spreads over several chunks."""
    rng, lines, rows = random.Random(2), [], []
    for i in range(900):
        a, b = rng.choices("abcdef", k=2) if i % 2 else rng.sample(["hub", rng.choice("abcdef")], 2)
        value, at = rng.choice([1, 5, 20, 10**25]) * rng.randint(1, 9), 1500000000 + rng.randrange(400)
        lines.append(f"1,{a},{b},{value},1,1,{at}")
        if a != b:
            rows.append((at, "t.csv", i + 1, a, b, value))
    lines += ["1,a,null,100,1,1,1500000000", "1,a,b,0,1,1,1500000000", "1,b,a,100,1,1,", "1,b,b,100,1,1,1500000000"]
    got = transfer_lots(parse_transactions(line_table(spark, "t.csv", lines))).collect()
    assert Counter((*r[:5], int(r["amount"]), r["held_seconds"]) for r in got) == _plain_lots(rows)


def test_chunks_follow_the_order_and_are_kept_as_compressed_files(spark):
    rows = spark.range(2000).selectExpr("concat('key', id % 7) AS key", "id AS at")
    chunked = range_chunks(rows, ["key", "at"])
    assert chunked.inputFiles() and all(f.endswith(".parquet") for f in chunked.inputFiles())
    found = [(r["key"], r["at"], r[CHUNK]) for r in chunked.collect()]
    assert len(found) == 2000 and len({c for _, _, c in found}) > 1
    chunks = [c for _, _, c in sorted(found)]
    assert chunks == sorted(chunks)
