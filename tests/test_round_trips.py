"""Round trips against a sequential walk of every short leg sequence."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.roundtrips import round_trips


def walk(directions: str) -> int:
    """Two flags, IN and OUT: before each leg, both set counts one and clears them."""
    seen_in = seen_out = False
    count = 0
    for leg in directions:
        if seen_in and seen_out:
            count += 1
            seen_in = seen_out = False
        if leg == "I":
            seen_in = True
        else:
            seen_out = True
    return count


def sequences(max_len: int):
    for n in range(1, max_len + 1):
        for combo in itertools.product("IO", repeat=n):
            yield "".join(combo)


@pytest.fixture(scope="module")
def legs(spark):
    rows = []
    for seq in sequences(9):
        address = f"a{seq}"
        for i, d in enumerate(seq):
            # The last leg of a long sequence has no timestamp; such legs sort last.
            ts = None if (len(seq) > 6 and i == len(seq) - 1) else 1000 + 1800 * i
            other = f"c{i:02d}"
            if d == "I":
                rows.append((address, "in", other, Decimal(10 + i), ts))
            else:
                rows.append((address, "out", other, Decimal(10 + i), ts))
    return spark.createDataFrame(rows, schema="address string, direction string, counterparty string, value decimal(38,0), block_timestamp bigint")


@pytest.mark.parametrize("bucket_seconds", [1, 3600, 7200, 10**9])
def test_matches_walk_for_every_bucket_width(legs, bucket_seconds):
    got = {r.address: r.round_trips for r in round_trips(legs, ["address"], bucket_seconds).collect()}
    for seq in sequences(9):
        assert got[f"a{seq}"] == walk(seq), seq


def test_examples():
    assert [walk(s) for s in ["IIII", "IO", "IOI", "IOIO", "IIIOOO", "IOOII", "IO" * 11, "IO" * 11 + "I"]] == [
        0, 0, 1, 1, 1, 2, 10, 11
    ]


def test_flows_balance(legs):
    out = round_trips(legs, ["address"]).agg(F.sum("legs_in"), F.sum("legs_out")).first()
    assert out[0] + out[1] == legs.count()


def test_legs_without_a_time_are_split(spark):
    """One address has 600 legs without a timestamp; they are walked by sender, recipient and value, in many windows."""
    rng = random.Random(6)
    rows = [("hub", d, f"{rng.choice('ahz')}{rng.randrange(40):02}", Decimal(rng.choice([3, 70, 1200])), None) for d in rng.choices(["in", "out"], k=600)]
    ordered = sorted(rows, key=lambda r: ((r[2], "hub") if r[1] == "in" else ("hub", r[2])) + (r[3], r[1]))
    table = spark.createDataFrame(rows, "address string, direction string, counterparty string, value decimal(38,0), block_timestamp bigint")
    result = round_trips(table)
    assert result.first()["round_trips"] == walk("".join("I" if r[1] == "in" else "O" for r in ordered))
    assert "slot" in result._jdf.queryExecution().analyzed().toString()
