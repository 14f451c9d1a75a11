"""The tolerance band of the wash-trading screen is exact for amounts of any size."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import wash
from ledgerlens.sources.parse import parse_transactions
from tests.ledger import line_table


@pytest.mark.parametrize("tolerance", [0.05, 0.001, 1])
def test_bounds_are_exact(spark, tolerance):
    t, largest, rows = Fraction(str(tolerance)), 10**38 - 1, []
    for sent in (0, 1, 20, 10**18, 10**19, 10**20 + 7, 123456789012345678901234567890, 5 * 10**37, 9 * 10**37, largest, largest - 19):
        for bound in (sent * (1 - t), sent * (1 + t)):
            rows += [(Decimal(v), Decimal(sent)) for v in (int(bound) + d for d in range(-2, 3)) if 0 <= v <= largest]
        rows += [(Decimal(v), Decimal(sent)) for v in (0, sent, largest)]
    table = spark.createDataFrame(rows, "received decimal(38,0), sent decimal(38,0)")
    for r in table.withColumn("inside", wash.within_band(F.col("received"), F.col("sent"), tolerance)).collect():
        received, sent = int(r["received"]), int(r["sent"])
        assert r["inside"] == ((1 - t) * sent < received < (1 + t) * sent), r


def test_a_huge_amount_is_judged(spark):
    """Made-up transfers back and forth, one pair of them close to the largest amount."""
    lines = [f"1,{a},{b},{v},1,1,{100 + i}" for i in range(14) for a, b, v in [("0xa", "0xb", 9 * 10**37 if i == 7 else 5), ("0xb", "0xa", 9 * 10**37 if i == 7 else 5)]]
    found = wash.wash_trading_suspects(parse_transactions(line_table(spark, "t.csv", lines))).collect()
    assert [(r["address"], r["round_trips"]) for r in found] == [("0xa", 13), ("0xb", 13)]
