"""Dirty transaction lines: which cells parse and which lines are dropped."""

from __future__ import annotations

from decimal import Decimal

from ledgerlens.sources.parse import parse_transactions
from tests.ledger import line_table

# Lines made up for the test, one defect each.
DIRTY = [
    "",
    "x,0xa,0xb,5,x,1",
    "x,0xa,0xb,5,x,1,1508112000,",
    'x,"0xa,0xd",0xb,5,x,1,1508112000',
    "block_number,from_address,to_address,value,gas,gas_price,block_timestamp",
    "x,0xa,0xb,abc,x,1,1508112000",
    "x,0xa,0xb,1e3,x,1,1508112000",
    "x,0xa,0xb,5,x,abc,1508112000",
    "x,0xa,0xb,5,x,1,",
    "x,0xa,0xb,5,x,1,99999999999999999",
    " 7 ,0xA,0xb, 12 ,21000,NaN,1508112000.0",
    "8,0xa,0xb,1.5,21000,3,1508112000\r",
    "9,0xa,0xb,1234567890123456789012345,21000,+3,1508112000",
    "10,0xa,0xb,123456789012345678901234567890123456789,21000,3,-5",
    "11,0xa,0xb,٣,21000,3,1508112000",
]


def test_dirty_lines(spark):
    got = {r.line_no: r for r in parse_transactions(line_table(spark, "transactions/d.csv", DIRTY)).collect()}
    assert sorted(got) == list(range(5, 16))
    header = got[5]
    assert header.value is None and header.gas_price is None and header.block_timestamp is None
    assert got[6].value is None and got[6].block_timestamp == 1508112000
    assert got[7].value is None
    assert got[8].gas_price is None and got[8].value == Decimal(5)
    assert got[9].block_timestamp is None
    assert got[10].block_timestamp is None
    padded = got[11]
    assert padded.block_number == 7 and padded.value == Decimal(12) and padded.from_address == "0xA"
    assert padded.gas_price is None and padded.block_timestamp is None
    assert got[12].value is None and got[12].block_timestamp == 1508112000
    assert got[13].value == Decimal("1234567890123456789012345") and got[13].gas_price == 3
    assert got[14].value is None and got[14].block_timestamp == -5
    assert got[15].value is None


def test_null_recipient_and_latest_landing(spark):
    import datetime as dt

    first = line_table(spark, "transactions/r.csv", ["1,0xa,null,5,1,1,100"], dt.datetime(2019, 1, 1))
    again = line_table(spark, "transactions/r.csv", ["1,0xa,NULL,6,1,1,100"], dt.datetime(2019, 1, 2))
    rows = parse_transactions(first.unionByName(again)).collect()
    assert len(rows) == 1
    assert rows[0].to_address == "NULL" and rows[0].value == Decimal(6)
