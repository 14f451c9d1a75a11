"""The reports on a hand-computed ledger."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import activity, blocks, contracts, forks, wash
from ledgerlens.sources.parse import parse_blocks, parse_contracts, parse_transactions
from tests.ledger import GOLDEN_BLOCKS, GOLDEN_CONTRACTS, GOLDEN_TX, line_table

D = dt.date


@pytest.fixture(scope="module")
def ledger(spark):
    tx = parse_transactions(line_table(spark, "transactions/a.csv", GOLDEN_TX))
    con = parse_contracts(line_table(spark, "contracts/a.csv", GOLDEN_CONTRACTS))
    blk = parse_blocks(line_table(spark, "blocks/a.csv", GOLDEN_BLOCKS))
    return tx, con, blk


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_count(ledger):
    tx, _, _ = ledger
    got = sorted(rows(activity.monthly_transaction_count(tx)))
    assert got == [(D(2017, 9, 1), 1), (D(2017, 10, 1), 7), (D(2017, 11, 1), 1)]


def test_monthly_average(ledger):
    tx, _, _ = ledger
    got = dict(rows(activity.monthly_average_value(tx)))
    assert got == {D(2017, 9, 1): 3.96443164383512e19, D(2017, 10, 1): 380.0, D(2017, 11, 1): 7.0}


def test_top_contracts_keep_repeated_rows(ledger):
    tx, con, _ = ledger
    got = rows(contracts.top_contracts_by_value(tx, con))
    assert got == [
        (1, "0xc1", Decimal("39644316438351200099")),
        (2, "0xc2", Decimal("1001")),
        (3, "0xc2", Decimal("1001")),
    ]
    assert rows(contracts.top_contracts_distinct(tx, con)) == got[:2]


def test_top_miners(ledger):
    _, _, blk = ledger
    assert rows(blocks.top_miners_by_size(blk)) == [(1, "0xf1", 800), (2, "0xf2", 700)]


def test_wash_suspects_empty(ledger):
    tx, _, _ = ledger
    assert rows(wash.wash_trading_suspects(tx)) == []


def test_fork_daily_gas(ledger):
    tx, _, _ = ledger
    got = dict(rows(forks.fork_daily_gas_price(tx)))
    assert got == {
        D(2017, 10, 1): 20.0, D(2017, 10, 14): 35.5, D(2017, 10, 15): 50.0,
        D(2017, 10, 16): 6.0, D(2017, 10, 17): 9.0, D(2017, 10, 18): 5.0,
    }


def test_fork_rankings_whole_month(ledger):
    tx, _, _ = ledger
    assert [r[1:] for r in rows(forks.fork_top_senders(tx))] == [
        ("0xd", 850.0), ("0xb", 250.0), ("0xa", 200.0), ("0xe", 60.0)
    ]
    assert [r[1:] for r in rows(forks.fork_top_receivers(tx))] == [
        ("0xb", 1000.0), ("0xc2", 500.5), ("0xe", 280.0), ("0xc1", 99.0), (None, 0.0)
    ]


def test_fork_rankings_two_days(ledger):
    tx, _, _ = ledger
    assert [r[1:] for r in rows(forks.fork_top_senders(tx, days=2))] == [("0xa", 301.0), ("0xb", 250.0)]
    assert [r[1:] for r in rows(forks.fork_top_receivers(tx, days=2))] == [("0xc2", 700.0), ("0xe", 60.0)]
