"""Incremental jobs: stopped after any batch and resumed, they end where batch jobs do."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerlens.plans import activity, wash
from ledgerlens.sources.landing import read_lines
from ledgerlens.sources.parse import parse_contracts, parse_transactions
from ledgerlens.streaming import incremental
from tests.compare import assert_same_rows
from tests.ledger import line_table


def _fresh_state() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-state-")


def test_monthly_counts_survive_a_stop(spark, sf001):
    lines = read_lines(spark, sf001, "tx_lines")
    state = _fresh_state()
    first = incremental.stream_monthly_transaction_count(spark, lines, state, batch_landings=1, max_batches=1)
    assert first is not None
    final = incremental.stream_monthly_transaction_count(spark, lines, state, batch_landings=1)
    expected = activity.monthly_transaction_count(parse_transactions(lines))
    assert_same_rows(final.collect(), expected.collect())


def test_ingest_matches_batch_parse_and_is_idempotent(spark, sf001):
    lines = read_lines(spark, sf001, "tx_lines")
    state = _fresh_state()
    incremental.incremental_ingest_transactions(spark, lines, state, batch_landings=2, max_batches=1)
    table, quarantine = incremental.incremental_ingest_transactions(spark, lines, state, batch_landings=3)
    expected = parse_transactions(lines)
    assert_same_rows(table.drop("month").collect(), expected.collect())
    again, _ = incremental.incremental_ingest_transactions(spark, lines, state, batch_landings=3)
    assert again.count() == table.count()
    assert os.path.isdir(os.path.join(state, "log"))


def test_address_flows_stream(spark, sf001):
    lines = read_lines(spark, sf001, "tx_lines")
    state = _fresh_state()
    got = incremental.stream_address_flows(spark, lines, state, batch_landings=1)
    assert_same_rows(got.collect(), wash.address_flows(parse_transactions(lines)).collect())


def test_registry_upserts(spark, sf001):
    lines = read_lines(spark, sf001, "contract_lines")
    state = _fresh_state()
    incremental.contract_registry_merge(spark, lines, state, batch_landings=1, max_batches=2)
    got = incremental.contract_registry_merge(spark, lines, state, batch_landings=1)
    from pyspark.sql import functions as F

    rows = parse_contracts(lines).where(F.col("address") != "address")
    expected = rows.groupBy("address").agg(
        F.min("block_number").alias("block_number"),
        F.when(F.max(F.col("is_erc20")), True).when(F.min(F.col("is_erc20")).isNotNull(), False).alias("is_erc20"),
        F.when(F.max(F.col("is_erc721")), True).when(F.min(F.col("is_erc721")).isNotNull(), False).alias("is_erc721"),
        F.count(F.lit(1)).alias("rows"),
    )
    assert_same_rows(got.collect(), expected.collect())


def test_flows_take_back_replaced_landings(spark):
    """Two files, one of which lands again with other transfers, merged after every landing."""
    day, state = dt.datetime(2019, 1, 1), _fresh_state()
    a = line_table(spark, "a.csv", ["1,x,y,5,1,1,100", "1,y,z,3,1,1,101"], day)
    b = line_table(spark, "b.csv", ["1,z,x,9,1,1,102"], day + dt.timedelta(days=1))
    again = line_table(spark, "a.csv", ["1,x,y,7,1,1,100", "1,w,x,1,1,1,90"], day + dt.timedelta(days=2))
    for lines in (a, a.unionByName(b), a.unionByName(b), a.unionByName(b).unionByName(again)):
        got = incremental.stream_address_flows(spark, lines, state)
        assert_same_rows(got.collect(), wash.address_flows(parse_transactions(lines)).collect())
