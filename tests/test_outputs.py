"""Text outputs read back line by line, and the typed table that follows the landings."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from ledgerlens import jobs
from ledgerlens.plans import forks
from ledgerlens.sources import typed_store
from ledgerlens.sources.parse import parse_transactions
from tests.ledger import GOLDEN_BLOCKS, GOLDEN_CONTRACTS, GOLDEN_TX, line_table


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ledger"))
    back_and_forth = [f"x,{a},{b},5,x,1,{1400000000 + i}" for i in range(12) for a, b in (("0xw", "0xv"), ("0xv", "0xw"))]
    for table, name, lines in (("tx_lines", "t.csv", [*GOLDEN_TX, *back_and_forth]), ("block_lines", "b.csv", GOLDEN_BLOCKS), ("contract_lines", "c.csv", GOLDEN_CONTRACTS)):
        line_table(spark, name, lines).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


EXPECTED = {
    "miner_report_lines": ["0xf1,800", "0xf2,700"],
    "contract_report_lines": ["0xc1: 39644316438351200099", "0xc2: 1001", "0xc2: 1001"],
    "wash_suspect_report_lines": ['1\t"0xv,11"', '2\t"0xw,11"'],
    "key_value_export": ['["May", "2014"]\t24', '["September", "2017"]\t1', '["October", "2017"]\t7', '["November", "2017"]\t1'],
    "fork_top_senders_2d": ["0xa,301.0", "0xb,250.0"],
    "fork_top_receivers_2d": ["0xc2,700.0", "0xe,60.0"],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_text_output_holds_the_lines_in_order(spark, ledger, name):
    for _ in range(2):  # the second run replaces the output of the first
        getattr(jobs, name)(spark, ledger).collect()
        path = jobs._output_dir(spark, name, ledger).removeprefix("file:")
        files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
        lines = [line for f in files for line in open(os.path.join(path, f), encoding="utf-8").read().splitlines()]
        assert lines == EXPECTED[name]


def test_fork_reports_read_their_month_only(spark, ledger):
    for report in (jobs.fork_daily_gas_price, jobs.fork_top_senders, jobs.fork_top_receivers, jobs.fork_gas_impact):
        plan = report(spark, ledger)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "block_timestamp" in line]
        assert scans and all(re.search(r"PartitionFilters: \[[^]]*month#\d+ >= 2017-10-01\), \(month#\d+ <= 2017-10-01\)", s) for s in scans), plan


def test_typed_table_follows_the_landings(spark, tmp_path):
    store, day = str(tmp_path), dt.datetime(2019, 1, 1)
    first = line_table(spark, "a.csv", ["1,0xa,0xb,5,1,1,1508112000", "1,0xa,0xb,6,1,1,1508112001"], day)
    other = line_table(spark, "b.csv", ["1,0xa,null,7,1,1,", "broken"], day)
    again = line_table(spark, "a.csv", ["1,0xa,0xb,8,1,1,1509494400"], day + dt.timedelta(days=3))
    assert typed_store.read_transactions(spark, store).count() == 0
    for landed, new in ((first, 1), (first.unionByName(other), 1), (first.unionByName(other).unionByName(again), 1), (first.unionByName(other).unionByName(again), 0)):
        assert typed_store.refresh(landed, store) == new
        expected = parse_transactions(landed)
        got = typed_store.read_transactions(spark, store).select(*expected.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert forks.fork_daily_gas_price(typed_store.read_transactions(spark, store)).count() == 0


def test_lines_stay_where_they_are_read_on_their_way_to_the_typed_table(spark, tmp_path, monkeypatch):
    landed = line_table(spark, "a.csv", ["1,0xa,0xb,5,1,1,1508112000"])
    threshold, plans = "spark.sql.autoBroadcastJoinThreshold", []
    write = typed_store.write_table
    monkeypatch.setattr(typed_store, "write_table", lambda rows, *where: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, *where)))
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with lines too large to be sent to every task
    try:
        assert typed_store.refresh(landed, str(tmp_path)) == 1
        more = landed.unionByName(line_table(spark, "b.csv", ["2,0xa,0xb,5,1,1,1508112000"]))
        assert typed_store.refresh(more, str(tmp_path)) == 1
    finally:
        spark.conf.set(threshold, before)
    assert len(plans) == 2 and not any("Exchange hashpartitioning" in plan for plan in plans), plans
