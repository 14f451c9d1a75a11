"""Landings, state folders and numbers at their limits."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.functions.numeric import floor_div
from ledgerlens.functions.parsing import strict_amount, strict_integer
from ledgerlens.plans.wash import within_band
from ledgerlens.session import work_dir
from ledgerlens.sources.landing import current_lines
from ledgerlens.streaming import incremental


@pytest.fixture
def new_york():
    """A time zone in which an hour of 2018-11-04 comes twice."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def _lines(spark, landings):
    """Three made-up transaction lines for each ``(file, epoch second)``."""
    rows = [(f, i, at, f"1,a,b,5,1,1,{1500000000 + i}") for f, at in landings for i in range(1, 4)]
    table = spark.createDataFrame(rows, "src_file string, line_no bigint, at bigint, line string")
    return table.select("src_file", "line_no", F.timestamp_seconds("at").alias("landed_at"), "line")


def test_files_of_a_repeated_hour_keep_their_lines(spark, new_york, tmp_path):
    lines = _lines(spark, [("a", 1541313000), ("b", 1541309400), ("b", 1541316600)])
    kept = {(r["src_file"], r["at"]): r["count"] for r in current_lines(lines).groupBy("src_file", F.unix_seconds("landed_at").alias("at")).count().collect()}
    assert kept == {("a", 1541313000): 3, ("b", 1541316600): 3}
    counts = incremental.stream_monthly_transaction_count(spark, lines, str(tmp_path), batch_landings=1)
    assert [r["tx_count"] for r in counts.collect()] == [6]


def test_replaced_landings_go_in_any_number_of_blocks(spark):
    lines = _lines(spark, [(f, at) for f in "abcdefgh" for at in (100, 200, 300)])
    assert current_lines(lines, max_broadcast_files=3).select(F.unix_seconds("landed_at")).distinct().collect() == [(300,)]


def test_no_landings_give_an_empty_table(spark, tmp_path):
    lines = _lines(spark, [("a", 100)]).where("false")
    assert incremental.stream_address_flows(spark, lines, str(tmp_path / "flows")).collect() == []
    assert incremental.contract_registry_merge(spark, lines, str(tmp_path / "registry")).collect() == []


def test_state_folders_are_stable_and_unique(spark):
    assert jobs._folder_key("/x/a_b") != jobs._folder_key("/x/a/b")
    session_folder = spark.sparkContext.getCheckpointDir().rpartition("/")[2]
    assert session_folder not in work_dir(spark, "job")


def test_control_characters_are_not_numbers(spark):
    cells = ["5\x00", "\x015", "5\x7f", " 5\r", "+5", "-7", "", "1.0"]
    table = spark.createDataFrame([(c,) for c in cells], "c string").select(strict_integer(F.col("c")), strict_amount(F.col("c")))
    assert [tuple(r) for r in table.collect()] == [(n, n) for n in (None, None, None, 5, 5, -7, None, None)]


def test_band_and_floor_hold_for_very_large_amounts(spark):
    big = 10**37
    pairs = [(big, big), (big + big // 20, big), (big + big // 20 - 1, big), (big - big // 20, big), (105, 100), (104, 100), (95, 100), (96, 100), (0, 0)]
    rows = spark.createDataFrame([(str(r), str(s)) for r, s in pairs], "r string, s string").selectExpr("cast(r as decimal(38,0)) r", "cast(s as decimal(38,0)) s")
    for tolerance, share in (("0.05", (1, 20)), ("0.15", (3, 20))):
        got = [r[0] for r in rows.select(within_band(F.col("r"), F.col("s"), float(tolerance))).collect()]
        assert got == [abs(r - s) * share[1] < s * share[0] for r, s in pairs]
    means = rows.select(floor_div(F.col("r"), F.lit(2))).collect()
    assert float(means[0][0]) == pytest.approx(big / 2) and means[5][0] == 52
