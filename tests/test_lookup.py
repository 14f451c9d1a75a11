"""Lookups keep every row once, whatever the size of the table."""

from __future__ import annotations

import pytest

from ledgerlens.operators.lookup import lookup


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_rows_are_kept_once(spark, max_broadcast):
    rows = spark.createDataFrame([(i, "hot" if i % 2 else None if i % 4 else f"k{i}") for i in range(200)], "id int, key string")
    table = spark.createDataFrame([("hot", 1), ("k4", 2), ("unused", 3), (None, 4)], "key string, found int")
    got = sorted((r["id"], r["found"]) for r in lookup(rows, table, "key", max_broadcast).collect())
    assert [g[0] for g in got] == list(range(200))
    assert all(found == (1 if i % 2 else 2 if i == 4 else None) for i, found in got)


def test_large_tables_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, key string")
    table = spark.createDataFrame([("a", 1)], "key string, found int")
    lookup(rows, table, "key", 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
