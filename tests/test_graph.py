"""Graph jobs against brute-force computations on a small made-up graph."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.operators import graph
from ledgerlens.sources.parse import parse_transactions
from tests.ledger import line_table

# A made-up transfer graph: two clusters, a self-transfer, a dangling node,
# a repeated edge, a creation without recipient and an isolated self-loop.
EDGES = [
    ("0xa", "0xb"), ("0xb", "0xc"), ("0xc", "0xa"), ("0xc", "0xd"), ("0xa", "0xb"),
    ("0xe", "0xf"), ("0xf", "0xg"), ("0xg", "0xg"), ("0xh", "0xh"),
]


def _tx(spark):
    lines = [f"1,{a},{b},5,1,1,100" for a, b in EDGES] + ["1,0xz,null,5,1,1,100"]
    return parse_transactions(line_table(spark, "transactions/g.csv", lines))


def test_component_search_keeps_each_link_once(spark):
    star = spark.createDataFrame([(f"n{i}", "m") for i in range(5)], "a string, b string")
    links = graph._small_star(graph._large_star(star))
    assert sorted(map(tuple, links.collect())) == [(f"n{i}", "m") for i in range(5)]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(60)], "a string, b string")
    nodes = spark.createDataFrame([(f"n{i:03}",) for i in range(62)], "node string")
    got = dict(map(tuple, graph.connected_components(nodes, chain).collect()))
    assert got == {f"n{i:03}": "n000" for i in range(61)} | {"n061": "n061"}


def test_behavior_clusters_cover_every_address(spark):
    from ledgerlens.plans import behavior
    from ledgerlens.sources.parse import parse_contracts

    tx = _tx(spark)
    con = parse_contracts(line_table(spark, "contracts/g.csv", ["0xb,true,false,1,x"]))
    got = behavior.address_behavior_clusters(tx, con, k=2).collect()
    legs_addresses = {a for a, b in EDGES} | {b for a, b in EDGES}
    assert {r.address for r in got} == legs_addresses
    assert {r.cluster for r in got} <= {0, 1}
    assert [r.is_contract for r in got if r.address == "0xb"] == [1.0]


def test_features_count_counterparties_and_days_exactly(spark):
    from ledgerlens.plans.behavior import address_features

    lines = [f"1,hub,a{i},5,1,1,{1500000000 + i % 700 * 86400}" for i in range(3000)]
    tx = parse_transactions(line_table(spark, "t.csv", [*lines, *lines[:10]]))
    hub = address_features(tx, spark.createDataFrame([], "address string")).where("address = 'hub'").first()
    assert round(math.expm1(hub["log_counterparties"])) == 3000 and round(math.expm1(hub["log_active_days"])) == 700
    assert round(math.expm1(hub["log_legs_out"])) == 3010 and hub["log_legs_in"] == 0


def test_passable_edges_have_a_way_in_and_out(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 1), (6, 7)], "sender int, recipient int")
    assert {(r.sender, r.recipient) for r in graph.passable(edges).collect()} == {(1, 2), (2, 3), (3, 1)}
