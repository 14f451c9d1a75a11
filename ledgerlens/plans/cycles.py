"""Transfers that come back: money sent on by one or two others within a day.

Values are similar if one band holds them all.  A band reaches from ``x`` to
``x * (1 + tolerance)``; the next starts half a band higher, so values at most
half as far apart always share one.

A cycle runs through two or three different addresses in time order.  Listing
every combination of transfers would grow with the product of what each
address does, so each transfer that starts a cycle is listed once, with its
earliest return.

* Round trips between two addresses: the next transfer the other way, by a
  running value over the transfers of the pair.
* Three hops: rings of three addresses are found first, without their
  transfers.  They are searched from the least connected of their addresses, so
  a busy one is never a place where paths cross.  Then the earliest chain of
  transfers around each ring is taken from running values as well.

Both work on the band and the day, and thus in many small groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import SECONDS_PER_DAY
from ledgerlens.operators.graph import passable
from ledgerlens.operators.legs import real_transfers
from ledgerlens.session import checkpoint_dir

DEFAULT_TOLERANCE = 0.05
_ORDER = ["block_timestamp", "src_file", "line_no"]
_CELL = ["band", "day"]


def _banded(tx: DataFrame, tolerance: float) -> DataFrame:
    """Timed transfers between two addresses, for each band and day on which a cycle with them may start.

    Bands and days are left out where the sender receives nothing or the
    recipient sends nothing, so no cycle can pass.  That is found out on hashes
    alone: a collision keeps a row too many and never loses one.
    """
    timed = tx.where(real_transfers(tx) & F.col("block_timestamp").isNotNull() & (F.col("from_address") != F.col("to_address")))
    band = F.floor(F.log(F.col("value").cast("double")) / F.lit(math.log1p(tolerance) / 2)).cast("int")
    day = F.floor(F.col("block_timestamp") / SECONDS_PER_DAY).cast("int")
    rows = timed.select(*_ORDER, F.col("from_address").alias("a"), F.col("to_address").alias("b"), "value", band.alias("_band"), day.alias("_day"))
    rows = rows.withColumn("_own", F.xxhash64("a", "b", "_band", "_day"))
    shifts = [(b, d) for b in (0, 1) for d in (0, 1)]
    at = [((F.col("_band") - b).alias("band"), (F.col("_day") - d).alias("day")) for b, d in shifts]

    ends = F.array(*[F.struct(F.lit(1 << i).alias("cell"), F.xxhash64("a", *at[i]).alias("sender"), F.xxhash64("b", *at[i]).alias("recipient")) for i in range(len(at))])
    open_cells = passable(rows.select("_own", F.inline(ends))).groupBy("_own").agg(F.bit_or("cell").alias("_open"))

    cells = F.array(*[F.struct(*at[i], F.lit(d == 0).alias("starts"), F.lit(1 << i).alias("_cell")) for i, (_, d) in enumerate(shifts)])
    found = rows.join(open_cells, "_own").select(*_ORDER, "a", "b", "value", "_open", F.inline(cells))
    return found.where(F.col("_open").bitwiseAND(F.col("_cell")) != 0).drop("_open", "_cell").checkpoint()


def _next(group: list[str], hop: Column, value: Column) -> Column:
    """``value`` of the earliest later row of ``group`` for which ``hop`` holds.

    Rows are walked backwards, so each is read once.
    """
    later = Window.partitionBy(*group).orderBy(*[F.desc(c) for c in _ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.when(hop, value), ignorenulls=True).over(later)


def _transfer(**more: Column) -> Column:
    named = [F.col("block_timestamp").alias("at"), F.col("src_file").alias("file"), F.col("line_no").alias("line"), F.col("a").alias("sender"), F.col("value").alias("value")]
    return F.struct(*named, *[c.alias(n) for n, c in more.items()])


def _pairs(banded: DataFrame) -> DataFrame:
    """Each starting transfer with the next one that the recipient sends back."""
    paired = banded.select("*", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"), (F.col("a") < F.col("b")).alias("up"))
    group = ["low", "high", *_CELL]
    back = F.when(F.col("up"), _next(group, ~F.col("up"), _transfer())).otherwise(_next(group, F.col("up"), _transfer()))
    found = paired.withColumn("last", back).where("starts and last is not null")
    return found.select(_transfer().alias("first"), F.array("last").alias("rest"))


def _rings(edges: DataFrame) -> DataFrame:
    """Rings ``x -> y -> z -> x`` of the distinct ``edges`` of each cell, once each.

    ``x`` is the least connected address of the ring, then the smallest.
    """
    ends = edges.select(*_CELL, F.explode(F.array("a", "b")).alias("node"))
    degrees = ends.groupBy(*_CELL, "node").agg(F.count("*").alias("degree")).checkpoint()
    place = lambda end: degrees.select(*_CELL, F.col("node").alias(end), F.struct("degree", "node").alias(f"place_{end}"))
    placed = edges.join(place("a"), [*_CELL, "a"]).join(place("b"), [*_CELL, "b"]).checkpoint()
    out = placed.where("place_a < place_b").select(*_CELL, F.col("a").alias("x"), F.col("b").alias("y"))
    into = placed.where("place_b < place_a").select(*_CELL, F.col("b").alias("x"), F.col("a").alias("z"))
    closing = edges.select(*_CELL, F.col("a").alias("y"), F.col("b").alias("z"))
    return out.join(into, [*_CELL, "x"]).where("y != z").join(closing, [*_CELL, "y", "z"], "left_semi")


def _triples(banded: DataFrame) -> DataFrame:
    """Each starting transfer with the earliest two that lead on and back around one ring."""
    rings = _rings(banded.select(*_CELL, "a", "b").distinct().checkpoint())
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.col(a).alias("a"), F.col(b).alias("b")) for i, (a, b) in enumerate(("xy", "yz", "zx"))])
    ring = F.struct("x", "y", "z").alias("ring")
    walked = banded.join(rings.select(*_CELL, ring, F.inline(sides)), [*_CELL, "a", "b"])
    group = ["ring", *_CELL]

    def onward(value: Column) -> Column:
        nexts = [_next(group, F.col("side") == (side + 1) % 3, value) for side in range(3)]
        return F.when(F.col("side") == 0, nexts[0]).when(F.col("side") == 1, nexts[1]).otherwise(nexts[2])

    second = walked.withColumn("then", onward(_transfer()))
    third = second.withColumn("chain", onward(_transfer(then=F.col("then")))).where("starts and chain.then is not null")
    return third.select(_transfer().alias("first"), F.array(F.col("chain").dropFields("then"), F.col("chain.then")).alias("rest"))


def transfer_cycles(tx: DataFrame, max_hops: int = 3, tolerance: float = DEFAULT_TOLERANCE, within_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Transfers of which a similar value is back at the sender within a day.

    One row for each transfer that starts such a cycle, with its earliest
    return, then the one with fewest hops: ``src_file, line_no`` of the
    transfer, ``address`` (its sender), ``hops``, ``path`` (the senders in
    order), ``value, returned_value, started_at, seconds`` and ``transfers``
    (file and line of each).  Transfers at the same time count in the order of
    their lines.  ``within_seconds`` can be a day at most.
    """
    if max_hops not in (2, 3) or not 0 < within_seconds <= SECONDS_PER_DAY:
        raise ValueError("cycles have 2 or 3 hops and last a day at most")
    checkpoint_dir(tx.sparkSession)
    banded = _banded(tx, tolerance)
    found = _pairs(banded)
    if max_hops == 3:
        found = found.unionByName(_triples(banded))
    last = F.element_at("rest", -1)
    timed = found.where(last["at"] - F.col("first.at") <= within_seconds)
    best = timed.groupBy("first").agg(F.min(F.struct(last["at"].alias("at"), F.size("rest").alias("n"), last["file"].alias("file"), last["line"].alias("line"), F.col("rest"))).alias("best"))
    way = F.concat(F.array("first"), F.col("best.rest"))
    listed = best.select("first", "best", way.alias("way"))
    return listed.select(
        F.col("first.file").alias("src_file"),
        F.col("first.line").alias("line_no"),
        F.col("first.sender").alias("address"),
        F.size("way").alias("hops"),
        F.col("way.sender").alias("path"),
        F.col("first.value").alias("value"),
        F.element_at("way", -1)["value"].alias("returned_value"),
        F.col("first.at").alias("started_at"),
        (F.col("best.at") - F.col("first.at")).alias("seconds"),
        F.transform("way", lambda t: F.struct(t["file"].alias("src_file"), t["line"].alias("line_no"))).alias("transfers"),
    )
