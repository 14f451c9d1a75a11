"""Groups of addresses that pass value round among themselves within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_day
from ledgerlens.operators.graph import passable, strong_components
from ledgerlens.operators.legs import real_transfers
from ledgerlens.plans.wash import DEFAULT_TOLERANCE, within_band
from ledgerlens.session import checkpoint_dir


def closed_transfer_groups(tx: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Members of groups that end each UTC day about where they began.

    Two addresses are in one group if value went from each to the other that
    day, over any others and in any order of time.  ``received`` and ``sent``
    count transfers within the group; a group is listed if both are within
    ``tolerance`` for every member.  One row a day and member: ``day, address,
    group_id`` (the smallest member), ``group_size, received, sent``.
    """
    checkpoint_dir(tx.sparkSession)
    timed = tx.where(real_transfers(tx) & F.col("block_timestamp").isNotNull() & (F.col("from_address") != F.col("to_address")))
    rows = timed.select(utc_day("block_timestamp").alias("day"), F.col("from_address").alias("a"), F.col("to_address").alias("b"), "value")
    rows = rows.withColumn("_own", F.xxhash64("day", "a", "b"))
    # Most transfers lead nowhere that day.  They are sorted out by hashes alone; a collision keeps a row too many and never loses one.
    ways = rows.select("_own", F.xxhash64("day", "a").alias("sender"), F.xxhash64("day", "b").alias("recipient")).distinct().checkpoint()
    flows = rows.join(passable(passable(ways)).select("_own"), "_own", "left_semi").groupBy("day", "a", "b").agg(F.sum("value").alias("value")).checkpoint()
    groups = strong_components(flows.select("day", "a", "b"), "day")
    of = lambda end: groups.select("day", F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    inside = flows.join(of("a"), ["day", "a"]).join(of("b"), ["day", "b"]).where("group_a = group_b")
    zero = F.lit(0).cast("decimal(38,0)")
    sides = F.array(
        F.struct(F.col("b").alias("address"), F.col("value").alias("received"), zero.alias("sent")),
        F.struct(F.col("a").alias("address"), zero.alias("received"), F.col("value").alias("sent")),
    )
    members = inside.select("day", F.col("group_a").alias("group_id"), F.inline(sides)).groupBy("day", "group_id", "address").agg(F.sum("received").alias("received"), F.sum("sent").alias("sent")).checkpoint()
    even = members.groupBy("day", "group_id").agg(F.count("*").alias("group_size"), F.every(within_band(F.col("received"), F.col("sent"), tolerance)).alias("even"))
    return members.join(even.where("even"), ["day", "group_id"]).select("day", "address", "group_id", "group_size", "received", "sent")
