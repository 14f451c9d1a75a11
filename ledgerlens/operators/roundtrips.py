"""Round-trip counting over time-ordered transfer legs, tolerant of hot addresses.

An address's legs are walked in time order with two flags, IN and OUT, both
clear.  Before each leg, if both flags are set, one round trip is counted and
both are cleared; then the leg's own flag is set.  So a pairing completed by
the last leg is not counted.

Closed form.  Call a leg *changed* when its direction differs from the
previous leg's (the first leg is not changed).  A leg completes a pairing
exactly when it is changed and its distance to the latest unchanged leg at
or before it (its *anchor*) is odd: inside a run of direction changes the
1st, 3rd, 5th... changes complete pairings.  A completion is counted when a
later leg follows it.

Skew.  One address can hold a large share of all legs, and a single window
partition per address would sort all of them in one task.  The legs are
therefore cut into time buckets per address.  A first window, partitioned by
(address, bucket), computes every quantity that does not depend on earlier
buckets; a bucket summary (a handful of numbers) carries the rest.  A second
window over the summaries, partitioned by address, stitches the buckets
together: it supplies the leg offset, the direction of the previous bucket's
last leg and the latest anchor before the bucket.  Only the summaries, one
row per (address, bucket), meet in one task per address.  The bucket width
does not change the result.  Legs without a timestamp have no time range to be
cut by; they are cut by what orders them next: sender, recipient and the size
of the value (their ``slot``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.legs import IN, OUT

# Default bucket width in seconds: one hour of legs per window partition.
DEFAULT_BUCKET_SECONDS = 3600

# Bucket of legs without a timestamp; they sort after every timed leg.
NULL_TIME_BUCKET = 1 << 62


def leg_order() -> list[Column]:
    """Chronological leg order: timestamp (NULL last), sender, recipient, value, inbound first."""
    return [
        F.asc_nulls_last("block_timestamp"),
        F.asc("from_address"),
        F.asc("to_address"),
        F.asc("value"),
        F.asc("direction"),
    ]


def round_trips(
    legs: DataFrame,
    keys: Sequence[str] = ("address",),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Round trips and flows per group of legs.

    ``legs`` are rows of :func:`ledgerlens.operators.legs.transfer_legs`
    (``address, direction, counterparty, value, block_timestamp``) plus any
    other ``keys`` columns.  Returns one row per key with ``round_trips``, ``received``,
    ``sent``, ``legs_in`` and ``legs_out``.
    """
    keys = list(keys)
    ts = F.col("block_timestamp")
    inbound = F.col("direction") == IN
    staged = legs.select(
        *keys,
        "block_timestamp",
        F.when(inbound, F.col("counterparty")).otherwise(F.col("address")).alias("from_address"),
        F.when(inbound, F.col("address")).otherwise(F.col("counterparty")).alias("to_address"),
        "value",
        "direction",
        F.coalesce(F.floor(ts / bucket_seconds), F.lit(NULL_TIME_BUCKET)).alias("bucket"),
        (F.col("direction") == OUT).cast("int").alias("d"),
    )
    digits = F.col("value").cast("string")
    slot = F.struct("from_address", "to_address", F.length(digits).alias("digits"), F.substring(digits, 1, 3).alias("first"))
    staged = staged.withColumn("slot", F.when(F.col("block_timestamp").isNull(), slot))
    cut = ["bucket", "slot"]

    # Pass 1: within (keys, bucket), in leg order.
    w = Window.partitionBy(*keys, *cut).orderBy(*leg_order())
    rn = F.row_number().over(w)
    prev_d = F.lag("d").over(w)
    local = staged.select(
        *keys, *cut, "d", "value", rn.alias("rn"), (prev_d.isNotNull() & (prev_d != F.col("d"))).alias("chg")
    )
    # Unchanged legs after the first; the first leg's status depends on the previous bucket.
    local = local.withColumn("nc_pos", F.when((F.col("rn") > 1) & ~F.col("chg"), F.col("rn")))
    w_rn = Window.partitionBy(*keys, *cut).orderBy("rn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumn("anchor", F.max("nc_pos").over(w_rn))
    completes_locally = F.col("anchor").isNotNull() & F.col("chg") & (F.pmod(F.col("rn") - F.col("anchor"), F.lit(2)) == 1)

    summary = local.groupBy(*keys, *cut).agg(
        F.count(F.lit(1)).alias("m"),
        F.count_if(F.col("anchor").isNull()).alias("prefix_len"),
        F.min_by("d", "rn").alias("first_d"),
        F.max_by("d", "rn").alias("last_d"),
        F.count_if(completes_locally).alias("local_done"),
        F.max_by(completes_locally, "rn").alias("last_local_done"),
        F.max("nc_pos").alias("last_nc"),
        F.sum(F.when(F.col("d") == 0, F.col("value"))).alias("received"),
        F.sum(F.when(F.col("d") == 1, F.col("value"))).alias("sent"),
        F.count_if(F.col("d") == 0).alias("legs_in"),
        F.count_if(F.col("d") == 1).alias("legs_out"),
    )

    # Pass 2: stitch the bucket summaries of each key in bucket order.
    wb = Window.partitionBy(*keys).orderBy(*cut)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    s = summary.select(
        "*",
        F.coalesce(F.sum("m").over(before), F.lit(0)).alias("p"),
        F.lag("last_d").over(wb).alias("prev_last_d"),
        F.lead("bucket").over(wb).isNull().alias("is_last"),
    )
    s = s.withColumn("first_chg", F.col("prev_last_d").isNotNull() & (F.col("prev_last_d") != F.col("first_d")))
    own_anchor = (
        F.when(F.col("last_nc").isNotNull(), F.col("p") + F.col("last_nc"))
        .when(~F.col("first_chg"), F.col("p") + 1)
    )
    s = s.withColumn("own_anchor", own_anchor)
    s = s.withColumn("anchor_in", F.max("own_anchor").over(before))
    # Parity of the first leg's distance to the incoming anchor (only used when it changed).
    odd_first = F.pmod(F.col("p") + 1 - F.col("anchor_in"), F.lit(2)) == 1
    plen = F.col("prefix_len")
    prefix_done = (
        F.when(~F.col("first_chg"), F.floor(plen / 2))
        .when(odd_first, F.floor((plen + 1) / 2))
        .otherwise(F.floor(plen / 2))
    )
    m = F.col("m")
    last_in_prefix_done = (
        F.when(~F.col("first_chg"), (m >= 2) & (F.pmod(m, F.lit(2)) == 0))
        .when(odd_first, F.pmod(m, F.lit(2)) == 1)
        .otherwise(F.pmod(m, F.lit(2)) == 0)
    )
    last_done = F.when(m > plen, F.col("last_local_done")).otherwise(last_in_prefix_done)
    s = s.select(
        *keys,
        (prefix_done + F.col("local_done")
         - F.when(F.col("is_last") & last_done, F.lit(1)).otherwise(F.lit(0))).alias("done"),
        "received",
        "sent",
        "legs_in",
        "legs_out",
    )
    zero = F.lit(0).cast("decimal(38,0)")
    return s.groupBy(*keys).agg(
        F.sum("done").cast("bigint").alias("round_trips"),
        F.coalesce(F.sum("received"), zero).alias("received"),
        F.coalesce(F.sum("sent"), zero).alias("sent"),
        F.sum("legs_in").cast("bigint").alias("legs_in"),
        F.sum("legs_out").cast("bigint").alias("legs_out"),
    )


__all__ = ["round_trips", "leg_order", "DEFAULT_BUCKET_SECONDS"]
