"""Which receipts an address spends, first in first out.

Everything an address receives is laid end to end on one line, each receipt
(lot) covering as much of it as its value.  What the address sends is taken
off the same line from the start, so a sent transfer covers a stretch too, and
the lots under it are those it draws on.

A transfer may send more than is left; the excess is lost and must not move
later stretches.  With the running difference of received and sent, all that
was lost so far is the depth of its lowest point below zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import AMOUNT_TYPE
from ledgerlens.operators.chunks import range_chunks, so_far, with_earlier_chunks
from ledgerlens.operators.legs import real_transfers

_ORDER = ["block_timestamp", "sent", "src_file", "line_no"]


def _zero() -> Column:
    return F.lit(0).cast(AMOUNT_TYPE)


def _stretches(tx: DataFrame) -> DataFrame:
    """Lots and sent transfers of each address with the stretch ``start`` to ``end`` they cover."""
    timed = tx.where(real_transfers(tx) & F.col("block_timestamp").isNotNull() & (F.col("from_address") != F.col("to_address")))
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(False).alias("sent")),
        F.struct(F.col("from_address").alias("address"), F.lit(True).alias("sent")),
    )
    legs = range_chunks(timed.select("src_file", "line_no", "block_timestamp", "value", F.inline(sides)), ["address", *_ORDER])
    here = so_far("address", _ORDER)
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    received, sent = F.when(F.col("sent"), _zero()).otherwise(F.col("value")), F.when(F.col("sent"), F.col("value")).otherwise(_zero())
    summed = legs.select("*", F.sum(received).over(here).alias("in_sum"), F.sum(sent).over(here).alias("out_sum"))
    balance = F.col("in_sum") - F.col("out_sum")
    lowest = summed.withColumn("lowest", F.min(balance).over(before))

    def carry(summaries: DataFrame, earlier: WindowSpec) -> DataFrame:
        sums = summaries.select("*", *[F.sum(f"_{c}").over(earlier).alias(f"{c}_before") for c in ("in", "out")])
        start = F.coalesce("in_before", _zero()) - F.coalesce("out_before", _zero())
        return sums.withColumn("lowest_before", F.min(start + F.col("_lowest")).over(earlier).cast(AMOUNT_TYPE))

    summary = [F.max("in_sum").alias("_in"), F.max("out_sum").alias("_out"), F.min(balance).alias("_lowest")]
    placed = with_earlier_chunks(lowest, "address", summary, carry)
    in_before, out_before = F.coalesce("in_before", _zero()), F.coalesce("out_before", _zero())
    # All of this as it stood before the current row.
    lost = -F.least(_zero(), F.coalesce("lowest_before", _zero()), F.coalesce(in_before - out_before + F.col("lowest"), _zero()))
    gone = out_before + F.col("out_sum") - F.col("value") - lost
    left = in_before + F.col("in_sum") - gone
    start = F.when(F.col("sent"), gone).otherwise(in_before + F.col("in_sum") - F.col("value"))
    length = F.when(F.col("sent"), F.least("value", left)).otherwise(F.col("value"))
    covered = placed.select("address", "sent", "src_file", "line_no", "block_timestamp", start.cast(AMOUNT_TYPE).alias("start"), length.cast(AMOUNT_TYPE).alias("length"))
    return covered.where("length > 0").withColumn("end", (F.col("start") + F.col("length")).cast(AMOUNT_TYPE)).drop("length")


def transfer_lots(tx: DataFrame) -> DataFrame:
    """One row for each sent transfer and lot it draws on.

    ``sent_file, sent_line`` and ``lot_file, lot_line`` name the two source
    lines, ``amount`` is the value drawn and ``held_seconds`` the time between
    them.  Each address's transfers are taken in time order, at equal times
    receipts first, then by file and line.  Transfers of an address to itself,
    without value, time or recipient do not count; fees are ignored.
    """
    order = ["start", "sent"]
    points = range_chunks(_stretches(tx), ["address", *order])
    here = so_far("address", order)
    item = F.struct("src_file", "line_no", "block_timestamp", "end")
    last = {"lot": F.when(~F.col("sent"), item), "draw": F.when(F.col("sent"), item)}
    # Lots and draws leave no gaps, so each point starts a piece that ends where the first of the two does.
    open_now = points.select("address", "_chunk", "start", *[F.last(v, ignorenulls=True).over(here).alias(k) for k, v in last.items()])

    def carry(summaries: DataFrame, earlier: WindowSpec) -> DataFrame:
        return summaries.select("*", *[F.last(f"_{k}", ignorenulls=True).over(earlier).alias(f"{k}_before") for k in last])

    # Of one chunk, the lot and draw that reach furthest are its last.
    summary = [F.max_by(k, F.col(f"{k}.end")).alias(f"_{k}") for k in last]
    known = with_earlier_chunks(open_now, "address", summary, carry)
    pieces = known.select("address", "start", *[F.coalesce(k, f"{k}_before").alias(k) for k in last])
    amount = (F.least("lot.end", "draw.end") - F.col("start")).cast(AMOUNT_TYPE)
    return pieces.withColumn("amount", amount).where("lot is not null and draw is not null and amount > 0").select(
        F.col("draw.src_file").alias("sent_file"),
        F.col("draw.line_no").alias("sent_line"),
        F.col("lot.src_file").alias("lot_file"),
        F.col("lot.line_no").alias("lot_line"),
        "address",
        "amount",
        (F.col("draw.block_timestamp") - F.col("lot.block_timestamp")).alias("held_seconds"),
    )
