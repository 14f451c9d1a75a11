"""Adding columns from a lookup table without losing or repeating a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS
from ledgerlens.session import checkpoint_dir


def lookup(rows: DataFrame, table: DataFrame, key: str, max_broadcast: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``rows`` with the other columns of ``table``, NULL where ``key`` has no entry.

    ``table`` has one row for each ``key``.  A table of bounded size is
    broadcast.  For a larger one both sides are shuffled: Spark would otherwise
    trust its estimate of the size, which is far too small for parsed lines, and
    gather the table on the driver.  Rows without a key are dealt out freely, and
    adaptive execution splits the rows of a busy key over tasks.
    """
    checkpoint_dir(rows.sparkSession)
    known = table.where(F.col(key).isNotNull()).checkpoint()
    if known.count() <= max_broadcast:
        return rows.join(F.broadcast(known), key, "left")
    deal = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    return rows.withColumn("_deal", deal).join(known.withColumn("_deal", F.xxhash64(key)).hint("merge"), [key, "_deal"], "left").drop("_deal")
