"""Broadcasting a join side only behind an exact size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

# Largest number of rows shipped to every executor as a broadcast side.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` ready to join, broadcast only when it has at most ``max_rows`` rows.

    ``df`` is computed once, into the checkpoint folder, and its values never
    leave Spark.  Past the bound the join shuffles both sides.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def anti_join_in_blocks(
    df: DataFrame, listed: DataFrame, keys: Sequence[str], max_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not ``listed``, without shuffling ``df``.

    ``listed`` is cut by a hash of its keys into blocks of about ``max_rows``,
    each broadcast on its own, so a list of any length works the same way.
    """
    checkpoint_dir(df.sparkSession)
    kept = listed.select(*keys).distinct().checkpoint()
    blocks = -(-kept.count() // max_rows)
    for block in range(blocks):
        part = kept.where(F.pmod(F.xxhash64(*keys), F.lit(blocks)) == block)
        df = df.join(F.broadcast(part), list(keys), "left_anti")
    return df
