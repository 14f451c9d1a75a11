"""Running values over the ordered rows of each key, however many rows one key has.

The whole table is cut into ranges of its order (chunks), so a busy key
spreads over many of them.  Windows run within each key and chunk.  What a
chunk needs from earlier ones comes from a summary with one row for each key
and chunk; only keys that cross a border need it, and at most two keys do so
in any chunk, which bounds what is broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

CHUNK = "_chunk"


def range_chunks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_chunk``, which never falls as ``order`` (the key first) rises; computed once.

    The rows are kept as Parquet in the shared checkpoint folder: neighbours in
    the order are alike, so they take far less room than a checkpoint.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/chunks-{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *order).withColumn(CHUNK, F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def so_far(key: str, order: Sequence[str]) -> WindowSpec:
    """The rows of the same key and chunk up to the current one."""
    return Window.partitionBy(key, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_earlier_chunks(rows: DataFrame, key: str, summary: Sequence[Column], carry: Callable[[DataFrame, WindowSpec], DataFrame]) -> DataFrame:
    """Add what ``carry`` makes of the summaries of earlier chunks of the same key; NULL in a key's first chunk.

    ``carry`` gets the summaries and a window over all earlier chunks of a key,
    and returns them with the columns to add.  Only rows of keys that cross a
    border are summarised, so the others are not shuffled for it.
    """
    spread = rows.groupBy(key).agg(F.min(CHUNK).alias("_first"), F.max(CHUNK).alias("_last")).where("_first < _last").select(key)
    summaries = rows.join(F.broadcast(spread), key, "left_semi").groupBy(key, CHUNK).agg(*summary)
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = carry(summaries, earlier).drop(*[c for c in summaries.columns if c not in (key, CHUNK)])
    return rows.join(F.broadcast(carried), [key, CHUNK], "left")
