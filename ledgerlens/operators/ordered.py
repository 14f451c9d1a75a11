"""Previous-row lookups over a global order, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key).orderBy(t)`` sorts every row of
a key in one task, and ``Window.orderBy(t)`` with no key sorts the whole
table in one task.  Here rows are also cut into buckets that follow the
order (a time or number range).  ``lag`` runs within each (key, bucket); the
first row of a bucket takes its predecessor from a summary of earlier
buckets, one row per (key, bucket), stitched with a second, small window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for ``c`` in ``[order, *carry]``: the previous row's values per key.

    ``order`` must be unique within each key and ``bucket`` must not decrease
    as ``order`` grows.  The first row of each key gets NULLs.
    """
    keys = list(keys)
    cols = [order, *carry]
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    local = staged.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.col(order))
    summary = staged.groupBy(*keys, "_bucket").agg(last.alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carried = summary.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = local.join(carried, [*keys, "_bucket"], "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in cols
        ],
    )
    return out


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` per key in ``order`` (rows up to the current one).

    Same bucketing as :func:`with_previous`: a local running maximum within
    each (key, bucket) and the maximum of all earlier buckets, taken from a
    small per-bucket summary.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local_max", F.max(value).over(w))
    summary = staged.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "_bucket", F.max("_bmax").over(wb).alias("_carry"))
    joined = local.join(carried, [*keys, "_bucket"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("_local_max"), F.col("_carry")).alias(out),
    )
