"""Running totals over groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_starts(df: DataFrame, rows: int, group: str, order: Sequence[str], values: Mapping[str, str]) -> DataFrame:
    """Add, for each ``out: value`` of ``values``, the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are dealt by a hash of ``order`` into about ``sqrt(rows)`` buckets, so
    a group that holds most of the table is still summed in many tasks; a
    second sum over the bucket totals gives each bucket its start.  The order
    is arbitrary but the same on every run; only rows equal in all of
    ``order`` may swap places.  ``rows`` is the table's size and ``group``
    must not be NULL.
    """
    buckets = max(1, math.isqrt(rows))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(group, "_bucket").agg(*[F.sum(v).alias(f"_total_{o}") for o, v in values.items()])
    starts = totals.select(group, "_bucket", *[F.coalesce(F.sum(f"_total_{o}").over(before), F.lit(0)).alias(f"_start_{o}") for o in values])
    local = dealt.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_local_{o}") for o, v in values.items()])
    return local.join(starts, [group, "_bucket"]).select(
        *df.columns, *[(F.col(f"_local_{o}") + F.col(f"_start_{o}")).alias(o) for o in values]
    )
