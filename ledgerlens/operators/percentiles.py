"""Exact nearest-rank percentiles without gathering a group's values.

Rows are first reduced to (group, value, count) with partial aggregation, so
repeated values collapse before any shuffle.  A window over each group's
distinct values, in value order, gives cumulative counts; the q-percentile is
the smallest value whose cumulative count reaches ``q * n``.  Only distinct
values of one group meet in a task, never the group's raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """One row per group: ``keys``, ``n`` and one column per named quantile.

    The q-percentile is the smallest value ``v`` such that at least ``q * n``
    of the group's rows have a value ``<= v``; the comparison is done in
    integers, so ``q = 0.9`` is exact.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    cum = counted.select(
        *keys, value, F.sum("_c").over(w_run).alias("_cum"), F.sum("_c").over(w_all).alias("_n")
    )
    aggs = [F.first("_n").alias("n")]
    for name, q in quantiles.items():
        frac = Fraction(str(q))
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)
