"""Deterministic top-k with a 1-based rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must end with a unique key so ties are broken the same way on
    every run.  ``orderBy().limit()`` plans as a per-partition top-k followed
    by a single merge of at most ``k`` rows per partition, never a full sort;
    the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])
