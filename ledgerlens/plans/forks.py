"""Activity around a protocol fork.

The fork month is the UTC month holding ``fork_date``.  Time filters compare
raw epoch seconds with constant bounds, so they stay simple range predicates
that a typed, month-partitioned table can prune on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_mean, exact_sum
from ledgerlens.functions.time import SECONDS_PER_DAY, epoch_of, month_bounds, utc_day
from ledgerlens.operators.topk import top_k

FORK_DATE = "2017-10-16"


def _in_range(start: int, end: int) -> F.Column:
    ts = F.col("block_timestamp")
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def _within(tx: DataFrame, start: int, end: int) -> DataFrame:
    """Rows with ``start <= block_timestamp < end``.

    On an ingested table partitioned by ``month`` the same bounds also
    restrict the month column, so only the months involved are read.
    """
    rows = tx.where(_in_range(start, end))
    if "month" in tx.columns:
        first = _dt.date(1970, 1, 1) + _dt.timedelta(days=start // SECONDS_PER_DAY)
        last = _dt.date(1970, 1, 1) + _dt.timedelta(days=(end - 1) // SECONDS_PER_DAY)
        rows = rows.where(F.col("month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1))))
    return rows


def fork_daily_gas_price(tx: DataFrame, fork_date: str = FORK_DATE) -> DataFrame:
    """Mean gas price per UTC day of the fork month: ``day, avg_gas_price`` (unsorted)."""
    start, end = month_bounds(fork_date)
    return (
        _within(tx, start, end).where(F.col("gas_price").isNotNull())
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(exact_mean(exact_sum("gas_price"), F.count(F.lit(1))).alias("avg_gas_price"))
    )


def _window(fork_date: str, days: int | None, before: bool) -> tuple[int, int]:
    if days is None:
        return month_bounds(fork_date)
    fork = epoch_of(fork_date)
    span = days * SECONDS_PER_DAY
    return (fork - span, fork) if before else (fork, fork + span)


def _ranked_means(tx: DataFrame, key: str, start: int, end: int, k: int) -> DataFrame:
    means = (
        _within(tx, start, end).where(F.col("value").isNotNull())
        .groupBy(F.col(key).alias("address"))
        .agg(exact_mean(F.sum("value"), F.count(F.lit(1))).alias("avg_value"))
    )
    return top_k(means, [F.desc("avg_value"), F.asc_nulls_last("address")], k)


def fork_top_senders(tx: DataFrame, fork_date: str = FORK_DATE, days: int | None = None, k: int = 10) -> DataFrame:
    """Senders with the highest mean value sent before the fork: ``rank, address, avg_value``.

    ``days=None`` ranks the whole fork month; ``days=n`` the ``n`` days before the fork day.
    """
    start, end = _window(fork_date, days, before=True)
    return _ranked_means(tx, "from_address", start, end, k)


def fork_top_receivers(tx: DataFrame, fork_date: str = FORK_DATE, days: int | None = None, k: int = 10) -> DataFrame:
    """Recipients with the highest mean value received after the fork: ``rank, address, avg_value``.

    ``days=None`` ranks the whole fork month; ``days=n`` the fork day and the
    ``n - 1`` days after it.  Contract creations (no recipient) form one group
    with a NULL address.
    """
    start, end = _window(fork_date, days, before=False)
    return _ranked_means(tx, "to_address", start, end, k)


def fork_gas_impact(tx: DataFrame, fork_date: str = FORK_DATE) -> DataFrame:
    """Mean gas price in the fork month before and from the fork day: ``period, tx_count, avg_gas_price``."""
    start, end = month_bounds(fork_date)
    fork = epoch_of(fork_date)
    period = F.when(F.col("block_timestamp") < F.lit(fork), F.lit("before")).otherwise(F.lit("after"))
    return (
        _within(tx, start, end).where(F.col("gas_price").isNotNull())
        .groupBy(period.alias("period"))
        .agg(F.count(F.lit(1)).alias("tx_count"), exact_sum("gas_price").alias("_s"))
        .select("period", "tx_count", exact_mean(F.col("_s"), F.col("tx_count")).alias("avg_gas_price"))
    )


__all__ = [
    "FORK_DATE",
    "fork_daily_gas_price",
    "fork_top_senders",
    "fork_top_receivers",
    "fork_gas_impact",
]
