"""Wash-trading screens: transfer legs, address flows and round trips.

A suspect is an address that often both sent and received, and whose
lifetime receipts lie strictly within a tolerance band around what it sent.
Round trips are counted over each address's legs in time order (see
``ledgerlens.operators.roundtrips``).
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_year
from ledgerlens.operators.legs import IN, OUT, transfer_legs
from ledgerlens.operators.roundtrips import DEFAULT_BUCKET_SECONDS, round_trips
from ledgerlens.operators.topk import top_k

DEFAULT_TOLERANCE = 0.05
DEFAULT_MIN_ROUND_TRIPS = 11


def address_flows(tx: DataFrame) -> DataFrame:
    """Lifetime ``received``, ``sent``, ``legs_in`` and ``legs_out`` per address over real transfers."""
    legs = transfer_legs(tx)
    zero = F.lit(0).cast("decimal(38,0)")
    return legs.groupBy("address").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == IN, F.col("value"))), zero).alias("received"),
        F.coalesce(F.sum(F.when(F.col("direction") == OUT, F.col("value"))), zero).alias("sent"),
        F.count_if(F.col("direction") == IN).alias("legs_in"),
        F.count_if(F.col("direction") == OUT).alias("legs_out"),
    )


def round_trip_counts(tx: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Completed in-and-out pairings per address: ``address, round_trips``."""
    return round_trips(transfer_legs(tx), ["address"], bucket_seconds).select("address", "round_trips")


# Amounts are compared as multiples of this and a rest, so that no product leaves 38 digits.
_BASE = 10**20


def _scaled(amount: Column, factor: int) -> Column:
    """``amount * factor`` as a struct of multiples of the base and the rest, which compares like the product."""
    base = F.lit(Decimal(_BASE)).cast("decimal(21,0)")

    def multiples(value: Column) -> Column:
        # ``div`` returns a 64-bit number, large enough for a quotient of 18 digits but not for its product.
        return F.call_function("div", value - value % base, base).cast("decimal(18,0)")

    rest = (amount % base).cast("decimal(20,0)") * F.lit(Decimal(factor)).cast("decimal(9,0)")
    high = multiples(amount) * F.lit(Decimal(factor)).cast("decimal(9,0)") + multiples(rest)
    return F.struct(high.cast("decimal(29,0)").alias("high"), (rest % base).cast("decimal(20,0)").alias("low"))


def within_band(received: Column, sent: Column, tolerance: float) -> Column:
    """``(1 - t) * sent < received < (1 + t) * sent``, strictly and exactly for all amounts of up to 38 digits."""
    t = Fraction(str(tolerance))
    # Not ``abs``: changing the sign of a decimal rounds it to 34 digits.
    difference = F.greatest(received, sent) - F.least(received, sent)
    return _scaled(difference, t.denominator) < _scaled(sent, t.numerator)


def _suspects(flows: DataFrame, tolerance: float, min_round_trips: int) -> DataFrame:
    return flows.where(
        (F.col("round_trips") >= min_round_trips) & within_band(F.col("received"), F.col("sent"), tolerance)
    )


def wash_trading_suspects(
    tx: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    min_round_trips: int = DEFAULT_MIN_ROUND_TRIPS,
    k: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The ``k`` addresses with most round trips among those that pass the band: ``rank, address, round_trips``."""
    flows = round_trips(transfer_legs(tx), ["address"], bucket_seconds)
    return top_k(
        _suspects(flows, tolerance, min_round_trips).select("address", "round_trips"),
        [F.desc("round_trips"), F.asc("address")],
        k,
    )


def wash_trading_by_period(
    tx: DataFrame,
    tolerance: float = DEFAULT_TOLERANCE,
    min_round_trips: int = DEFAULT_MIN_ROUND_TRIPS,
    k: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Suspects computed separately within each UTC year: ``year, rank, address, round_trips``."""
    timed = tx.where(F.col("block_timestamp").isNotNull())
    legs = transfer_legs(timed).withColumn("year", utc_year("block_timestamp"))
    flows = round_trips(legs, ["year", "address"], bucket_seconds)
    cands = _suspects(flows, tolerance, min_round_trips)
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("round_trips"), F.asc("address")))
    return (
        cands.select("year", "address", "round_trips", rank.alias("rank"))
        .where(F.col("rank") <= k)
        .select("year", "rank", "address", "round_trips")
    )


def self_transfers(tx: DataFrame) -> DataFrame:
    """Transfers of each address to itself: ``address, transfers, total_value, first_seen, last_seen``."""
    return (
        tx.where(F.col("value").isNotNull() & (F.col("from_address") == F.col("to_address")))
        .groupBy(F.col("from_address").alias("address"))
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("value").alias("total_value"),
            F.min("block_timestamp").alias("first_seen"),
            F.max("block_timestamp").alias("last_seen"),
        )
    )
