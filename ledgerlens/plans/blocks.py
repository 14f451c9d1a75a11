"""Block production: miners, block times and difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_mean, exact_sum
from ledgerlens.functions.time import utc_month
from ledgerlens.operators.ordered import with_previous
from ledgerlens.operators.topk import top_k

# Block numbers per bucket when walking blocks in number order.
NUMBER_BUCKET = 100_000


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners whose non-empty blocks add up to the most bytes: ``rank, miner, total_size``.

    Blocks of size 0 drop out; negative sizes stay.  Repeated lines count each time.
    """
    totals = (
        blocks.where(F.col("size").isNotNull() & (F.col("size") != 0))
        .groupBy("miner")
        .agg(F.sum("size").alias("total_size"))
    )
    return top_k(totals, [F.desc("total_size"), F.asc_nulls_last("miner")], k)


def top_miners_by_blocks(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners with the most distinct block numbers: ``rank, miner, blocks, total_size``."""
    triples = blocks.where(F.col("number").isNotNull()).select("miner", "number", "size").distinct()
    per_block = triples.groupBy("miner", "number").agg(F.sum("size").alias("s"))
    per_miner = per_block.groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total_size")
    )
    return top_k(per_miner, [F.desc("blocks"), F.asc_nulls_last("miner")], k)


def distinct_blocks(blocks: DataFrame, *tie_breakers: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per block number: the row with the smallest timestamp, then ``tie_breakers``.

    Rows need a number and a timestamp.  Returns ``number, timestamp`` and ``keep`` columns.
    """
    order = ["timestamp", *tie_breakers]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep if c not in order]))
    return (
        blocks.where(F.col("number").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("number")
        .agg(best.alias("_b"))
        .select("number", "_b.timestamp", *[F.col("_b")[c].alias(c) for c in keep if c != "timestamp"])
    )


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    """Distinct blocks per (UTC month, miner) and the miner's share of the month's blocks."""
    per_block = distinct_blocks(blocks, "miner", keep=("miner",))
    counts = per_block.groupBy(utc_month("timestamp").alias("month"), "miner").agg(
        F.count(F.lit(1)).alias("blocks")
    )
    month_total = F.sum("blocks").over(Window.partitionBy("month"))
    return counts.select("month", "miner", "blocks", (F.col("blocks") / month_total).alias("share"))


def _steps(blocks: DataFrame) -> DataFrame:
    per_number = (
        blocks.where(F.col("number").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("number")
        .agg(F.min("timestamp").alias("timestamp"))
    )
    bucket = F.floor(F.col("number") / NUMBER_BUCKET)
    return with_previous(per_number, [], "number", bucket, ["timestamp"]).where(F.col("prev_number").isNotNull())


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Mean seconds per block by month, from gaps between consecutive block numbers present."""
    steps = _steps(blocks)
    return steps.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("steps"),
        (F.sum(F.col("timestamp") - F.col("prev_timestamp")).cast("double")
         / F.sum(F.col("number") - F.col("prev_number")).cast("double")).alias("avg_block_seconds"),
    )


def block_time_order_violations(blocks: DataFrame) -> DataFrame:
    """Blocks whose timestamp is earlier than that of the preceding block number present."""
    return _steps(blocks).where(F.col("timestamp") < F.col("prev_timestamp")).select(
        "number", "timestamp", "prev_number", "prev_timestamp"
    )


def monthly_block_difficulty(blocks: DataFrame) -> DataFrame:
    """Monthly block count and mean difficulty and size over distinct block numbers."""
    per_block = distinct_blocks(blocks, "src_file", "line_no", keep=("difficulty", "size"))
    agg = per_block.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("difficulty").alias("sd"),
        F.count("difficulty").alias("nd"),
        exact_sum("size").alias("ss"),
        F.count("size").alias("ns"),
    )
    return agg.select(
        "month",
        "blocks",
        F.when(F.col("nd") > 0, exact_mean(F.col("sd"), F.col("nd"))).alias("avg_difficulty"),
        F.when(F.col("ns") > 0, exact_mean(F.col("ss"), F.col("ns"))).alias("avg_size"),
    )
