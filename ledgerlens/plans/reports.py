"""Text forms of the results, in the plain text layouts the batch reports print or write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import day_label, month_label, month_name, us_date, utc_day, year_text


def miner_report_lines(top_miners: DataFrame) -> DataFrame:
    """``miner,total_size`` per ranked miner: ``rank, line``."""
    return top_miners.select("rank", F.concat_ws(",", "miner", F.col("total_size").cast("string")).alias("line"))


def contract_report_lines(top_contracts: DataFrame) -> DataFrame:
    """``address: total_value`` per ranked contract, the amount in plain digits: ``rank, line``."""
    return top_contracts.select(
        "rank", F.concat(F.col("address"), F.lit(": "), F.col("total_value").cast("string")).alias("line")
    )


def wash_suspect_report_lines(suspects: DataFrame) -> DataFrame:
    """``rank<TAB>"address,round_trips"`` per suspect: ``rank, line``."""
    return suspects.select(
        "rank",
        F.concat(
            F.col("rank").cast("string"), F.lit('\t"'), F.col("address"), F.lit(","),
            F.col("round_trips").cast("string"), F.lit('"'),
        ).alias("line"),
    )


def ranked_mean_line() -> Column:
    """``address,mean`` of a ranked list of means, ``null`` for rows without an address."""
    return F.concat_ws(",", F.coalesce("address", F.lit("null")), F.col("avg_value").cast("string"))


def key_value_export(monthly_counts: DataFrame) -> DataFrame:
    """Monthly counts as ``["Month", "YYYY"]<TAB>count`` lines: ``month, line``."""
    key = F.concat(F.lit('["'), month_name("month"), F.lit('", "'), year_text("month"), F.lit('"]'))
    return monthly_counts.select(
        "month", F.concat(key, F.lit("\t"), F.col("tx_count").cast("string")).alias("line")
    )


def date_labels(tx: DataFrame) -> DataFrame:
    """The report date labels of every UTC day with transactions."""
    days = tx.where(F.col("block_timestamp").isNotNull()).select(utc_day("block_timestamp").alias("day")).distinct()
    return days.select(
        "day",
        month_name("day").alias("month_name"),
        year_text("day").alias("year"),
        day_label("day").alias("day_label"),
        month_label("day").alias("month_label"),
        us_date("day").alias("us_date"),
    )
