"""Contracts: the most used contracts, creation over time and transaction share.

Recipient totals are always aggregated before they meet the contract list,
so the busiest contract is one row by the time it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_month
from ledgerlens.operators.topk import top_k


def _recipient_totals(tx: DataFrame) -> DataFrame:
    return (
        tx.where(F.col("value").isNotNull() & F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.sum("value").alias("total_value"))
    )


def contract_addresses(contracts: DataFrame) -> DataFrame:
    """Distinct contract addresses, exact text."""
    return contracts.select("address").distinct()


def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contract rows whose address received the most value: ``rank, address, total_value``.

    Every contract row matching a recipient is a candidate, so a contract
    listed twice can take two places with the same total.
    """
    cands = _recipient_totals(tx).join(contracts.select("address"), "address")
    return top_k(cands, [F.desc("total_value"), F.asc("address")], k)


def top_contracts_distinct(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`top_contracts_by_value`, with each contract address listed once."""
    cands = _recipient_totals(tx).join(contract_addresses(contracts), "address", "left_semi")
    return top_k(cands, [F.desc("total_value"), F.asc("address")], k)


def top_contracts_by_tx_count(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contract addresses that received the most transactions: ``rank, address, tx_count, total_value``.

    Any value counts; contracts without transactions are candidates with a count of 0.
    """
    per_to = (
        tx.where(F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("total_value"))
    )
    cands = contract_addresses(contracts).join(per_to, "address", "left").select(
        "address",
        F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce(F.col("total_value"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
    )
    return top_k(cands, [F.desc("tx_count"), F.asc("address")], k)


def contracts_created_monthly(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts created per UTC month of their creating block: ``month, contracts, erc20``.

    A contract address is created at the earliest timestamp of any block row
    matching any of its block numbers; addresses without such a block drop out.
    """
    block_time = (
        blocks.where(F.col("number").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.col("number").alias("block_number"))
        .agg(F.min("timestamp").alias("block_time"))
    )
    per_pair = (
        contracts.where(F.col("block_number").isNotNull())
        .groupBy("address", "block_number")
        .agg(F.max(F.coalesce(F.col("is_erc20"), F.lit(False)).cast("int")).alias("erc20"))
    )
    per_address = (
        per_pair.join(block_time, "block_number", "left")
        .groupBy("address")
        .agg(F.min("block_time").alias("created"), F.max("erc20").alias("erc20"))
        .where(F.col("created").isNotNull())
    )
    return per_address.groupBy(utc_month("created").alias("month")).agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("erc20").cast("bigint").alias("erc20")
    )


def contract_tx_share_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: transactions, those sent to known contracts, creations and the contract share.

    Rows are first counted per (month, recipient), which collapses the
    busiest recipients before the join with the contract list.
    """
    per_to = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month("block_timestamp").alias("month"), F.col("to_address").alias("address"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    known = contract_addresses(contracts).withColumn("is_contract", F.lit(True))
    flagged = per_to.join(known, "address", "left")
    agg = flagged.groupBy("month").agg(
        F.sum("c").alias("tx_count"),
        F.coalesce(F.sum(F.when(F.col("is_contract"), F.col("c"))), F.lit(0)).cast("bigint").alias("contract_tx_count"),
        F.coalesce(F.sum(F.when(F.col("address").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("creations"),
    )
    return agg.select(
        "month",
        "tx_count",
        "contract_tx_count",
        "creations",
        (F.col("contract_tx_count") / F.col("tx_count")).alias("share"),
    )


def contracts_without_block(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contract (address, block_number) pairs whose block is missing from the block export."""
    numbers = blocks.where(F.col("number").isNotNull()).select(F.col("number").alias("block_number")).distinct()
    return (
        contracts.where(F.col("block_number").isNotNull())
        .groupBy("address", "block_number")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(numbers, "block_number", "left_anti")
        .select("address", "block_number", "rows")
    )
