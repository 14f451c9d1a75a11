"""One wide transaction table with the details of its blocks and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS
from ledgerlens.operators.lookup import lookup


def enriched_transactions(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, max_broadcast: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every row of ``tx`` once, with its block's ``miner, difficulty, block_gas_used, block_time`` and its recipient's contract flags.

    Of repeated blocks the first line counts.  ``is_contract`` tells whether the
    recipient is a listed contract; its token flags are true if any of its
    lines says so, else false if any says that, else NULL.
    """
    details = F.struct("src_file", "line_no", "miner", "difficulty", F.col("gas_used").alias("block_gas_used"), F.col("timestamp").alias("block_time"))
    first = blocks.groupBy(F.col("number").alias("block_number")).agg(F.min_by(details, F.struct("src_file", "line_no")).alias("b"))
    by_block = first.select("block_number", "b.miner", "b.difficulty", "b.block_gas_used", "b.block_time")
    # The largest of true, false and NULL is the flag wanted.
    flags = contracts.groupBy(F.col("address").alias("to_address")).agg(F.lit(True).alias("_listed"), F.max("is_erc20").alias("is_erc20"), F.max("is_erc721").alias("is_erc721"))
    wide = lookup(lookup(tx, by_block, "block_number", max_broadcast), flags, "to_address", max_broadcast)
    return wide.select(
        *tx.columns, "miner", "difficulty", "block_gas_used", "block_time", F.coalesce("_listed", F.lit(False)).alias("is_contract"), "is_erc20", "is_erc721"
    )
