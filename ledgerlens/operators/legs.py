"""Transfer legs: each real transfer seen from both of its addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IN = "in"
OUT = "out"


def real_transfers(tx: DataFrame) -> Column:
    """A transfer moves value: a positive amount and a recipient."""
    return (F.col("value") > 0) & F.col("to_address").isNotNull()


def transfer_legs(tx: DataFrame, *extra: str) -> DataFrame:
    """Two legs per real transfer, from a single scan.

    Columns: ``src_file, line_no, address, direction, counterparty, value,
    block_timestamp`` plus ``extra``.  The inbound leg belongs to the
    recipient, the outbound leg to the sender; a self-transfer gives its
    address both.
    """
    frm, to = F.col("from_address"), F.col("to_address")
    legs = F.array(
        F.struct(to.alias("address"), F.lit(IN).alias("direction"), frm.alias("counterparty")),
        F.struct(frm.alias("address"), F.lit(OUT).alias("direction"), to.alias("counterparty")),
    )
    return tx.where(real_transfers(tx)).select(
        "src_file", "line_no", F.inline(legs), "value", "block_timestamp", *extra
    )
