"""Data-quality reports over the landed line tables and their typed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import field, split_fields, stripped
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.sources.parse import (
    BLOCK_FIELDS,
    BLOCK_HEADER,
    CONTRACT_FIELDS,
    CONTRACT_HEADER,
    TRANSACTION_FIELDS,
    TRANSACTION_HEADER,
    block_cells,
    contract_cells,
    split_lines,
    transaction_cells,
)

# Per source folder: expected field count, first field of the header line,
# the typed cells and which of them are numeric.
SOURCES: dict[str, tuple[int, str, Callable[[Column], list[Column]], list[str]]] = {
    "transactions": (
        TRANSACTION_FIELDS, TRANSACTION_HEADER, transaction_cells,
        ["block_number", "value", "gas", "gas_price", "block_timestamp"],
    ),
    "blocks": (
        BLOCK_FIELDS, BLOCK_HEADER, block_cells,
        ["number", "difficulty", "size", "gas_limit", "gas_used", "timestamp", "transaction_count"],
    ),
    "contracts": (CONTRACT_FIELDS, CONTRACT_HEADER, contract_cells, ["block_number"]),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_width_profile(current: dict[str, DataFrame]) -> DataFrame:
    """Lines per (source, field count); ``expected`` marks the format's width.

    ``current`` maps ``transactions``, ``blocks`` and ``contracts`` to their
    current lines (latest landing of each file).
    """
    parts = []
    for source, lines in current.items():
        width = SOURCES[source][0]
        n = F.size(split_fields("line"))
        parts.append(
            lines.groupBy(n.cast("int").alias("fields"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(source).alias("source"), "fields", "lines", (F.col("fields") == width).alias("expected"))
        )
    return _union(parts)


def line_reasons(source: str, lines: DataFrame) -> DataFrame:
    """Each current line with the first rejection reason that applies, NULL for a good line.

    ``width`` - wrong field count; ``header`` - the header line; ``bad_number``
    - some numeric cell does not parse.
    """
    width, header, cells, numeric = SOURCES[source]
    with_f = split_lines(lines, "src_file", "line_no", "line")
    typed = with_f.select("src_file", "line_no", "line", "f", *cells(F.col("f"), F.col("numbers")))
    bad = F.lit(False)
    for c in numeric:
        bad = bad | F.col(c).isNull()
    reason = (
        F.when(F.size("f") != width, F.lit("width"))
        .when(stripped(field(F.col("f"), 0)) == header, F.lit("header"))
        .when(bad, F.lit("bad_number"))
    )
    return typed.select("src_file", "line_no", "line", F.size("f").alias("fields"), reason.alias("reason"))


def rejected_lines_report(current: dict[str, DataFrame]) -> DataFrame:
    """Rejected or nulled lines per (source, reason): ``lines`` and distinct ``files``."""
    parts = [
        line_reasons(source, lines).where(F.col("reason").isNotNull())
        .groupBy(F.lit(source).alias("source"), "reason", "src_file")
        .agg(F.count(F.lit(1)).alias("c"))
        for source, lines in current.items()
    ]
    return _union(parts).groupBy("source", "reason").agg(
        F.sum("c").alias("lines"), F.count(F.lit(1)).alias("files")
    )


def redelivered_files(all_lines: DataFrame) -> DataFrame:
    """Files that landed more than once, and whether every landing holds the same lines.

    ``all_lines`` holds every landing of every file.  The landing list is
    aggregated first; only lines of files with several landings go on to the
    per-line comparison.
    """
    per_file = (
        all_lines.groupBy("src_file", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("landings") >= 2)
    )
    multi = bounded_broadcast(per_file)
    per_line = (
        all_lines.join(multi.select("src_file", "landings"), "src_file", "left_semi")
        .groupBy("src_file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("line") == F.max("line")).alias("same"),
        )
    )
    agree = (
        per_line.join(multi.select("src_file", "landings"), "src_file")
        .groupBy("src_file")
        .agg(F.bool_and((F.col("copies") == F.col("landings")) & F.col("same")).alias("identical"))
    )
    return multi.join(agree, "src_file", "left").select(
        "src_file", "landings", "first_landed_at", "last_landed_at",
        F.coalesce(F.col("identical"), F.lit(True)).alias("identical"),
    )


def late_files(
    latest: dict[str, DataFrame], typed: dict[str, DataFrame], max_delay_days: float = 7
) -> DataFrame:
    """Files whose current landing came more than ``max_delay_days`` after their newest block.

    ``latest`` maps a source to its latest landings (``src_file, landed_at``)
    and ``typed`` to its typed rows with the block time in ``_t``.
    """
    parts = []
    for source, rows in typed.items():
        newest = rows.where(F.col("_t").isNotNull()).groupBy("src_file").agg(F.max("_t").alias("newest"))
        parts.append(newest.join(latest[source], "src_file"))
    joined = _union(parts)
    delay = (F.unix_micros("landed_at").cast("double") / 1e6 - F.col("newest")) / 86400.0
    return joined.select(
        "src_file",
        "landed_at",
        F.timestamp_seconds("newest").alias("newest_block_time"),
        delay.alias("delay_days"),
    ).where(F.col("delay_days") > F.lit(float(max_delay_days)))


def duplicate_transaction_lines(current_tx_lines: DataFrame) -> DataFrame:
    """Transaction line texts occurring more than once among current lines, headers excluded."""
    f = split_fields("line")
    body = current_tx_lines.where(
        (F.size(f) == TRANSACTION_FIELDS) & (stripped(field(f, 0)) != TRANSACTION_HEADER)
    )
    per_file = body.groupBy("line", "src_file").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def address_case_conflicts(tx: DataFrame) -> DataFrame:
    """Addresses spelled in more than one letter case: ``folded, spellings, occurrences``."""
    occ = tx.select(F.explode(F.array("from_address", "to_address")).alias("a")).where(F.col("a").isNotNull())
    per_spelling = occ.groupBy(F.translate("a", _UPPER, _LOWER).alias("folded"), "a").agg(
        F.count(F.lit(1)).alias("c")
    )
    return (
        per_spelling.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("c").alias("occurrences"))
        .where(F.col("spellings") >= 2)
    )


def timestamp_block_mismatch(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transaction rows whose block exists but carries none of the row's timestamp.

    Block rows are reduced to one row per number with its earliest timestamp
    and the (small) set of its distinct timestamps, so one join decides.
    """
    per_block = (
        blocks.where(F.col("number").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.col("number").alias("block_number"))
        .agg(F.min("timestamp").alias("block_time"), F.collect_set("timestamp").alias("_ts"))
    )
    rows = tx.where(F.col("block_number").isNotNull() & F.col("block_timestamp").isNotNull())
    return (
        rows.join(per_block, "block_number")
        .where(~F.array_contains("_ts", F.col("block_timestamp")))
        .select("src_file", "line_no", "block_number", "block_timestamp", "block_time")
    )


def block_numbers(blocks: DataFrame) -> DataFrame:
    """Distinct non-NULL block numbers, as ``block_number``."""
    return blocks.where(F.col("number").isNotNull()).select(F.col("number").alias("block_number")).distinct()


def transactions_without_block(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transaction rows pointing at a block number missing from the block export."""
    return (
        tx.where(F.col("block_number").isNotNull())
        .join(block_numbers(blocks), "block_number", "left_anti")
        .select("src_file", "line_no", "block_number", "block_timestamp")
    )


def block_tx_count_reconciliation(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Blocks whose stated transaction count differs from the transaction rows found for them."""
    stated = (
        blocks.where(F.col("number").isNotNull() & F.col("transaction_count").isNotNull())
        .select("number", F.col("transaction_count").alias("reported"))
        .distinct()
    )
    found = (
        tx.where(F.col("block_number").isNotNull())
        .groupBy(F.col("block_number").alias("number"))
        .agg(F.count(F.lit(1)).alias("found"))
    )
    return (
        stated.join(found, "number", "left")
        .select("number", "reported", F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("found"))
        .where(F.col("found") != F.col("reported"))
    )


__all__ = [
    "line_width_profile",
    "line_reasons",
    "rejected_lines_report",
    "redelivered_files",
    "late_files",
    "duplicate_transaction_lines",
    "address_case_conflicts",
    "timestamp_block_mismatch",
    "transactions_without_block",
    "block_tx_count_reconciliation",
]
