"""Typed rows from landed export lines.

Each parser keeps the latest landing of every file, splits each line at every
comma (keeping empty pieces), drops lines whose field count is wrong and
returns one typed row per remaining line.  Header lines and repeated lines
stay: a header's numeric cells are NULL, so every analysis drops it through
the columns it needs, and a repeated line counts as often as it occurs.
Cells that do not parse become NULL instead of failing the job, which lets
each analysis decide which columns it requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import (
    field,
    has_stray_controls,
    null_text,
    parse_amount,
    parse_epoch,
    parse_integer,
    split_fields,
    strict_flag,
    stripped,
    with_marked_controls,
)
from ledgerlens.sources.landing import current_lines

# Field counts of the three export formats.
TRANSACTION_FIELDS = 7
BLOCK_FIELDS = 9
CONTRACT_FIELDS = 5

# First-field text of each format's header line.
TRANSACTION_HEADER = "block_number"
BLOCK_HEADER = "number"
CONTRACT_HEADER = "address"

TRANSACTION_COLUMNS = [
    "src_file", "line_no", "block_number", "from_address", "to_address",
    "value", "gas", "gas_price", "block_timestamp",
]
BLOCK_COLUMNS = [
    "src_file", "line_no", "number", "hash", "miner", "difficulty", "size",
    "gas_limit", "gas_used", "timestamp", "transaction_count",
]
CONTRACT_COLUMNS = [
    "src_file", "line_no", "address", "is_erc20", "is_erc721", "block_number",
    "block_timestamp",
]


def split_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """The fields of each line: ``f`` as they are, ``numbers`` with stray control characters marked.

    Both are the same array but for the rare lines with such characters.
    """
    checked = lines.select(*keep, F.col("line").alias("_line"), has_stray_controls("line").alias("_stray"))
    numbers = split_fields(F.when(F.col("_stray"), with_marked_controls("_line")).otherwise(F.col("_line")))
    split = checked.select(*keep, "_line", "_stray", numbers.alias("numbers"))
    return split.select(*keep, F.when(F.col("_stray"), split_fields("_line")).otherwise(F.col("numbers")).alias("f"), "numbers")


def typed_lines(lines: DataFrame, width: int, cells, *keep: str) -> DataFrame:
    """Typed cells of lines with exactly ``width`` fields, each line split and parsed once.

    The cells are produced by an ``inline`` generator over the split line.
    Predicates on typed columns cannot be pushed below a generator, so a
    later filter such as ``block_timestamp IS NOT NULL`` is applied to the
    parsed row instead of being inlined into the scan, where it would parse
    the line a second time.
    """
    split = split_lines(lines, *keep)
    row = F.struct(F.size("f").alias("_width"), *cells(F.col("f"), F.col("numbers")))
    return (
        split.select(*keep, F.inline(F.array(row)))
        .where(F.col("_width") == width)
        .drop("_width")
    )


def transaction_cells(f: Column, numbers: Column) -> list[Column]:
    """Typed transaction columns from the fields of a 7-field line."""
    return [
        parse_integer(field(numbers, 0)).alias("block_number"),
        field(f, 1).alias("from_address"),
        null_text(field(f, 2)).alias("to_address"),
        parse_amount(field(numbers, 3)).alias("value"),
        parse_integer(field(numbers, 4)).alias("gas"),
        parse_integer(field(numbers, 5)).alias("gas_price"),
        parse_epoch(field(numbers, 6)).alias("block_timestamp"),
    ]


def block_cells(f: Column, numbers: Column) -> list[Column]:
    """Typed block columns from the fields of a 9-field line."""
    return [
        parse_integer(field(numbers, 0)).alias("number"),
        field(f, 1).alias("hash"),
        field(f, 2).alias("miner"),
        parse_amount(field(numbers, 3)).alias("difficulty"),
        parse_integer(field(numbers, 4)).alias("size"),
        parse_integer(field(numbers, 5)).alias("gas_limit"),
        parse_integer(field(numbers, 6)).alias("gas_used"),
        parse_epoch(field(numbers, 7)).alias("timestamp"),
        parse_integer(field(numbers, 8)).alias("transaction_count"),
    ]


def contract_cells(f: Column, numbers: Column) -> list[Column]:
    """Typed contract columns from the fields of a 5-field line."""
    return [
        field(f, 0).alias("address"),
        strict_flag(field(f, 1)).alias("is_erc20"),
        strict_flag(field(f, 2)).alias("is_erc721"),
        parse_integer(field(numbers, 3)).alias("block_number"),
        stripped(field(f, 4)).alias("block_timestamp"),
    ]


def transactions_from_lines(lines: DataFrame) -> DataFrame:
    """Typed transaction rows from lines that are already current."""
    return typed_lines(lines, TRANSACTION_FIELDS, transaction_cells, "src_file", "line_no")


def blocks_from_lines(lines: DataFrame) -> DataFrame:
    """Typed block rows from lines that are already current."""
    return typed_lines(lines, BLOCK_FIELDS, block_cells, "src_file", "line_no")


def contracts_from_lines(lines: DataFrame) -> DataFrame:
    """Typed contract rows from lines that are already current."""
    return typed_lines(lines, CONTRACT_FIELDS, contract_cells, "src_file", "line_no")


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Typed transactions of the latest landing of each file.

    Columns: ``src_file, line_no, block_number, from_address, to_address,
    value decimal(38,0), gas, gas_price, block_timestamp``.  ``to_address``
    text ``null`` becomes SQL NULL; addresses are otherwise kept verbatim.
    """
    return transactions_from_lines(current_lines(lines))


def parse_blocks(lines: DataFrame) -> DataFrame:
    """Typed blocks of the latest landing of each file."""
    return blocks_from_lines(current_lines(lines))


def parse_contracts(lines: DataFrame) -> DataFrame:
    """Typed contracts of the latest landing of each file."""
    return contracts_from_lines(current_lines(lines))
