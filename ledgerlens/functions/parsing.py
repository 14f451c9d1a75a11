"""Strict parsing of comma-separated export cells.

Export files carry no quoting and no escaping: a line is split at every comma
and empty pieces are kept.  A numeric cell counts only when, after removing
surrounding white space (blanks, tabs, carriage returns and other control
characters), it is an optional sign followed by ASCII digits.  ``1e3``,
``1.0``, ``NaN`` and empty cells are NULL, and so is any number that does not
fit its type.  Numbers are parsed with Spark's ANSI ``try_cast`` so they stay
in generated code; amounts get extra byte checks because a decimal cast alone
would accept ``1.5`` or non-ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around cells: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Every other ASCII control character, listed one by one, as Java looks up such a
# set much faster than ranges.
STRAY_CONTROLS = "[" + "".join(f"\\x{i:02x}" for i in [*range(32), 127] if chr(i) not in WHITESPACE) + "]"

# Smallest and largest epoch seconds of the years 1 to 9999, UTC.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

AMOUNT_TYPE = "decimal(38,0)"


def split_fields(line: Column | str) -> Column:
    """Split a line at every comma, keeping empty pieces (an empty line is one piece)."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def field(fields: Column, pos: int) -> Column:
    """The piece at 0-based ``pos``, NULL when the line is shorter."""
    return F.get(fields, pos)


def stripped(cell: Column) -> Column:
    """The cell without surrounding ASCII white space."""
    return F.trim(cell, F.lit(WHITESPACE))


def has_stray_controls(text: Column | str) -> Column:
    """Whether a text holds control characters other than white space."""
    return F.rlike(F.col(text) if isinstance(text, str) else text, F.lit(STRAY_CONTROLS))


def with_marked_controls(text: Column | str) -> Column:
    """The text with a letter in place of stray control characters, so that no number can hide behind them."""
    return F.regexp_replace(text, STRAY_CONTROLS, "x")


def parse_integer(cell: Column) -> Column:
    """Parse a signed ASCII integer cell as ``bigint``; NULL when it does not parse or fit.

    ``try_cast`` to an integral type follows ANSI rules: it accepts an
    optional sign and ASCII digits, and returns NULL for fractions, exponents,
    other digits and overflow.  It also drops white space and control
    characters at both ends, so the latter must have been marked before.
    """
    return cell.try_cast("bigint")


def parse_amount(cell: Column) -> Column:
    """Parse an integer amount in wei as ``decimal(38,0)``; NULL beyond 38 digits.

    A decimal cast would also accept ``1.5`` (rounded), ``1e3`` and non-ASCII
    digits, so those are ruled out first with cheap byte checks: no ``.``, no
    exponent marker and only single-byte characters.  Control characters must
    have been marked before.
    """
    plain = ~cell.contains(".") & ~cell.contains("e") & ~cell.contains("E") & (F.length(cell) == F.octet_length(cell))
    return F.when(plain, cell.try_cast(AMOUNT_TYPE))


def parse_epoch(cell: Column) -> Column:
    """Parse epoch seconds; NULL outside the years 1 to 9999."""
    value = parse_integer(cell)
    return F.when(value.between(MIN_EPOCH, MAX_EPOCH), value)


def strict_integer(cell: Column) -> Column:
    """:func:`parse_integer` for a cell that may hold control characters."""
    return parse_integer(with_marked_controls(cell))


def strict_amount(cell: Column) -> Column:
    """:func:`parse_amount` for a cell that may hold control characters."""
    return parse_amount(with_marked_controls(cell))


def strict_flag(cell: Column) -> Column:
    """``true`` / ``false`` in any letter case, else NULL."""
    text = F.lower(stripped(cell))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def null_text(cell: Column, marker: str = "null") -> Column:
    """The cell verbatim, or NULL when it is exactly ``marker``."""
    return F.when(cell != F.lit(marker), cell)
