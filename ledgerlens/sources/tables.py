"""Typed tables of one export folder, parsed on demand."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.landing import BLOCKS, CONTRACTS, TRANSACTIONS, current_lines, latest_landings, read_lines
from ledgerlens.sources.parse import blocks_from_lines, contracts_from_lines, transactions_from_lines


@dataclass
class LedgerFolder:
    """The three landed line tables of a folder and their typed forms.

    Each property builds a lazy DataFrame.  Only the list of replaced landings
    is read at once, by the first use of a table; the typed views share it.
    """

    spark: SparkSession
    folder: str
    _current: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def lines(self, table: str) -> DataFrame:
        """Every landing of every file of ``table``."""
        return read_lines(self.spark, self.folder, table)

    def current(self, table: str) -> DataFrame:
        """Lines of the latest landing of each file of ``table``."""
        if table not in self._current:
            self._current[table] = current_lines(self.lines(table))
        return self._current[table]

    def latest(self, table: str) -> DataFrame:
        """``src_file, landed_at`` of the latest landing of each file."""
        return latest_landings(self.lines(table))

    @property
    def transactions(self) -> DataFrame:
        return transactions_from_lines(self.current(TRANSACTIONS))

    @property
    def blocks(self) -> DataFrame:
        return blocks_from_lines(self.current(BLOCKS))

    @property
    def contracts(self) -> DataFrame:
        return contracts_from_lines(self.current(CONTRACTS))
