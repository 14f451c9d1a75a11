"""Landed line tables.

Export files land in a folder as raw text; each landed copy of a file is
stored one row per line with ``src_file``, ``line_no``, ``landed_at`` and the
raw ``line``.  A file may land again under the same name (a re-delivery);
the folder keeps one file per name, so only the latest landing of each
``src_file`` is current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, anti_join_in_blocks

TRANSACTIONS = "tx_lines"
BLOCKS = "block_lines"
CONTRACTS = "contract_lines"

LINE_COLUMNS = ["src_file", "line_no", "landed_at", "line"]


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landed line table, ``<folder>/<table>.parquet``.

    Lines are parsed where they are read: the scan splits the table by
    Parquet row groups and no raw text is shuffled.
    """
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(*LINE_COLUMNS)


def landings(lines: DataFrame) -> DataFrame:
    """One row per landing: ``src_file``, ``landed_at`` and its line count."""
    return lines.groupBy("src_file", "landed_at").agg(F.count(F.lit(1)).alias("lines"))


def latest_landings(lines: DataFrame) -> DataFrame:
    """The current landing of each file: ``src_file`` and its largest ``landed_at``."""
    return lines.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))


def superseded_landings(lines: DataFrame) -> DataFrame:
    """Landings that a later one of the same file replaces: ``src_file, landed_at``."""
    per_file = landings(lines).groupBy("src_file").agg(F.max("landed_at").alias("latest"), F.collect_set("landed_at").alias("all"))
    return per_file.where(F.size("all") > 1).select("src_file", F.explode("all").alias("landed_at"), "latest").where("landed_at < latest").drop("latest")


def current_lines(lines: DataFrame, max_broadcast_files: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Lines of the latest landing of each file.

    Only replaced landings are filtered out: their list grows with
    re-deliveries, not with files.  It is broadcast in blocks of at most about
    ``max_broadcast_files``, so the lines are filtered where they are read.
    """
    return anti_join_in_blocks(lines, superseded_landings(lines), ["src_file", "landed_at"], max_broadcast_files).select(*lines.columns)
