"""Batch ingest of an export folder into typed tables, with bad lines set aside.

Only the latest landing of each file is ingested, so a re-delivered file
replaces its earlier rows and a rerun writes the same table.  Lines with the
wrong field count go to a quarantine table with their file, line number, raw
text and field count.  Transaction and block tables are partitioned by the
UTC month of their block time, so time-bounded reports read only the months
they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import split_fields
from ledgerlens.functions.time import utc_month
from ledgerlens.sources.landing import current_lines
from ledgerlens.sources.parse import (
    BLOCK_FIELDS,
    CONTRACT_FIELDS,
    TRANSACTION_FIELDS,
    blocks_from_lines,
    contracts_from_lines,
    transactions_from_lines,
)
from ledgerlens.sources.sinks import write_table

TABLE = "table"
QUARANTINE = "quarantine"

_FORMATS = {
    "transactions": (TRANSACTION_FIELDS, transactions_from_lines, "block_timestamp"),
    "blocks": (BLOCK_FIELDS, blocks_from_lines, "timestamp"),
    "contracts": (CONTRACT_FIELDS, contracts_from_lines, None),
}


def typed_rows(kind: str, current: DataFrame) -> DataFrame:
    """Typed rows of current lines of ``kind``, with ``month`` for time-stamped kinds."""
    _, parser, ts = _FORMATS[kind]
    rows = parser(current)
    return rows.withColumn("month", utc_month(ts)) if ts else rows


def quarantined_lines(kind: str, current: DataFrame) -> DataFrame:
    """Current lines of ``kind`` whose field count is wrong: ``src_file, line_no, line, fields``."""
    width = _FORMATS[kind][0]
    n = F.size(split_fields("line"))
    return current.where(n != width).select("src_file", "line_no", "line", n.alias("fields"))


def ingest(kind: str, lines: DataFrame, out: str, quarantine: bool = True) -> DataFrame:
    """Ingest landed ``lines`` of ``kind`` into ``out/table`` (and ``out/quarantine``).

    Returns the written table as read back, so callers get exactly what was
    stored, with its partition layout.
    """
    current = current_lines(lines)
    rows = typed_rows(kind, current)
    partition = "month" if "month" in rows.columns else None
    write_table(rows, os.path.join(out, TABLE), partition)
    if quarantine:
        write_table(quarantined_lines(kind, current), os.path.join(out, QUARANTINE))
    return read_ingested(lines.sparkSession, rows.schema, out)


def read_ingested(spark: SparkSession, schema: T.StructType, out: str) -> DataFrame:
    """Read an ingested table back with its own schema and column order."""
    return spark.read.schema(schema).parquet(os.path.join(out, TABLE)).select(*schema.names)
