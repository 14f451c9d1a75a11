"""A typed transaction table that follows the landings and is read by month.

The table lies in a folder of its own.  A refresh parses only landings that
are not in its log yet, writes them as one batch partitioned by UTC month, and
then adds them to the log; a batch that never reached the log is not read.  Of
each file only the latest landing counts.  A landing whose number of lines has
changed counts as new.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_month
from ledgerlens.operators.broadcast import anti_join_in_blocks
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.landing import landings
from ledgerlens.sources.parse import TRANSACTION_COLUMNS, TRANSACTION_FIELDS, transaction_cells, typed_lines
from ledgerlens.sources.sinks import write_table

_LANDING = ["src_file", "landed_at"]


def _log(spark: SparkSession, store: str) -> DataFrame:
    """``src_file, landed_at, lines, batch`` of every landing in the table."""
    try:
        return spark.read.parquet(f"{store}/log")
    except AnalysisException:
        return spark.createDataFrame([], "src_file string, landed_at timestamp, lines bigint, batch string")


def refresh(lines: DataFrame, store: str) -> int:
    """Add the landings of ``lines`` that ``store`` does not hold yet; returns their number."""
    spark = lines.sparkSession
    known = _log(spark, store).select(*_LANDING, "lines")
    checkpoint_dir(spark)
    found = landings(lines).checkpoint()
    pending = found.join(known, [*_LANDING, "lines"], "left_anti").checkpoint()
    n = pending.count()
    if n:
        batch = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        # The landings held already are the shorter way to tell: none at first, and the lines stay where they are read.
        held = found.join(known, [*_LANDING, "lines"], "left_semi")
        new = anti_join_in_blocks(lines.dropna(subset=_LANDING), held, _LANDING)
        rows = typed_lines(new, TRANSACTION_FIELDS, transaction_cells, *_LANDING, "line_no")
        write_table(rows.withColumn("month", utc_month("block_timestamp")), f"{store}/data/batch={batch}", "month")
        pending.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{store}/log")
    return n


def read_transactions(spark: SparkSession, store: str) -> DataFrame:
    """Typed transactions of the latest landing of each file, with ``month`` as partition column."""
    log = _log(spark, store)
    version = F.struct("landed_at", "batch")
    latest = log.groupBy("src_file").agg(F.max(version).alias("latest"))
    dated_log = log.join(latest, "src_file").withColumn("replaced", version < F.col("latest"))
    batches, n_replaced = dated_log.agg(F.collect_set("batch"), F.count_if("replaced")).first()
    names = [*TRANSACTION_COLUMNS, "month"]
    if not batches:
        cells = typed_lines(spark.createDataFrame([], "src_file string, landed_at timestamp, line_no bigint, line string"), TRANSACTION_FIELDS, transaction_cells, "src_file", "line_no")
        return cells.withColumn("month", utc_month("block_timestamp")).select(*names)
    data = spark.read.option("basePath", f"{store}/data").parquet(*[f"{store}/data/batch={b}" for b in batches])
    dated = data.withColumn("month", F.col("month").cast("date"))
    if n_replaced:
        dated = anti_join_in_blocks(dated, dated_log.where("replaced"), [*_LANDING, "batch"])
    return dated.select(*names)
