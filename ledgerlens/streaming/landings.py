"""Process file landings in batches, in landing order, resumable after a stop.

The landed line table is treated as a stream of landings (one landing is one
``(src_file, landed_at)``), consumed in ``landed_at`` order.  Each batch:

1. takes the next landings not yet in the log,
2. computes its output from their lines and writes it to ``data/batch=<id>``
   (a retried batch overwrites its own folder),
3. then appends its landings to ``log/batch=<id>``; that write commits the
   batch.

A stop at any point loses nothing: uncommitted output is rewritten by the
retry with the same batch id, and committed batches are never redone.  The
current result keeps, for every file, only the output of its latest
committed landing, so a re-delivered file replaces its earlier
contribution.  This is the micro-batch model of Structured Streaming
(offsets in a write-ahead log, idempotent batch output) applied to landings
that are already stored as a table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources.sinks import write_table

# Landings of one batch.  Spark spreads a batch over the cluster, so few large ones beat many small ones.
DEFAULT_BATCH_LANDINGS = 10_000

LOG = "log"
DATA = "data"


@dataclass
class LandingStream:
    """A restartable consumer of landings with durable state under ``state_dir``.

    ``process`` maps the lines of a batch (all columns of the line table,
    ``landed_at`` included) to the batch output; the output must keep
    ``src_file`` and ``landed_at`` so the current view can replace the
    contribution of a re-delivered file.
    """

    spark: SparkSession
    state_dir: str
    process: Callable[[DataFrame], DataFrame]
    batch_landings: int = DEFAULT_BATCH_LANDINGS

    def _read(self, name: str) -> DataFrame | None:
        path = os.path.join(self.state_dir, name)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def committed(self) -> DataFrame | None:
        """The log: ``src_file, landed_at, batch`` of every committed landing."""
        return self._read(LOG)

    def run(self, lines: DataFrame, max_batches: int | None = None) -> int:
        """Process pending landings of ``lines``; returns the number of batches committed."""
        log = self.committed()
        pending = lines.select("src_file", "landed_at").distinct()
        next_batch = 0
        if log is not None:
            pending = pending.join(log.select("src_file", "landed_at"), ["src_file", "landed_at"], "left_anti")
            last = log.agg(F.max("batch")).first()[0]
            next_batch = 0 if last is None else last + 1
        checkpoint_dir(self.spark)
        # Times stay in Spark, as numbers where they pass through here: a local time can name two moments.
        moment = F.unix_micros("landed_at")
        pending = pending.withColumn("moment", moment).checkpoint()
        done, after = 0, None
        while max_batches is None or done < max_batches:
            rest = pending if after is None else pending.where(F.struct("moment", "src_file") > F.struct(*map(F.lit, after)))
            keys = rest.orderBy("moment", "src_file").limit(self.batch_landings).checkpoint()
            bounds = keys.agg(F.min("moment").alias("first"), F.max(F.struct("moment", "src_file")).alias("last")).first()
            if bounds["first"] is None:
                break
            after = (bounds["last"]["moment"], bounds["last"]["src_file"])
            batch = next_batch + done
            # The range reaches the scan, which skips the row groups of other landings.
            between = F.col("landed_at").between(F.timestamp_micros(F.lit(bounds["first"])), F.timestamp_micros(F.lit(after[0])))
            batch_lines = lines.where(between).join(F.broadcast(keys.drop("moment")), ["src_file", "landed_at"], "left_semi")
            write_table(self.process(batch_lines), os.path.join(self.state_dir, DATA, f"batch={batch}"))
            keys.drop("moment").withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").partitionBy("batch").parquet(
                os.path.join(self.state_dir, LOG)
            )
            done += 1
        return done

    def current(self, lines: DataFrame) -> DataFrame:
        """Output of the latest committed landing of every file, from committed batches only; empty before the first."""
        log = self.committed()
        data = self._read(DATA)
        if log is None or data is None:
            return self.process(lines.where(F.lit(False)))
        latest = log.groupBy("src_file").agg(F.max("landed_at").alias("landed_at"))
        committed_batches = log.select("batch").distinct()
        rows = data.join(bounded_broadcast(committed_batches), "batch", "left_semi")
        return rows.join(bounded_broadcast(latest), ["src_file", "landed_at"], "left_semi").drop("batch")
