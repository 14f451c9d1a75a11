"""Writing results: Parquet tables and plain text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerlens.session import checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier output of the same job.

    Rows of one partition value are brought together first, so that not every
    task writes a file for every value; a large value is still written by many tasks.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_lines(report: DataFrame, path: str, order: str, line: str | Column = "line") -> DataFrame:
    """Write one text line per row of ``report``, in ``order`` from the first file to the last.

    Replaces an earlier output of the same job.  The report is computed once;
    returned is what was written.
    """
    checkpoint_dir(report.sparkSession)
    kept = report.checkpoint()
    kept.orderBy(order).select(line).write.mode("overwrite").text(path)
    return kept
