"""Arrow batches that fit long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 1_000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_DEFAULT = 10_000


def use_small_batches(spark: SparkSession) -> None:
    """Send fewer texts at a time to Python than Spark's default, which suits numbers; a lower setting stays."""
    if int(spark.conf.get(_SETTING, str(_DEFAULT))) >= _DEFAULT:
        spark.conf.set(_SETTING, str(TEXTS_PER_BATCH))
