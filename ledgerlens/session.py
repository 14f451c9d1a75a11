"""Session settings the jobs rely on.

The caller owns the ``SparkSession``.  Jobs never change its time zone or
partitioning; they only read the shared checkpoint folder that the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings recommended for running the reports on a cluster.  Adaptive query
# execution coalesces small shuffle partitions and splits skewed join
# partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``SparkContext.getCheckpointDir()`` (set from ``spark.checkpoint.dir``
    at start-up or by ``setCheckpointDir``).  Only a local-mode session, whose
    single machine is the whole cluster, gets a fresh folder under the
    system temporary directory when none is configured; on a cluster a
    missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder; iterative and incremental "
        "jobs keep their state there"
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs and durable state, the same in every session.

    Spark gives each session a subfolder of its own in the checkpoint folder;
    state that later sessions resume from lies next to those, not in one.
    """
    session_dir = checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or session_dir.rstrip("/").rpartition("/")[0]
    return "/".join([root.rstrip("/"), "ledgerlens", *parts])


@contextmanager
def shuffles_dropped_early(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action built in this block when it ends, not when the JVM next collects garbage.

    For steps that end in a checkpoint and leave more on disk than the next step can spare.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
