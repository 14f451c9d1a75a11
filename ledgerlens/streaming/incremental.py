"""Incremental jobs over the landing stream: ingest, running aggregates and a contract registry.

Each job keeps per-landing contributions (typed rows or partial aggregates
keyed by ``src_file`` and ``landed_at``) in a :class:`LandingStream`.  The
current result combines the contributions of each file's latest committed
landing, so late files update old periods, re-delivered files replace their
earlier contribution, and the result is the same whatever the batch sizes
and restarts.  Partial aggregates keep the state small: one row per
(landing, key) instead of one per line.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_mean, exact_sum
from ledgerlens.functions.time import utc_day, utc_hour_start, utc_month
from ledgerlens.operators.broadcast import bounded_broadcast
from ledgerlens.operators.legs import IN, OUT, transfer_legs
from ledgerlens.sources.parse import (
    CONTRACT_FIELDS,
    CONTRACT_HEADER,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    contract_cells,
    split_lines,
    transaction_cells,
    typed_lines,
)
from ledgerlens.sources.sinks import write_table
from ledgerlens.streaming.landings import DEFAULT_BATCH_LANDINGS, LandingStream

KEYS = ["src_file", "landed_at"]


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,0)")


def landing_transactions(batch_lines: DataFrame) -> DataFrame:
    """Typed transactions of a batch, keeping ``landed_at``."""
    return typed_lines(batch_lines, TRANSACTION_FIELDS, transaction_cells, "src_file", "landed_at", "line_no")


# Ingest ------------------------------------------------------------------

def _ingest_batch(batch_lines: DataFrame) -> DataFrame:
    s = split_lines(batch_lines, "src_file", "landed_at", "line_no", "line").withColumn("_ok", F.size("f") == TRANSACTION_FIELDS)
    typed = s.select("src_file", "landed_at", "line_no", "line", "f", "_ok", *transaction_cells(F.col("f"), F.col("numbers")))
    names = TRANSACTION_COLUMNS[2:]
    ok = F.col("_ok")
    return typed.select(
        "src_file",
        "landed_at",
        "line_no",
        *[F.when(ok, F.col(n)).alias(n) for n in names],
        F.when(ok, utc_month("block_timestamp")).alias("month"),
        (~ok).alias("quarantined"),
        F.when(~ok, F.col("line")).alias("raw_line"),
        F.when(~ok, F.size("f")).alias("fields"),
    )


def incremental_ingest_transactions(
    spark: SparkSession, lines: DataFrame, state_dir: str, batch_landings: int = DEFAULT_BATCH_LANDINGS, max_batches: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest pending landings; returns the current typed table and quarantine.

    The table has the columns of the batch ingest (typed transaction columns
    and ``month``); quarantined lines keep file, line number, raw text and
    field count.
    """
    stream = LandingStream(spark, state_dir, _ingest_batch, batch_landings)
    stream.run(lines, max_batches)
    cur = stream.current(lines)
    table = cur.where(~F.col("quarantined")).select(*TRANSACTION_COLUMNS, "month")
    quarantine = cur.where(F.col("quarantined")).select(
        "src_file", "line_no", F.col("raw_line").alias("line"), "fields"
    )
    return table, quarantine


# Running aggregates ---------------------------------------------------------

def _aggregate_stream(
    spark: SparkSession,
    lines: DataFrame,
    state_dir: str,
    partial: callable,
    batch_landings: int,
    max_batches: int | None,
) -> DataFrame:
    stream = LandingStream(spark, state_dir, partial, batch_landings)
    stream.run(lines, max_batches)
    return stream.current(lines)


def _monthly_partial(batch_lines: DataFrame) -> DataFrame:
    tx = landing_transactions(batch_lines).where(F.col("block_timestamp").isNotNull())
    return tx.groupBy(*KEYS, utc_month("block_timestamp").alias("month")).agg(F.count(F.lit(1)).alias("c"))


def stream_monthly_transaction_count(
    spark: SparkSession, lines: DataFrame, state_dir: str, batch_landings: int = DEFAULT_BATCH_LANDINGS, max_batches: int | None = None
) -> DataFrame:
    """Monthly transaction counts kept current as files land: ``month, tx_count``."""
    cur = _aggregate_stream(spark, lines, state_dir, _monthly_partial, batch_landings, max_batches)
    return cur.groupBy("month").agg(F.sum("c").alias("tx_count"))


def _hourly_partial(batch_lines: DataFrame) -> DataFrame:
    tx = landing_transactions(batch_lines).where(F.col("block_timestamp").isNotNull())
    return tx.groupBy(*KEYS, utc_hour_start("block_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("c"), F.coalesce(F.sum("value"), _zero()).alias("v")
    )


def stream_hourly_transaction_count(
    spark: SparkSession, lines: DataFrame, state_dir: str, batch_landings: int = DEFAULT_BATCH_LANDINGS, max_batches: int | None = None
) -> DataFrame:
    """Hourly counts and value totals in tumbling UTC hours: ``hour_start, tx_count, total_value``."""
    cur = _aggregate_stream(spark, lines, state_dir, _hourly_partial, batch_landings, max_batches)
    return cur.groupBy("hour_start").agg(
        F.sum("c").alias("tx_count"), F.sum("v").alias("total_value")
    )


def _daily_gas_partial(batch_lines: DataFrame) -> DataFrame:
    tx = landing_transactions(batch_lines).where(
        F.col("block_timestamp").isNotNull() & F.col("gas_price").isNotNull()
    )
    return tx.groupBy(*KEYS, utc_day("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("c"), exact_sum("gas_price").alias("s")
    )


def stream_daily_gas_price(
    spark: SparkSession, lines: DataFrame, state_dir: str, batch_landings: int = DEFAULT_BATCH_LANDINGS, max_batches: int | None = None
) -> DataFrame:
    """Daily mean gas price kept current: ``day, tx_count, avg_gas_price``."""
    cur = _aggregate_stream(spark, lines, state_dir, _daily_gas_partial, batch_landings, max_batches)
    agg = cur.groupBy("day").agg(F.sum("c").alias("tx_count"), F.sum("s").alias("s"))
    return agg.select("day", "tx_count", exact_mean(F.col("s"), F.col("tx_count")).alias("avg_gas_price"))


def _flows_partial(batch_lines: DataFrame) -> DataFrame:
    legs = transfer_legs(landing_transactions(batch_lines), "landed_at")
    return legs.groupBy(*KEYS, "address").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == IN, F.col("value"))), _zero()).alias("received"),
        F.coalesce(F.sum(F.when(F.col("direction") == OUT, F.col("value"))), _zero()).alias("sent"),
        F.count_if(F.col("direction") == IN).alias("legs_in"),
        F.count_if(F.col("direction") == OUT).alias("legs_out"),
    )


_FLOWS = ["received", "sent", "legs_in", "legs_out"]


def _landing_changes(log: DataFrame, merged: int) -> DataFrame:
    """Landings whose contribution has to be added (``sign`` 1) or taken back (-1) since batch ``merged``."""
    file = Window.partitionBy("src_file")
    earlier = F.max(F.when(F.col("batch") <= merged, F.col("landed_at"))).over(file)
    latest = F.max("landed_at").over(file)
    here = F.col("landed_at")
    sign = (here == latest).cast("int") - F.coalesce((here == earlier) & (F.col("batch") <= merged), F.lit(False)).cast("int")
    return log.select(*KEYS, "batch", sign.alias("sign")).where("sign != 0")


def stream_address_flows(
    spark: SparkSession, lines: DataFrame, state_dir: str, batch_landings: int = DEFAULT_BATCH_LANDINGS, max_batches: int | None = None
) -> DataFrame:
    """Per-address received and sent totals kept current as files land.

    The state has one row for each address.  A run adds what new landings
    contribute, takes back what they replace, and writes the next version of
    the state; of earlier landings it reads only those replaced.  A version
    counts once its number is in the log, so a stop in between loses nothing.
    """
    stream = LandingStream(spark, os.path.join(state_dir, "contributions"), _flows_partial, batch_landings)
    stream.run(lines, max_batches)
    log, versions, finished = stream.committed(), os.path.join(state_dir, "flows"), os.path.join(state_dir, "flows_log")
    if log is None:
        return _flows_partial(lines.where(F.lit(False))).select("address", *_FLOWS)
    try:
        merged = spark.read.parquet(finished).agg(F.max("version")).first()[0]
    except AnalysisException:
        merged = -1
    last_batch = log.agg(F.max("batch")).first()[0]
    if merged < last_batch:
        changes = bounded_broadcast(_landing_changes(log, merged))
        touched = [r["batch"] for r in changes.select("batch").distinct().collect()]
        parts = spark.read.parquet(os.path.join(state_dir, "contributions", "data")).where(F.col("batch").isin(touched))
        state = parts.join(changes, [*KEYS, "batch"]).select("address", *[(F.col(c) * F.col("sign")).cast(parts.schema[c].dataType).alias(c) for c in _FLOWS])
        if merged >= 0:
            state = state.unionByName(spark.read.parquet(os.path.join(versions, f"version={merged}")))
        summed = state.groupBy("address").agg(*[F.sum(c).alias(c) for c in _FLOWS])
        write_table(summed.where("legs_in > 0 or legs_out > 0"), os.path.join(versions, f"version={last_batch}"))
        spark.range(1).select(F.lit(last_batch).alias("version")).write.mode("append").parquet(finished)
    return spark.read.parquet(os.path.join(versions, f"version={last_batch}"))


# Contract registry -----------------------------------------------------------

def _flag_votes(c: Column, name: str) -> list[Column]:
    return [F.max(c == F.lit(True)).alias(f"{name}_t"), F.max(c == F.lit(False)).alias(f"{name}_f")]


def _registry_partial(batch_lines: DataFrame) -> DataFrame:
    s = split_lines(batch_lines, *KEYS).where(F.size("f") == CONTRACT_FIELDS)
    rows = s.select(*KEYS, *contract_cells(F.col("f"), F.col("numbers"))).where(F.col("address") != CONTRACT_HEADER)
    return rows.groupBy(*KEYS, "address").agg(
        F.min("block_number").alias("block_number"),
        *_flag_votes(F.col("is_erc20"), "erc20"),
        *_flag_votes(F.col("is_erc721"), "erc721"),
        F.count(F.lit(1)).alias("rows"),
    )


def _vote(name: str) -> Column:
    t, f = F.col(f"{name}_t"), F.col(f"{name}_f")
    return F.when(t, F.lit(True)).when(f, F.lit(False))


def registry_rows(contributions: DataFrame) -> DataFrame:
    """Registry rows from current per-landing contributions."""
    agg = contributions.groupBy("address").agg(
        F.min("block_number").alias("block_number"),
        F.max("erc20_t").alias("erc20_t"),
        F.max("erc20_f").alias("erc20_f"),
        F.max("erc721_t").alias("erc721_t"),
        F.max("erc721_f").alias("erc721_f"),
        F.sum("rows").alias("rows"),
    )
    return agg.select(
        "address", "block_number", _vote("erc20").alias("is_erc20"), _vote("erc721").alias("is_erc721"), "rows"
    )


def contract_registry_merge(
    spark: SparkSession, lines: DataFrame, state_dir: str, batch_landings: int = DEFAULT_BATCH_LANDINGS, max_batches: int | None = None
) -> DataFrame:
    """One registry row per contract address, upserted from contract files as they land.

    After the pending batches commit, the addresses they touched are
    recomputed from the current contributions and upserted into a new
    version of the registry table (``registry/version=<n>``): untouched rows
    are carried over, touched rows replaced.
    """
    stream = LandingStream(spark, os.path.join(state_dir, "contributions"), _registry_partial, batch_landings)
    stream.run(lines, max_batches)
    cur = stream.current(lines)
    log = stream.committed()
    if log is None:
        return registry_rows(cur)
    versions_dir, finished = os.path.join(state_dir, "registry"), os.path.join(state_dir, "registry_log")
    # A version counts once its number is in the log, which is written after all of its files.
    try:
        latest_version = spark.read.parquet(finished).agg(F.max("version")).first()[0]
        previous = spark.read.parquet(versions_dir)
    except AnalysisException:
        previous, latest_version = None, None
    last_batch = log.agg(F.max("batch")).first()[0]
    if latest_version is not None and latest_version >= last_batch:
        return previous.where(F.col("version") == latest_version).drop("version")
    if latest_version is None:
        touched_landings = log.select("src_file", "landed_at")
    else:
        touched_landings = log.where(F.col("batch") > latest_version).select("src_file", "landed_at")
    touched_files = touched_landings.select("src_file").distinct()
    # Addresses of touched files, in their earlier and current landings alike.
    all_data = spark.read.parquet(os.path.join(state_dir, "contributions", "data"))
    touched = all_data.join(touched_files, "src_file", "left_semi").select("address").distinct()
    fresh = registry_rows(cur.join(touched, "address", "left_semi"))
    if latest_version is None:
        merged = fresh
    else:
        kept = previous.where(F.col("version") == latest_version).drop("version").join(touched, "address", "left_anti")
        merged = kept.unionByName(fresh)
    write_table(merged, os.path.join(versions_dir, f"version={last_batch}"))
    spark.range(1).select(F.lit(last_batch).alias("version")).write.mode("append").parquet(finished)
    return spark.read.parquet(versions_dir).where(F.col("version") == last_batch).drop("version")
