"""Transaction activity over time: counts, values and address activity.

All functions take typed transaction rows (see
``ledgerlens.sources.parse.parse_transactions``) and return lazy DataFrames.
Each drops only the rows whose own required columns are NULL, so a line with
a bad amount still counts where the amount is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import decimal_digits, exact_mean, exact_sum
from ledgerlens.functions.time import utc_day, utc_month
from ledgerlens.operators.topk import top_k
from ledgerlens.sources.landing import landings
from ledgerlens.sources.parse import TRANSACTION_FIELDS, transaction_cells, typed_lines

DEFAULT_LARGE_VALUE = 10**22


def monthly_transaction_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC month: ``month, tx_count``; rows without a timestamp drop."""
    return (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_month("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )


def monthly_average_value(tx: DataFrame) -> DataFrame:
    """Mean value per UTC month, zero values included: ``month, avg_value``."""
    return (
        tx.where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull())
        .groupBy(utc_month("block_timestamp").alias("month"))
        .agg(exact_mean(F.sum("value"), F.count(F.lit(1))).alias("avg_value"))
    )


def monthly_value_total(tx: DataFrame) -> DataFrame:
    """Exact value total and counts per UTC month: ``month, tx_count, nonzero_count, total_value``."""
    return (
        tx.where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull())
        .groupBy(utc_month("block_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if(F.col("value") != 0).alias("nonzero_count"),
            F.sum("value").alias("total_value"),
        )
    )


def daily_transaction_stats(tx: DataFrame) -> DataFrame:
    """Per UTC day: ``day, tx_count, total_value, avg_value, avg_gas_price``."""
    agg = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(utc_day("block_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("value").alias("value_sum"),
            F.count("value").alias("value_n"),
            exact_sum("gas_price").alias("gas_sum"),
            F.count("gas_price").alias("gas_n"),
        )
    )
    return agg.select(
        "day",
        "tx_count",
        F.coalesce(F.col("value_sum"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
        F.when(F.col("value_n") > 0, exact_mean(F.col("value_sum"), F.col("value_n"))).alias("avg_value"),
        F.when(F.col("gas_n") > 0, exact_mean(F.col("gas_sum"), F.col("gas_n"))).alias("avg_gas_price"),
    )


def address_occurrences(tx: DataFrame, *extra: str) -> DataFrame:
    """One row per (row, address) a transaction involves: ``address, is_sender, is_receiver``.

    The sender always appears; a non-NULL recipient appears too, and a
    self-transfer gives a single row that is both sender and receiver.  The
    two roles come from one scan through ``inline``.
    """
    frm, to = F.col("from_address"), F.col("to_address")
    self_tx = to.isNotNull() & (to == frm)
    roles = F.array(
        F.struct(frm.alias("address"), F.lit(True).alias("is_sender"), self_tx.alias("is_receiver")),
        F.struct(to.alias("address"), F.lit(False).alias("is_sender"), F.lit(True).alias("is_receiver")),
    )
    return (
        tx.select(*extra, F.inline(roles), self_tx.alias("_self"))
        .where(F.col("address").isNotNull() & ~(F.col("_self") & ~F.col("is_sender")))
        .drop("_self")
    )


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Distinct senders, receivers and active addresses per UTC month.

    Address occurrences are first reduced to one row per (month, address),
    which partial aggregation collapses before the shuffle even for the
    busiest address, and then counted per month.
    """
    occ = address_occurrences(
        tx.where(F.col("block_timestamp").isNotNull()).withColumn("month", utc_month("block_timestamp")),
        "month",
    )
    per_address = occ.groupBy("month", "address").agg(
        F.max(F.col("is_sender").cast("int")).alias("s"),
        F.max(F.col("is_receiver").cast("int")).alias("r"),
    )
    return per_address.groupBy("month").agg(
        F.sum("s").cast("bigint").alias("senders"),
        F.sum("r").cast("bigint").alias("receivers"),
        F.count(F.lit(1)).alias("active"),
    )


def approx_monthly_active_addresses(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active addresses per UTC month (HyperLogLog++).

    One pass and fixed-size sketches per month: no shuffle of addresses.  The
    default relative standard deviation of 1% keeps estimates well inside 5%.
    """
    occ = address_occurrences(
        tx.where(F.col("block_timestamp").isNotNull()).withColumn("month", utc_month("block_timestamp")),
        "month",
    )
    return occ.groupBy("month").agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("active_estimate")
    )


def new_addresses_monthly(tx: DataFrame) -> DataFrame:
    """Addresses counted in the UTC month of their first appearance: ``month, new_addresses``."""
    occ = address_occurrences(tx.where(F.col("block_timestamp").isNotNull()), "block_timestamp")
    first = occ.groupBy("address").agg(F.min("block_timestamp").alias("first_ts"))
    return first.groupBy(utc_month("first_ts").alias("month")).agg(F.count(F.lit(1)).alias("new_addresses"))


def address_first_last_seen(tx: DataFrame) -> DataFrame:
    """Per address: ``tx_count, sent_count, first_seen, last_seen`` over the rows it takes part in."""
    occ = address_occurrences(tx, "block_timestamp")
    return occ.groupBy("address").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if("is_sender").alias("sent_count"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )


def monthly_trend(monthly_counts: DataFrame) -> DataFrame:
    """Month-on-month change of a ``month, tx_count`` series and its peak months.

    The series has one row per month, a few hundred rows at most, so the
    unpartitioned windows run on a single small partition.
    """
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_count = F.lag("tx_count").over(w)
    series = monthly_counts.select(
        "month",
        "tx_count",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_count).alias("prev_tx_count"),
        F.max("tx_count").over(Window.partitionBy()).alias("_peak"),
    )
    change = F.col("tx_count") - F.col("prev_tx_count")
    return series.select(
        "month",
        "tx_count",
        "prev_tx_count",
        change.alias("change"),
        (change.cast("double") / F.col("prev_tx_count")).alias("pct_change"),
        (F.col("tx_count") == F.col("_peak")).alias("is_peak"),
    )


def value_magnitude_histogram(tx: DataFrame) -> DataFrame:
    """Transfers and value per (UTC month, number of decimal digits of the amount)."""
    return (
        tx.where(F.col("block_timestamp").isNotNull() & F.col("value").isNotNull())
        .groupBy(utc_month("block_timestamp").alias("month"), decimal_digits("value").cast("int").alias("digits"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("value").alias("total_value"))
    )


def large_transfers(tx: DataFrame, min_value: int = DEFAULT_LARGE_VALUE) -> DataFrame:
    """Every transfer of at least ``min_value`` wei, with its source line."""
    return tx.where(F.col("value") >= F.lit(str(int(min_value))).cast("decimal(38,0)")).select(
        "src_file", "line_no", "from_address", "to_address", "value", "block_timestamp"
    )


def top_senders_by_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with the largest exact total value sent."""
    totals = (
        tx.where(F.col("value").isNotNull())
        .groupBy(F.col("from_address").alias("address"))
        .agg(F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("tx_count"))
    )
    return top_k(totals, [F.desc("total_value"), F.asc_nulls_last("address")], k)


def top_address_pairs(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed sender-recipient pairs with the most transfers."""
    pairs = (
        tx.where(F.col("to_address").isNotNull() & F.col("value").isNotNull())
        .groupBy("from_address", "to_address")
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("value").alias("total_value"))
    )
    return top_k(
        pairs,
        [F.desc("transfers"), F.desc("total_value"), F.asc("from_address"), F.asc("to_address")],
        k,
    )


def address_counterparty_degree(tx: DataFrame) -> DataFrame:
    """Distinct recipients sent to (``out_degree``) and senders received from (``in_degree``)."""
    pairs = tx.where(F.col("to_address").isNotNull()).select("from_address", "to_address").distinct()
    sides = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("from_address").alias("address"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("to_address").alias("address"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        )
    )
    return sides.groupBy("address").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


def transaction_sample(tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of transaction rows.

    Each row is kept when a 64-bit hash of its source line identity and the
    seed falls below ``fraction``, so the choice is independent per row and
    does not depend on partitioning or task order.
    """
    h = F.xxhash64(F.col("src_file"), F.col("line_no"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return tx.where(u < F.lit(fraction))


def monthly_count_revisions(lines: DataFrame) -> DataFrame:
    """How each landing changed the monthly transaction counts: ``landed_at, month, tx_count, change``.

    ``lines`` holds every landing of every file.  A landing adds its own
    transactions and takes back those of the file's earlier landing.  One row
    for each time and month whose count changed, with the new count.
    """
    rows = typed_lines(lines, TRANSACTION_FIELDS, transaction_cells, "src_file", "landed_at").where(F.col("block_timestamp").isNotNull())
    counted = rows.groupBy("src_file", "landed_at", utc_month("block_timestamp").alias("month")).agg(F.count("*").alias("n"))
    until = F.lead("landed_at").over(Window.partitionBy("src_file").orderBy("landed_at"))
    spans = landings(lines).select("src_file", "landed_at", until.alias("until"))
    steps = F.array(F.struct("landed_at", F.col("n").alias("change")), F.struct(F.col("until").alias("landed_at"), (-F.col("n")).alias("change")))
    changes = counted.join(spans, ["src_file", "landed_at"]).select("month", F.inline(steps)).where(F.col("landed_at").isNotNull())
    summed = changes.groupBy("landed_at", "month").agg(F.sum("change").alias("change")).where("change != 0")
    return summed.select("landed_at", "month", F.sum("change").over(Window.partitionBy("month").orderBy("landed_at")).alias("tx_count"), "change")
