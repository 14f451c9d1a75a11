"""Address behaviour: activity sessions, heavy hitters and behaviour clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import with_previous, with_running_max

DEFAULT_SESSION_GAP = 86400

# Recipients that a frequency sketch tracks, and the largest error of a count as a share of all rows.
SKETCH_SIZE = 1 << 16
SKETCH_ERROR = 3.5 / SKETCH_SIZE

# Seconds per bucket when walking one sender's timestamps in order.
SESSION_BUCKET_SECONDS = 30 * 86400


def address_activity_sessions(tx: DataFrame, gap: int = DEFAULT_SESSION_GAP) -> DataFrame:
    """Split each sender's activity into sessions separated by idle gaps longer than ``gap`` seconds.

    Rows are first reduced to one per (sender, timestamp), then walked in
    time order in 30-day buckets, so a busy sender is spread over many
    tasks.  Columns: ``address, session_start, session_end, tx_count,
    total_value``.
    """
    per_ts = (
        tx.where(F.col("block_timestamp").isNotNull())
        .groupBy(F.col("from_address").alias("address"), F.col("block_timestamp").alias("ts"))
        .agg(F.count(F.lit(1)).alias("c"), F.sum("value").alias("s"))
    )
    bucket = F.floor(F.col("ts") / SESSION_BUCKET_SECONDS)
    prev = with_previous(per_ts, ["address"], "ts", bucket, [])
    starts = prev.withColumn(
        "_start_here",
        F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > F.lit(gap)), F.col("ts")),
    )
    tagged = with_running_max(starts, ["address"], "ts", bucket, "_start_here", "session_start")
    return tagged.groupBy("address", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.sum("c").alias("tx_count"),
        F.coalesce(F.sum("s"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
    )


def heavy_hitter_receivers(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients of at least ``share`` of all transactions with a recipient: ``address, est_count``.

    One pass: each task keeps a sketch of its most frequent recipients, and the
    sketches are merged.  With this size a count is off by less than 0.0001 of
    all rows, and exact while no more than about 49,000 recipients occur.
    Recipients closer than that to ``share`` may be listed too.
    """
    most = int(1 / share) + 10
    seen = tx.where(F.col("to_address").isNotNull()).agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k(to_address, {most}, {SKETCH_SIZE})").alias("top")
    )
    listed = seen.select("n", F.inline("top"))
    return listed.where(F.col("count") >= (share - SKETCH_ERROR) * F.col("n")).select(F.col("item").alias("address"), F.col("count").alias("est_count"))


def address_features(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Activity profile per address from real transfers and contract listings.

    Columns: ``address``, transfer counts in and out, log-scaled value in and
    out, distinct counterparties, active days, the share of value received
    and whether the address is a listed contract.  Distinct values are counted
    exactly, by grouping twice, so no address needs a sketch in memory.
    """
    from ledgerlens.operators.legs import IN, transfer_legs

    legs = transfer_legs(tx)
    zero = F.lit(0).cast("decimal(38,0)")
    pairs = legs.groupBy("address", "counterparty").agg(
        F.count_if(F.col("direction") == IN).alias("legs_in"),
        F.count_if(F.col("direction") != IN).alias("legs_out"),
        F.sum(F.when(F.col("direction") == IN, F.col("value"))).alias("received"),
        F.sum(F.when(F.col("direction") != IN, F.col("value"))).alias("sent"),
    )
    flows = pairs.groupBy("address").agg(
        F.sum("legs_in").alias("legs_in"),
        F.sum("legs_out").alias("legs_out"),
        F.coalesce(F.sum("received"), zero).alias("received"),
        F.coalesce(F.sum("sent"), zero).alias("sent"),
        F.count("counterparty").alias("counterparties"),
    )
    days = legs.select("address", F.floor(F.col("block_timestamp") / 86400).alias("day")).distinct()
    per = flows.join(days.groupBy("address").agg(F.count("day").alias("active_days")), "address")
    known = contracts.select("address").distinct().withColumn("is_contract", F.lit(1.0))
    total = F.col("received").cast("double") + F.col("sent").cast("double")
    return per.join(known, "address", "left").select(
        "address",
        F.log1p(F.col("legs_in").cast("double")).alias("log_legs_in"),
        F.log1p(F.col("legs_out").cast("double")).alias("log_legs_out"),
        F.log1p(F.col("received").cast("double") / 1e18).alias("log_received"),
        F.log1p(F.col("sent").cast("double") / 1e18).alias("log_sent"),
        F.log1p(F.col("counterparties").cast("double")).alias("log_counterparties"),
        F.log1p(F.col("active_days").cast("double")).alias("log_active_days"),
        F.when(total > 0, F.col("received").cast("double") / total).otherwise(F.lit(0.5)).alias("received_share"),
        F.coalesce(F.col("is_contract"), F.lit(0.0)).alias("is_contract"),
    )


FEATURES = [
    "log_legs_in", "log_legs_out", "log_received", "log_sent",
    "log_counterparties", "log_active_days", "received_share", "is_contract",
]


def address_behavior_clusters(tx: DataFrame, contracts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster addresses by activity profile with distributed k-means.

    Features are standardised, then Spark ML's k-means (k-means|| start)
    assigns each address a ``cluster``; clusters are numbered by size,
    largest first, so exchanges and busy contracts fall in the small, heavy
    clusters and ordinary users in the large ones.  Columns: ``address,
    cluster`` and the features.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.sql import Window

    feats = address_features(tx, contracts).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="_c", k=k, seed=seed, maxIter=30),
    ])
    scored = pipeline.fit(feats).transform(feats).drop("_raw", "_x")
    sizes = scored.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"))
    order = sizes.select("_c", (F.row_number().over(Window.orderBy(F.desc("_n"), "_c")) - 1).alias("cluster"))
    return scored.join(F.broadcast(order), "_c").select("address", F.col("cluster").cast("int"), *FEATURES)
