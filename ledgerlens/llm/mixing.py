"""Mix text sources to target weights.

The words of a source, documents laid end to end, are packed into blocks of
fixed length.  Each output shard draws its number of blocks per source from a
multinomial distribution over the targets.  The n-th block drawn from a
source is looked up through a pseudorandom permutation of the source's block
numbers, so no block comes a second time before all have come once, and the
blocks are joined by number.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.numbering import running_starts
from ledgerlens.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_BLOCKS = 1024
MAX_REPEATS = 3
SEED = 20

_WORD_AND_GAP = re.compile(WORD + r"[\x20\x09-\x0D]*")


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_key(source: Column) -> Column:
    """A name for joining on that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: DataFrame, *, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words out to the sources by weight, none above ``max_repeats`` times its size.

    ``sizes`` has ``key, source, source_size`` and ``weights`` has ``key, weight``,
    one row a source.  What a full source leaves over goes to the others by
    weight, until none is above its limit: sources fill up in the order of
    limit per weight, so one sorted pass over the sources finds the common
    level of the rest.  Returns ``sizes`` with ``target``.
    """
    ratio = F.col("_limit") / F.col("weight")
    limited = sizes.join(weights, "key").withColumn("_limit", F.col("source_size") * float(max_repeats))
    earlier = Window.orderBy(ratio, "key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = limited.withColumn("_level", left / open_weight)
    first_open = F.when(F.col("_level") < ratio, F.struct(ratio.alias("ratio"), "key", F.col("_level").alias("level")))
    common = F.min(first_open).over(everything)["level"]
    return level.withColumn("target", F.least("_limit", common * F.col("weight"))).select(*sizes.columns, "target")


def _shuffled_index(seed: int):
    """Pandas UDF: the place of ``position`` in a permutation of ``0 .. size - 1`` picked by ``key``.

    Four Feistel rounds permute the smallest even number of bits that holds
    the range; values that fall outside are permuted again.
    """

    def mix(value: np.ndarray, key: np.ndarray) -> np.ndarray:
        x = (value ^ key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))

    def place(position: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        out = position.to_numpy(dtype=np.uint64, copy=True)
        limit = size.to_numpy(dtype=np.uint64)
        keys = key.to_numpy(dtype=np.int64).astype(np.uint64) ^ np.uint64(seed)
        half = np.ceil(np.log2(np.maximum(limit, 2).astype(float)) / 2 + 1e-9).astype(np.uint64)
        mask = (np.uint64(1) << half) - np.uint64(1)
        todo = np.arange(len(out))
        while len(todo):
            bits, low, k = half[todo], mask[todo], keys[todo]
            left, right = out[todo] >> bits, out[todo] & low
            for step in range(4):
                left, right = right, left ^ (mix(right, k + np.uint64(step)) & low)
            out[todo] = (left << bits) | right
            todo = todo[out[todo] >= limit[todo]]
        return pd.Series(out.astype(np.int64))

    return F.pandas_udf(place, "bigint")


def draw_blocks(sources: DataFrame, *, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """The blocks of the mix: ``shard, key, draw, block, words``.

    ``sources`` has ``key, source_size, target``.  Every place of a shard picks
    a source with probability proportional to its target, which makes the
    counts of a shard multinomial.  Draws beyond a source's target are left
    out and those still missing close the mix in shards of their own, so each
    source gives exactly its target, rounded to a word: the last block is cut.
    """
    spark = sources.sparkSession
    wanted = F.round("target").cast("bigint")
    plan = (
        sources.where((F.col("source_size") > 0) & (wanted > 0))
        .withColumn("wanted", wanted)
        .withColumn("full_blocks", F.expr(f"source_size div {block_words}"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("draws", F.expr("wanted div source_size") * F.col("blocks") + F.ceil(F.expr("wanted % source_size") / block_words))
        .withColumn("until", F.sum("draws").over(Window.orderBy("key")))
        .select("key", "source_size", "wanted", "full_blocks", "blocks", "draws", "until")
        .checkpoint()
    )
    total = plan.agg(F.coalesce(F.sum("draws"), F.lit(0)).alias("draws"), F.count(F.lit(1)).alias("sources")).first()
    shards = -(-total["draws"] // shard_blocks)
    # Cut the line of all draws into equal cells; a place meets the few sources that reach into its cell.
    cell = max(1, total["draws"] // max(4 * total["sources"], 1))
    cells = plan.select("key", "until", (F.col("until") - F.col("draws")).alias("since")).withColumn(
        "cell", F.explode(F.sequence(F.expr(f"since div {cell}"), F.expr(f"(until - 1) div {cell}")))
    )
    points = spark.range(shards * shard_blocks).select(
        F.expr(f"id div {shard_blocks}").alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(total["draws"], 1))).alias("point")
    )
    picked = points.withColumn("cell", F.expr(f"point div {cell}")).join(cells, "cell").where("point >= since and point < until")
    counts = picked.groupBy("key", "shard").agg(F.count(F.lit(1)).alias("n"))
    numbered = running_starts(counts, shards * max(total["sources"], 1), "key", ["shard"], {"first": "n"})
    drawn = numbered.select("key", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("draw"))
    missing = (
        plan.join(counts.groupBy("key").agg(F.sum("n").alias("n")), "key", "left")
        .where(F.coalesce("n", F.lit(0)) < F.col("draws"))
        .select("key", F.explode(F.sequence(F.coalesce("n", F.lit(0)), F.col("draws") - 1)).alias("draw"))
        .select("key", (shards + F.expr(f"draw div {shard_blocks}")).alias("shard"), "draw")
    )
    place = F.col("draw") % F.col("blocks")
    taken_before = F.expr("draw div blocks") * F.col("source_size") + place * block_words
    # The short last block keeps the last place of each pass, so the words before any draw are known.
    full = F.greatest(F.col("full_blocks"), F.lit(1))
    shuffled = _shuffled_index(seed)(F.least(place, full - 1), full, F.xxhash64("key", F.expr("draw div blocks")))
    return (
        drawn.unionByName(missing)
        .join(plan, "key")
        .where("draw < draws")
        .select(
            "shard",
            "key",
            "draw",
            F.when(place < F.col("full_blocks"), shuffled).otherwise(place).alias("block"),
            F.least(F.lit(block_words), F.col("source_size") - place * block_words, F.col("wanted") - taken_before).alias("words"),
        )
    )


def _slices(texts: pd.Series, pieces: pd.Series) -> pd.Series:
    """The text of each piece of a document, white space included."""
    out = []
    for text, parts in zip(texts, pieces, strict=True):
        ends = [0, *(m.end() for m in _WORD_AND_GAP.finditer(text or ""))]
        out.append([text[ends[p["skip"]] : ends[p["skip"] + p["n"]]] for p in parts])
    return pd.Series(out, dtype=object)


def place_documents(docs: DataFrame, rows: int) -> DataFrame:
    """Add ``row, start``: how many documents and words of the same source lie before each document.

    ``docs`` has ``key, doc_id, size``.  ``key, row`` identifies a document
    even where ids repeat.
    """
    return running_starts(docs.withColumn("_one", F.lit(1)), rows, "key", ["doc_id", "size"], {"row": "_one", "start": "size"}).drop("_one")


def mix_sources(placed: DataFrame, sources: DataFrame, *, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mix as pieces of documents: ``shard, draw, key, row, doc_id, skip, words`` and, if given, ``text``.

    ``placed`` comes from :func:`place_documents`; with a ``text`` column each
    piece carries its slice of it.  ``sources`` has ``key, source_size,
    target``.  A shard's text is its pieces ordered by ``key, draw, start``.
    """
    checkpoint_dir(placed.sparkSession)
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))

    def piece(block: Column) -> Column:
        since = F.greatest(F.col("start"), block * block_words)
        until = F.least(end, (block + 1) * block_words)
        return F.struct(block.alias("block"), (since - F.col("start")).cast("int").alias("skip"), (until - since).cast("int").alias("n"))

    full = placed.where("size > 0").withColumn("pieces", F.transform(blocks, piece))
    columns = ["key", "row", "doc_id", "start"]
    if "text" in placed.columns:
        cut = full.withColumn("texts", F.pandas_udf(_slices, "array<string>")("text", "pieces"))
        parts = cut.select(*columns, F.inline(F.arrays_zip("pieces", "texts"))).select(*columns, "pieces.*", F.col("texts").alias("text"))
    else:
        parts = full.select(*columns, F.inline("pieces"))
    drawn = draw_blocks(sources, block_words=block_words, seed=seed).withColumnRenamed("words", "block_words")
    # A block that is cut short gives only its first words.
    words = F.least(F.col("n").cast("bigint"), F.col("block") * block_words + F.col("block_words") - F.col("start") - F.col("skip"))
    mixed = parts.join(drawn, ["key", "block"]).withColumn("words", words).where("words > 0")
    if "text" in placed.columns:
        pattern = F.concat(F.lit(rf"^[\x20\x09-\x0D]*(?:{WORD}[\x20\x09-\x0D]*){{"), F.col("words").cast("string"), F.lit("}"))
        first_words = F.call_function("regexp_extract", F.col("text"), pattern, F.lit(0))
        mixed = mixed.withColumn("text", F.when(F.col("words") < F.col("n"), first_words).otherwise(F.col("text")))
    return mixed.select("shard", "draw", "key", "row", "doc_id", "skip", "words", *(["text"] if "text" in placed.columns else []))
