"""Blocked Bloom filters as Spark expressions.

All bits of a key lie in one 64-bit word, so a test reads a single number.
The filter has a largest size, however many keys it holds: with very many
keys it lets more through, and never drops a key that it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
BITS_PER_KEY = 16
MAX_WORDS = 1 << 17  # 1 MB
PROBES = 4


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key within its word."""
    mask = F.lit(0).cast("bigint")
    for probe in range(PROBES):
        place = F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return mask


def may_contain(keys: DataFrame, key: str, value: Column) -> Column:
    """False only where ``value`` is none of ``keys[key]``; the filter reaches the tasks as one small array."""
    words = min(MAX_WORDS, max(1, -(-keys.count() * BITS_PER_KEY // WORD_BITS)))
    # Every word has a row, so sorting puts each at its place and none has to be looked up.
    empty = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    masks = keys.select(_word(F.col(key), words).alias("word"), _mask(F.col(key)).alias("bits")).unionByName(empty)
    filled = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = filled.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"])
    return F.element_at(table.scalar(), _word(value, words) + 1).bitwiseAND(_mask(value)) == _mask(value)
