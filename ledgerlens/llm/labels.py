"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are never learned from: crc32 of the id, modulo 5, is 0.

    A NULL id counts as an empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def sample_labels(labels: DataFrame, label: str, max_rows: int, *, salt: str) -> DataFrame:
    """``doc_id, target``: a sample of about ``max_rows`` labelled ids, the same on every run.

    Ids are kept whose hash falls under a threshold, so no sort or single
    task is involved.  Held-out ids and rows without id or label are left
    out; an id labelled more than once gets its mean label.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.avg(F.col(label).cast("double")).alias("target"))
    )
    total = known.count()
    if total <= max_rows:
        return known
    position = F.crc32(F.concat_ws(":", F.lit(salt), F.col("doc_id").cast("string")).cast("binary"))
    return known.where(position < int(HASH_RANGE * max_rows / total))
