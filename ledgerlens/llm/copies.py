"""One row for each different text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import may_contain

NO_ID = (1 << 63) - 1


def text_key(text: Column) -> Column:
    """Digest by which exact copies are recognised; NULL reads as an empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def id_key(doc_id: Column) -> Column:
    """The id for comparing; NULL comes last."""
    return F.coalesce(doc_id.cast("bigint"), F.lit(NO_ID))


def first_copies(docs: DataFrame, copied: DataFrame) -> DataFrame:
    """``text_key, id, text`` of each different text, ``id`` being the smallest of its documents.

    ``copied`` has ``text_key, id`` of the texts that occur more than once.
    Only these texts are shuffled; a group of copies of any size leaves all
    but its first behind where they are read.
    """
    keyed = docs.select(text_key(F.col("text")).alias("text_key"), id_key(F.col("doc_id")).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    marked = keyed.withColumn("_copied", may_contain(copied, "text_key", F.col("text_key")))
    maybe = marked.where("_copied").drop("_copied")
    single = maybe.join(copied.select("text_key"), "text_key", "left_anti")
    first = maybe.join(copied, ["text_key", "id"], "left_semi").dropDuplicates(["text_key", "id"])
    return marked.where(~F.col("_copied")).drop("_copied").unionByName(single).unionByName(first)
