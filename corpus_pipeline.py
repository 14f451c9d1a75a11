"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of
``docs``; its result is written as Parquet and read again for the next one.
All but the last return the columns of ``documents``, whatever their names.  The
folder also holds the ``labels`` and ``benchmark`` tables.

A NULL text reads as empty and stays NULL, a NULL id or source is a value like any
other, and empty tables give empty results.  Of equal documents under one id one
row stays; of near-duplicates the one with the smallest id, NULL last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, near_duplicates, pseudonyms, quality_classifier, reports
from ledgerlens.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_classifier.fit_quality_model(docs, reports.read(spark, folder, "labels"))
    return docs.where(quality_classifier.quality_score(model, F.col("text")) >= reports.QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents contaminated by benchmark passages."""
    found = decontamination.find_benchmark_passages(docs, reports.read(spark, folder, "benchmark"), out="_passages")
    return found.where(~decontamination.is_contaminated("_passages")).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    replaced = docs.withColumn("text", pseudonyms.with_pseudonyms(F.col("text"), reports.pseudonym_key(spark))["text"])
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights: the training text in pieces of documents."""
    return reports.mixed_corpus(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each written under the shared checkpoint folder."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = reports.read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
