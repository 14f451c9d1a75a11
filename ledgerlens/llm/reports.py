"""Corpus reports: each applies one operator to the tables of a folder.

A folder holds ``documents`` (``doc_id, text, lang, source``), ``labels``
(``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``), ``pages``
(``page_id, url``), ``conversations`` (``conv_id, turn, role, text``) and
``embeddings`` (``vec_id, embedding``) as Parquet.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat_format,
    decontamination,
    mixing,
    near_duplicates,
    nearest_neighbours,
    prefix_trie,
    pseudonyms,
    quality_classifier,
    repeated_passages,
    repetition,
    structure_repair,
    toxicity,
    url_filter,
)
from ledgerlens.llm.batches import use_small_batches
from ledgerlens.llm.labels import held_out

QUALITY_THRESHOLD = 0.3

# Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret in ``spark.ledgerlens.pseudonymKey``, or a new one for this call.

    Set it to link pseudonyms across runs; keep it as safe as the data.
    """
    return spark.conf.get("spark.ledgerlens.pseudonymKey", secrets.token_hex(32)).encode()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``."""
    docs = read(spark, folder, "documents")
    model = quality_classifier.fit_quality_model(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_classifier.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted`` and the nearest example."""
    docs = read(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(docs, F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence", "t.cosine")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones.

    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, lengths in bytes.
    """
    cut = repeated_passages.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col("n_removed").cast("bigint").alias("n_removed"),
        F.col("n_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id, class_id, kept``; the smallest id of a class is kept."""
    classes = near_duplicates.near_duplicate_classes(read(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = decontamination.find_benchmark_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        decontamination.hit_words().alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced: ``doc_id, text`` and the number of values of each kind."""
    replaced = read(spark, folder, "documents").select("doc_id", pseudonyms.with_pseudonyms(F.col("text"), pseudonym_key(spark)).alias("p"))
    return replaced.select("doc_id", "p.text", *[F.col(f"p.{k}").alias(f"n_{k}") for k in pseudonyms.KINDS])


def _sources(sized: DataFrame) -> DataFrame:
    """``key, source_size, target`` of each source: weights 1, 2, 3 in turn, by name, NULL last."""
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return mixing.source_targets(sizes, sizes.select("key", ((place - 1) % 3 + 1).alias("weight"))).select("key", "source_size", "target")


def mix_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document: ``doc_id, size, source_size, target, taken``."""
    mixing.checkpoint_dir(spark)
    docs = read(spark, folder, "documents")
    sized = docs.select(
        "doc_id", "source", mixing.source_key(F.col("source")).alias("key"), mixing.word_count(F.col("text")).alias("size")
    ).checkpoint()
    sources = _sources(sized).checkpoint()
    placed = mixing.place_documents(sized.drop("source"), sized.count()).checkpoint()
    taken = mixing.mix_sources(placed, sources).groupBy("key", "row").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["key", "row"], "left").join(sources, "key").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself as text: ``shard, draw, source, doc_id, words, text``, one row for each piece of a document."""
    mixing.checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "source", mixing.source_key(F.col("source")).alias("key"), mixing.word_count(F.col("text")).alias("size"), "text")
    sized = keyed.drop("text").checkpoint()
    sources = _sources(sized).checkpoint()
    placed = mixing.place_documents(keyed.drop("source"), sized.count())
    mixed = mixing.mix_sources(placed, sources)
    return mixed.select("shard", "draw", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).alias("source"), "doc_id", "words", "text")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on every page's URL: ``page_id, host, path, rule, verdict``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation.

    ``conv_id, n_turns, turns_sha256`` (role and text of each turn, each
    followed by a line feed), ``loss_chars, loss_sha256`` (text under the loss
    mask) and ``formatted_chars``.
    """
    formatted = chat_format.format_conversations(turns)
    back = chat_format.read_turns(F.col("formatted"))
    trained = chat_format.trained_text(F.col("segments"))
    read_back = formatted.select("conv_id", back.alias("turns"), trained.alias("trained"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept`` and the measures of long repeats, ``n_covered`` and
    ``longest``.  A document fails the base rules with fewer than 50 words or
    more than half of its words in repeated three-word windows.
    """
    measured = read(spark, folder, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("r"))
    failed = (F.col("r.n_words") < 50) | (100 * F.col("r.n_repeat_words") > 50 * F.col("r.n_words"))
    return measured.select(
        "doc_id",
        *[f"r.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & repetition.repeats_little("r")).alias("kept"),
        "r.n_covered",
        "r.longest",
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation named in ``conversations``.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` and
    ``repaired_sha256`` over the repaired turns, ``role:text`` joined by line feeds.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return structure_repair.repair_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")


def nearest_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth id, by inner product: ``query_id, rank, vec_id, score``."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
