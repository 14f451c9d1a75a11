"""Corpus operators against brute-force versions on small texts made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat_format,
    decontamination,
    mixing,
    pseudonyms,
    quality_classifier,
    repeated_passages,
    repetition,
    toxicity,
    url_filter,
)
from ledgerlens.llm.bloom import may_contain
from ledgerlens.llm.suffix_array import enhanced_suffix_array
from ledgerlens.session import shuffles_dropped_early

DOCS = "doc_id bigint, text string, source string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of several kinds: unrelated, copied, edited, sharing a passage, repeating themselves, empty and NULL."""
    base, passage = _words(1, 300), " ".join(_words(2, 25))
    edited = base.copy()
    edited[150] = "changed"
    texts = [" ".join(base), " ".join(edited), " ".join(base), *(" ".join(_words(s, 120)) for s in range(10, 16))]
    texts += [f"{' '.join(_words(20, 40))} {passage} {' '.join(_words(21, 40))}", f"{passage} {' '.join(_words(22, 30))}"]
    texts += ["word " * 400, "ééé " * 60, "", None, "one", "one"]
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}") for i, t in enumerate(texts)] + [(None, texts[3], "s0"), (4, texts[5], "s1"), (4, texts[4], "s1")]
    return spark.createDataFrame(rows, DOCS)


def test_suffix_array_is_sorted_with_right_prefixes():
    for seed in range(30):
        text = random.Random(seed).choices(range(3), k=seed * 3)
        order, lcp = enhanced_suffix_array(np.array(text, dtype=np.int64))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for before, here, shared in zip(order, order[1:], lcp[1:], strict=False):
            a, b = text[before:], text[here:]
            assert shared == next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _check_repeats(docs):
    """Compare with the first document of every string."""
    rows = docs.collect()
    size, last = repeated_passages.MIN_BYTES, 1 << 63
    first: dict[bytes, int] = {}
    for r in rows:
        data = (r["text"] or "").encode()
        for i in range(len(data) - size + 1):
            first[data[i : i + size]] = min(first.get(data[i : i + size], last), last if r["doc_id"] is None else r["doc_id"])
    expected = Counter()
    for r in rows:
        data, mine = (r["text"] or "").encode(), last if r["doc_id"] is None else r["doc_id"]
        gone = {j for i in range(len(data) - size + 1) if first[data[i : i + size]] < mine for j in range(i, i + size)}
        spans = sum(i - 1 not in gone for i in gone)
        expected[r["doc_id"], bytes(b for i, b in enumerate(data) if i not in gone), len(gone), spans] += 1
    got = repeated_passages.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in got) == expected


def test_repeated_passages_match_all_strings(docs):
    _check_repeats(docs)


def test_repeated_passages_allow_any_column_names(docs):
    names = ["spans", "first_id", "copies", "_key", "text_key", "id", "known", "doc", "a.b", "n_spans"]
    named = docs.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    _check_repeats(named)
    assert repeated_passages.remove_repeats(named).columns == [*docs.columns, *names[:-1], "kept", "n_removed", "n_spans"]


def test_no_group_takes_all_texts_around_a_popular_passage(spark):
    passage, n = " ".join(_words(40, 30)), 1500
    texts = [f"{' '.join(_words(1000 + i, 12))} {passage} {' '.join(_words(5000 + i, 12))}" for i in range(n)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    _check_repeats(docs)
    dealt = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("owner"), F.pmod(F.xxhash64("text"), F.lit(8)).alias("part"))
    popular = repeated_passages.popular_substrings(dealt, sum(map(len, texts)))
    runs = repeated_passages._runs_of_texts(dealt, repeated_passages._shared_anchors(dealt, 8, popular), 8, popular)
    most = runs.where("run is not null and part < 8").groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert most < repeated_passages.POPULAR * repeated_passages.SAMPLED < n
    packed = b"".join(bytes(r["run"]) for r in runs.where("part >= 8").select("run").collect())
    strings = np.frombuffer(packed, dtype=repeated_passages.STRING)
    assert 0 < np.unique(strings["hash"], return_counts=True)[1].max() <= 8  # one for each group of texts


def test_search_for_shared_anchors_leaves_texts_where_they_are(spark):
    texts = [" ".join(_words(i // 2, 40)) for i in range(12)]
    dealt = spark.createDataFrame([(t, i % 4) for i, t in enumerate(texts)], "text string, part bigint")
    popular = repeated_passages.HashSet(np.empty(0, dtype=np.uint64))
    shared = repeated_passages._shared_anchors(dealt, 8, popular)
    shuffles = shared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles == 1  # of anchors
    found = {part: set() for part in range(4)}
    for row in shared.collect():
        found[row["part"]] |= {row["of"] << 32 | int(a) for a in np.frombuffer(row["anchors"], dtype=np.uint32)}
    codes = [set(repeated_passages._codes(repeated_passages._deal(t, popular)[1][2], 8).tolist()) for t in texts]
    groups = [set().union(*codes[part::4]) for part in range(4)]
    assert found == {part: {c for c in groups[part] if sum(c in g for g in groups) > 1} for part in range(4)}


def test_filter_of_many_keys_is_quick_and_drops_none(spark):
    keys = spark.range(100_000).select(F.col("id").cast("string").alias("key"))
    asked = spark.range(90_000, 200_000).select("id", F.col("id").cast("string").alias("value"))
    begun = time.monotonic()
    found = asked.where(may_contain(keys, "key", F.col("value"))).groupBy((F.col("id") < 100_000).alias("held")).count()
    counts = {r.held: r["count"] for r in found.collect()}
    assert time.monotonic() - begun < 40  # minutes, if the time grows with the square of the keys
    assert counts[True] == 10_000
    assert counts.get(False, 0) < 2_000


def test_shuffle_files_go_when_a_step_ends(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)

    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "/shuffle_" in name}

    known = shuffle_files()
    with shuffles_dropped_early(spark):
        kept = spark.range(1000).repartition(4, "id").checkpoint()
    until = time.monotonic() + 20
    while shuffle_files() - known and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffle_files() - known
    assert kept.count() == 1000
    assert spark.conf.get(setting, None) == before


def test_mix_reaches_each_target(docs):
    sized = docs.select("doc_id", "source", mixing.source_key(F.col("source")).alias("key"), mixing.word_count(F.col("text")).alias("size"), "text")
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = mixing.source_targets(sizes, sizes.select("key", F.when(F.col("key") == "", 50).otherwise(1).alias("weight")))
    placed = mixing.place_documents(sized.drop("source"), docs.count())
    pieces = mixing.mix_sources(placed, targets, block_words=16).collect()
    assert all(len(p["text"].split()) == p["words"] for p in pieces)
    taken = Counter()
    for p in pieces:
        taken[p["key"]] += p["words"]
    rows = targets.collect()
    assert {r["key"]: round(r["target"]) for r in rows} == dict(taken)
    assert sum(r["target"] for r in rows) == pytest.approx(sum(r["source_size"] for r in rows))
    assert max(r["target"] / r["source_size"] for r in rows) <= mixing.MAX_REPEATS


def test_benchmark_windows_match_plain_search(spark, docs):
    items = [("a", " ".join(_words(2, 25))), ("b", "One"), ("c", None), ("d", "--"), (None, " ".join(_words(10, 20)))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 60):
        for r in decontamination.find_benchmark_passages(docs, benchmark, max_block_bytes=block_bytes).collect():
            words, hit, found = decontamination.search_words(r["text"]), set(), set()
            for item, text in items:
                pattern = decontamination.search_words(text)
                n = min(13, len(pattern))
                windows = {tuple(pattern[i : i + n]) for i in range(len(pattern) - n + 1)} if n else set()
                at = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
                hit.update(j for i in at for j in range(i, i + n))
                found.update({item} - {None} if at else set())
            spans = {j for s in r["passages"]["spans"] for j in range(s["start"], s["end"])}
            assert (r["passages"]["n_words"], spans, r["passages"]["items"]) == (len(words), hit, sorted(found))


def test_url_rules_match_plain_search(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow")]
    urls = ["http://A.com/x/1?q", "https://c.b.a.com/x/", "http://ba.com/x/", "http://a.com", "ftp://a.org/x/", "a.com/x/", "", None, "http://a.com/x/1?q", "://a.com/x/#://b.com/"]
    pages = spark.createDataFrame([(u, "other") for u in urls], "url string, verdict string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    expected = ["a.com/x/", "b.a.com/x/", "com/", None, None, None, None, None, "a.com/x/", "a.com/x/"]
    assert Counter((r["url"], r["rule"]) for r in got) == Counter(zip(urls, expected, strict=True))
    assert {r["verdict"] for r in got if r["rule"] == "a.com/x/"} == {"block"}


def test_pseudonyms_keep_format_and_links():
    """All personal data here is invented."""
    permutation = pseudonyms.Permutation(b"test")
    assert sorted(permutation.below(i, 1000, "t") for i in range(1000)) == list(range(1000))
    text = "Card 4111111111111111, jo.1@mail.example.com, +1 (017) 555-7713, 10.20.30.40, born 1980-02-29."
    new, counts = pseudonyms.pseudonymise(permutation, text)
    assert counts == {"email": 1, "phone": 1, "address": 1, "account": 1, "date": 1, "secret": 0}
    assert not any(part in new for part in ("4111111111111111", "jo.1@", "555-7713", "10.20.30.40", "1980-02-29"))
    card = [int(c) for c in new[5:21]]
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise(permutation, "x 4111111111111111")[0] == "x " + new[5:21]


def test_only_valid_account_numbers_change():
    """The numbers are invented or public test numbers."""
    permutation = pseudonyms.Permutation(b"test")

    def replaced(text: str) -> str:
        return pseudonyms.pseudonymise(permutation, text)[0]

    for text in ("4111111111111112", "order 1234567890123456 12", "4111 1111 1111 1112", "12 34 56 78 90 12 34 5", " ".join(map(str, range(1980, 2020)))):
        assert pseudonyms.pseudonymise(permutation, text) == (text, dict.fromkeys(pseudonyms.KINDS, 0))
    for card in ("4111111111111111", "4111 1111 1111 1111", "3782-822463-10005", "41111111 11111111"):
        assert replaced(card) != card
    for card in ("4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"):
        for around in ("{} 12", "12 {}", "{}-123", "{0} {0}", "+1 202 555 0143 {}"):
            assert replaced(around.format(card)).endswith(around.format(replaced(card))[-len(card) :])
            assert replaced(card) in replaced(around.format(card))
    assert replaced("202-555-0143 12345") == replaced("202-555-0143") + " 12345"


def test_dates_are_found_in_all_written_forms():
    """All dates here are invented."""
    permutation = pseudonyms.Permutation(b"test")

    def replaced(text: str) -> str:
        return pseudonyms.pseudonymise(permutation, text)[0]

    year, month, day = map(int, replaced("1980-03-02").split("-"))
    assert (year, month, day) != (1980, 3, 2)
    forms = ["{2}.{1}.{0}", "{2}/{1}/{0}", "{0}-{1}-{2}", "{2:02}.{1:02}.{0}", "{2:02}/{1:02}/{0}", "{0}-{1:02}-{2:02}"]
    for form in forms:
        old, new = form.format(1980, 3, 2), form.format(year, month, day)
        for around in ("{}", "{}T10:00", "{} 10:00", "born {}.", "{}, {}", "({})"):
            assert replaced(around.format(old, old)) == around.format(new, new)
    assert replaced("2.3.1980-2.3.1980 1980-03-02/1980-03-02").count("1980") == 0
    for text in ("31.2.1980", "1.2.3.1980", "1/2/3/1980", "1980-2-30", "2.3.1980x", "1980-02-29Tea", "2.3.198"):
        assert replaced(text) == text


def test_repetition_counts_match_plain_search(docs):
    for r in docs.select("text", repetition.repetition(F.col("text")).alias("r")).collect():
        words = (r["text"] or "").split()
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (r["r"]["n_words"], r["r"]["n_repeat_words"]) == (len(words), len(repeated))


def test_conversations_read_back(spark):
    """Made-up turns that hold control strings of the template and of others."""
    turns = [(1, 1, "user", "<|end|> [INST]"), (1, 2, "user", "<\\\\|next|>"), (1, 3, "assistant", "</s> ok"), (1, 4, "assistant", None), (None, 1, None, "x")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    back = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.trained_text(F.col("segments")).alias("loss")).collect()
    got = {r["conv_id"]: ([tuple(t) for t in r["t"]], r["loss"]) for r in back}
    assert got == {1: ([(role, text or "") for _, _, role, text in turns[:4]], "</s> ok"), None: ([("", "x")], "")}


def test_any_role_reads_back(spark):
    """Made-up roles that look like parts of the template."""
    roles = ["end", "next", "\\end", "\\\\next", "a|>b", "|\\>", "<|end|>", "|", ">", "|>", "end\n", "<|", "\\", "endless"]
    turns = [(i, 1, role, f"text {i}") for i, role in enumerate(roles)] + [(99, i, role, "same") for i, role in enumerate(roles)]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t")).collect()}
    assert got == {**{i: [(role, f"text {i}")] for i, role in enumerate(roles)}, 99: [(role, "same") for role in roles]}


def test_neighbours_are_exact():
    texts = [" ".join(random.Random(s).choices("abcdefghijklmnop", k=12)) for s in range(300)]
    labels = np.array([t.count("a") > 1 for t in texts], dtype=float)
    seen = Counter(w for t in texts for w in set(t.split()))
    index = toxicity.ExampleIndex(list(range(300)), texts, labels, dict(seen), 300)
    vectors = [dict(zip(*map(np.ndarray.tolist, index.vector(t)), strict=True)) for t in texts]
    for query in range(0, 300, 25):
        _, cosine = index.nearest(*index.vector(texts[query]), k=5)
        plain = sorted((sum(w * v.get(t, 0.0) for t, w in vectors[query].items()) for v in vectors), reverse=True)
        assert cosine == pytest.approx(plain[:5])


def test_scores_tell_held_out_documents_apart(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_classifier.fit_quality_model(docs, labels)
    held = docs.join(labels, "doc_id").where("crc32(cast(doc_id as string)) % 5 = 0")
    scored = held.select("quality", quality_classifier.quality_score(model, F.col("text")).alias("score")).toPandas()
    assert ((scored["score"] >= 0.3) == (scored["quality"] == 1)).mean() > 0.9
