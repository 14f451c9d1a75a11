"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words.  The search looks at the
last few words of the current position: a shift table says how far no pattern
can end, so most positions are never looked at; where the shift is zero, the
bucket of patterns with that ending is compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

WINDOW_WORDS = 13
BLOCK_WORDS = 3
MAX_BLOCK_BYTES = 4 * 1024 * 1024

# A-Z is lower-cased; words are runs of ASCII letters, digits and any non-ASCII characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def search_words(text: str | None) -> list[bytes]:
    """Words that take part in the search, as UTF-8 bytes; NULL has none."""
    return _WORD.findall((text or "").encode("utf-8", "replace").lower())


class PatternSearch:
    """Wu-Manber tables for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[int]]):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.patterns = patterns
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.default), length - end)
            self.endings[pattern[length - self.block :]].append(pattern)

    def occurrences(self, words: Sequence[bytes]) -> Iterable[tuple[int, set[int]]]:
        """``(start, items)`` of every occurrence of every pattern."""
        end, block, length = self.length, self.block, self.length
        while end <= len(words):
            key = tuple(words[end - block : end])
            step = self.shift.get(key, self.default)
            if step:
                end += step
                continue
            here = tuple(words[end - length : end])
            for pattern in self.endings[key]:
                if pattern == here:
                    yield end - length, self.patterns[pattern]
                    break
            end += 1


def build_searches(items: Sequence[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> tuple[list[PatternSearch], list[str | None]]:
    """One search per pattern length.  An item shorter than ``window`` words is one pattern; an empty one is none."""
    by_length: dict[int, dict[tuple[bytes, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
    for number, (_, text) in enumerate(items):
        words = search_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start : start + length])].add(number)
    return [PatternSearch(n, dict(p)) for n, p in sorted(by_length.items())], [item for item, _ in items]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


FOUND = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
    out: str = "passages",
) -> DataFrame:
    """Add ``out``: ``n_words``, the hit word ``spans`` and the benchmark ``items`` of each document.

    ``docs`` has ``text``; ``benchmark`` has ``item_id, text``.  The benchmark
    is searched for in blocks of about ``max_block_bytes`` of text, one pass
    over the documents each, so its size is not limited; between passes the
    result is checkpointed.  NULL texts have no words.  Items whose id is
    NULL mark words but are not listed.  Any other column is kept, and one
    already named ``out`` is replaced.
    """
    known = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // max_block_bytes))
    result = docs.withColumn(out, F.lit(None).cast(FOUND))
    if blocks > 1:
        checkpoint_dir(docs.sparkSession)
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        items = [(row["item_id"], row["text"]) for row in part]
        search = _search_column(docs, items, window)
        result = result.withColumn(out, search("text", out))
        if block + 1 < blocks:
            result = result.checkpoint()
    return result


def _search_column(docs: DataFrame, items: list[tuple[str | None, str]], window: int):
    """The search for one block of items, merged with what earlier blocks found."""
    shipped = docs.sparkSession.sparkContext.broadcast(items)
    tables: list[tuple[list[PatternSearch], list[str | None]]] = []

    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        if not tables:
            tables.append(build_searches(shipped.value, window))
        searches, names = tables[0]
        rows = []
        for text, spans_before, items_before in zip(texts, earlier["spans"], earlier["items"], strict=True):
            words = search_words(text)
            spans = [] if spans_before is None else [(s["start"], s["end"]) for s in spans_before]
            found = set() if items_before is None else set(items_before)
            for one in searches:
                for start, numbers in one.occurrences(words):
                    spans.append((start, start + one.length))
                    found.update(names[n] for n in numbers)
            found.discard(None)
            rows.append((len(words), [{"start": a, "end": b} for a, b in merge_spans(spans)], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return F.pandas_udf(search, FOUND)


def hit_words(passages: str = "passages"):
    """Number of words covered by hit spans."""
    return F.aggregate(F.col(passages)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(passages: str = "passages", *, share: int = 20):
    """True where benchmark passages make up at least one word in ``share``."""
    hits = hit_words(passages)
    return (hits > 0) & (hits * share >= F.col(passages)["n_words"])
