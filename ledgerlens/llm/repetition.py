"""Quality rules on what a text repeats, from a suffix array over its words.

Intervals of common prefixes in the suffix array are the repeated strings of
a text.  Their spans, put together, say how much of the text is repetition;
the longest one says whether a whole part was pasted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mix, word_hashes
from ledgerlens.llm.suffix_array import covered, enhanced_suffix_array, longest_repeats

SHORT_WINDOW = 3
REPEAT_WORDS = 10
MAX_REPEATED_SHARE = 0.4
MAX_LONGEST_SHARE = 0.35
MAX_BATCH_WORDS = 500_000

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = "\t\n\x0b\x0c\r "

MEASURES = ["n_words", "n_repeat_words", "n_covered", "longest", "word_chars", "n_symbols", "n_dup_lines"]


def _character_counts(text: str | None) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that equal an earlier line."""
    text = text or ""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines))


def _batches(texts: pd.Series) -> Iterator[list[np.ndarray]]:
    """Word hashes of the texts in groups of bounded size; a longer text is a group of its own."""
    batch, size = [], 0
    for text in texts:
        words = word_hashes(text)
        if batch and size + len(words) > MAX_BATCH_WORDS:
            yield batch
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    if batch:
        yield batch


def measure_repetition(texts: pd.Series) -> pd.DataFrame:
    """``MEASURES`` of each text; one suffix array serves a whole batch of texts.

    Words are hashed together with the number of their text, so strings of
    different texts never match.
    """
    parts = []
    for batch in _batches(texts):
        sizes = np.array([len(w) for w in batch])
        owner = np.repeat(np.arange(len(batch)), sizes)
        tokens = mix(np.concatenate(batch) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
        repeat = longest_repeats(*enhanced_suffix_array(tokens))
        table = {"n_words": sizes}
        for name, least, cut in (("n_repeat_words", SHORT_WINDOW, SHORT_WINDOW), ("n_covered", REPEAT_WORDS, None)):
            starts = np.flatnonzero(repeat >= least)
            lengths = np.full(len(starts), cut) if cut else repeat[starts]
            table[name] = np.bincount(owner[covered(starts, lengths, len(tokens))], minlength=len(batch))
        longest = np.zeros(len(batch), dtype=np.int64)
        np.maximum.at(longest, owner, repeat)
        table["longest"] = longest
        parts.append(pd.DataFrame(table))
    if not parts:
        return pd.DataFrame(columns=MEASURES, dtype="int64")
    measures = pd.concat(parts, ignore_index=True)
    measures[MEASURES[4:]] = [_character_counts(t) for t in texts]
    return measures[MEASURES]


def repetition(text: Column) -> Column:
    """A struct with ``MEASURES`` of each text; NULL and blank texts have zeros.

    ``n_repeat_words`` counts words in three-word windows that occur again,
    ``n_covered`` words in repeated strings of ten words or more and
    ``longest`` the words of the longest repeated string.  ``word_chars`` are
    characters outside white space, ``n_symbols`` those of ``SYMBOLS`` and
    ``n_dup_lines`` lines with a word that equal an earlier one.
    """

    def measure(texts: pd.Series) -> pd.DataFrame:
        return measure_repetition(texts)

    return F.pandas_udf(measure, f"struct<{', '.join(f'{name}: bigint' for name in MEASURES)}>")(text)


def repeats_little(measures: str) -> Column:
    """The rule: long repeats cover at most two fifths of the words and the longest at most 35 percent of them."""
    words = F.col(f"{measures}.n_words")
    longest = F.when(F.col(f"{measures}.longest") >= REPEAT_WORDS, F.col(f"{measures}.longest")).otherwise(0)
    return (F.col(f"{measures}.n_covered") <= MAX_REPEATED_SHARE * words) & (longest <= MAX_LONGEST_SHARE * words)
