"""Passages that repeat across documents, from enhanced suffix arrays.

Sorting all suffixes of a corpus in one place does not scale, so strings are
first dealt out by content.  Every string of ``min_bytes`` has one anchor, the
short substring with the smallest hash in it; equal strings have equal
anchors, so all their occurrences meet in the group of that anchor.  Substrings
that very many texts hold are anchors only where a string has no others: at the
edge of a popular passage the text around it decides on the group, and strings
inside such a passage are compared one by one, by their hashes.

1. Anchors that occur in a single text are dropped.
2. What is left of the texts, runs of strings with the same anchor, is dealt
   to the groups.  Of equal runs that are dealt together only the first
   document's goes on; the others are known to repeat it.
3. Each group sorts the suffixes of its runs.  A scan over their common
   prefixes with a stack walks the tree of intervals; an interval whose
   occurrences differ in the byte before them is a maximal repeat and is
   reported with all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import use_small_batches
from ledgerlens.llm.bloom import may_contain
from ledgerlens.llm.copies import first_copies, id_key, text_key
from ledgerlens.llm.hashing import HashSet, span_hashes, window_hashes
from ledgerlens.llm.suffix_array import covered, enhanced_suffix_array, stretches
from ledgerlens.session import checkpoint_dir, shuffles_dropped_early

MIN_BYTES = 50
ANCHOR_BYTES = 24
MAX_RUN = 64
GROUP_BYTES = 8_000_000  # text per group of anchors, on average
SORTED_BYTES = 50_000  # text in one suffix array, unless a single anchor has more
SAMPLED = 32  # one text in so many is searched for popular substrings
POPULAR = 16  # texts of the sample that hold a popular substring
MAX_POPULAR = 4_000_000
POPULAR_ANCHOR = np.uint64(1 << 63)  # anchors from here on are popular substrings


def anchored_runs(data: np.ndarray, popular: HashSet, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, count, anchor)`` of the runs of strings of ``min_bytes`` that share an anchor.

    Run ``i`` holds the strings that begin at ``start .. start + count - 1``.
    Popular substrings come after all others in the choice of an anchor.
    """
    strings = len(data) - min_bytes + 1
    if strings <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    hashes = _substrings(data)
    least, width, window = (hashes >> np.uint64(1)) + POPULAR_ANCHOR * popular.holds(hashes), 1, min_bytes - ANCHOR_BYTES + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:strings], least[window - width : window - width + strings])
    change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    size = np.diff(np.append(change, strings))
    pieces = -(-size // MAX_RUN)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(change, pieces) + part * MAX_RUN
    return start, np.minimum(MAX_RUN, np.repeat(change + size, pieces) - start), np.repeat(least[change], pieces)


def _substrings(data: np.ndarray) -> np.ndarray:
    """Hashes of all substrings that can be anchors."""
    return window_hashes(data, ANCHOR_BYTES)


def popular_substrings(texts: DataFrame, size: int) -> HashSet:
    """Substrings of so many texts that one group could not take them all, for texts of ``size`` bytes together.

    A sample of the texts shows which anchors are popular, and then which
    substrings near those are.  The choice decides where strings are compared,
    not what is found: a missed one makes a group larger.
    """
    sample = texts.where(F.pmod("owner", F.lit(SAMPLED)) == 0).select("text").checkpoint()
    least = max(POPULAR, size // SAMPLED // MAX_POPULAR)

    def count(substrings: Callable[[str], np.ndarray]) -> HashSet:
        column = F.pandas_udf(lambda texts: pd.Series([np.unique(substrings(t)).view(np.int64) for t in texts], dtype=object), "array<bigint>")
        counts = sample.select(F.explode(column("text")).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
        return HashSet(counts.where(F.col("n") >= least).select("hash").toPandas()["hash"].to_numpy(dtype=np.int64).view(np.uint64))

    none = HashSet(np.empty(0, dtype=np.uint64))
    anchors = count(lambda text: _deal(text, none)[1][2])

    def near_anchors(text: str) -> np.ndarray:
        data, (start, size, anchor) = _deal(text, none)
        near = anchors.holds(anchor)
        if not near.any():
            return anchor[:0]
        hashes = _substrings(data)
        return hashes[covered(start[near], size[near] + MIN_BYTES - ANCHOR_BYTES, len(hashes))]

    return count(near_anchors) if len(anchors.values) else none


def maximal_repeats(order: np.ndarray, lcp: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(length, first, last)`` of the common-prefix intervals of ``least`` or more with different bytes before them.

    ``before[i]`` is what stands before suffix ``i``.  Whole intervals without
    such a difference are skipped at once: nothing inside them can have one.
    """
    left = before[order]
    deep = lcp >= least
    tops = np.flatnonzero(deep & ~np.concatenate([[False], deep[:-1]])) - 1
    ends = np.flatnonzero(deep & ~np.append(deep[1:], False)) if len(deep) else tops
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])]) if len(left) else left
    for top, end in zip(tops[changes[tops] != changes[ends]], ends[changes[tops] != changes[ends]], strict=True):
        stack: list[tuple[int, int]] = []
        for place in range(top + 1, end + 2):
            depth, first = (int(lcp[place]) if place <= end else 0), place - 1
            while stack and stack[-1][0] > depth:
                length, first = stack.pop()
                if changes[first] != changes[place - 1]:
                    yield length, first, place - 1
            if depth >= least and (not stack or stack[-1][0] < depth):
                stack.append((depth, first))


def _deal(text: str, popular: HashSet) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    return data, anchored_runs(data, popular)


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group and the places that belong to it."""
    by = np.argsort(groups, kind="stable")
    for part in np.split(by, np.flatnonzero(np.diff(groups[by])) + 1) if len(by) else []:
        yield int(groups[part[0]]), part


def _codes(anchors: np.ndarray, groups: int) -> np.ndarray:
    """The group of each anchor and 32 more bits of it: anchors of one group are few enough to tell apart by these."""
    size = np.uint64(groups)
    return (anchors % size) << np.uint64(32) | (anchors // size) & np.uint64(0xFFFFFFFF)


def _pairs(codes: list[np.ndarray], parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different pair of a code and a group of texts once, by group: a row of few groups compresses well."""
    code, part = np.concatenate(codes), np.concatenate(parts)
    by = np.lexsort((code, part))
    code, part = code[by], part[by]
    first = np.ones(len(by), dtype=bool)
    first[1:] = (code[1:] != code[:-1]) | (part[1:] != part[:-1])
    return code[first], part[first]


def _shared_anchors(texts: DataFrame, groups: int, popular: HashSet) -> DataFrame:
    """``part, of, anchors``: the anchors that each group of texts has in common with another one.

    Texts are cut where they are read, so only their anchors travel.  Popular
    anchors are left out: they count as shared anyway, and would pile up.
    ``anchors`` are the lower halves of the codes of anchor group ``of``.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, parts, size = [], [], 0

        def packed() -> pd.DataFrame:
            code, part = _pairs(codes, parts)
            rows = [(group, code[i].astype(np.uint32).tobytes(), part[i].tobytes()) for group, i in _by_group(code >> np.uint64(32))]
            return pd.DataFrame(rows, columns=["part", "anchors", "senders"])

        for table in batches:
            for text, part in zip(table["text"], table["part"], strict=True):
                data, (_, _, anchor) = _deal(text, popular)
                codes.append(np.unique(_codes(anchor[anchor < POPULAR_ANCHOR], groups)))
                parts.append(np.full(len(codes[-1]), part, dtype=np.uint32))
                size += len(data)
                if size >= GROUP_BYTES:
                    yield packed()
                    codes, parts, size = [], [], 0
        if codes:
            yield packed()

    def match(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        code, part = _pairs(*([np.frombuffer(packed, dtype=np.uint32) for packed in table[c]] for c in ("anchors", "senders")))
        _, which, count = np.unique(code, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[which] > 1)
        rows = [(sender, key[0], code[again[i]].tobytes()) for sender, i in _by_group(part[again])]
        return pd.DataFrame(rows, columns=["part", "of", "anchors"])

    sent = texts.select("part", "text").mapInPandas(send, "part bigint, anchors binary, senders binary")
    return sent.groupBy("part").applyInPandas(match, "part bigint, of bigint, anchors binary")


_FOUND = "part bigint, owner bigint, id bigint, start int, size int, anchor int, run binary"
STRING = np.dtype([("hash", "u8"), ("other_hash", "u8"), ("owner", "i8"), ("id", "i8"), ("start", "i4")])


def _strings(data: np.ndarray, start: np.ndarray, count: np.ndarray, owner: int, text_id: int) -> np.ndarray:
    """The strings of some runs of a text, each known by 128 bits of hashes."""
    found = np.empty(count.sum(), dtype=STRING)
    places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(len(found))
    found["hash"] = span_hashes(data, places, places + MIN_BYTES)
    found["other_hash"] = span_hashes(data, places, places + MIN_BYTES, table=1)
    found["owner"], found["id"], found["start"] = owner, text_id, places
    return found


def _in_earlier_documents(strings: np.ndarray) -> np.ndarray:
    """Which strings also occur under a smaller id."""
    by = np.lexsort((strings["id"], strings["other_hash"], strings["hash"]))
    ordered = strings[by]
    first = np.ones(len(by), dtype=bool)
    first[1:] = (ordered["hash"][1:] != ordered["hash"][:-1]) | (ordered["other_hash"][1:] != ordered["other_hash"][:-1])
    earlier = np.zeros(len(by), dtype=bool)
    earlier[by] = ordered["id"] > ordered["id"][first][np.cumsum(first) - 1]
    return earlier


def _runs_of_texts(texts: DataFrame, shared: DataFrame, groups: int, popular: HashSet) -> DataFrame:
    """Runs with shared anchors, by group of anchors.

    Where an earlier document of the same group of texts has an equal run, the
    stretch is known to be repeated: its ``run`` is NULL and its group negative.
    Runs with popular anchors count as shared and go as packed ``STRING`` records, by their own
    hashes, to groups from ``groups`` on; each group of texts sends only the
    records of its earliest document.
    """

    def cut(key: tuple, table: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("id")
        dealt = [_deal(text, popular) for text in table["text"]]
        codes = [_codes(anchor, groups) for _, (_, _, anchor) in dealt]
        values, count = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *map(np.unique, codes)]), return_counts=True)
        others = [np.frombuffer(a, dtype=np.uint32) + (np.uint64(of) << np.uint64(32)) for of, a in zip(known["of"], known["anchors"], strict=True)]
        common = np.isin(np.concatenate([values[:0], *codes]), np.concatenate([values[count > 1], *others]))
        common = np.split(common, np.cumsum([len(c) for c in codes])[:-1]) if codes else []
        seen: dict[bytes, int] = {}
        rows, strings = [], [np.empty(0, dtype=STRING)]
        repeated: dict[int, list[tuple[int, int]]] = {}
        for text_id, owner, (data, (start, size, anchor)), code, mine in zip(table["id"], table["owner"], dealt, codes, common, strict=True):
            inside = anchor >= POPULAR_ANCHOR
            group, short = code >> np.uint64(32), code.astype(np.uint32).view(np.int32)
            if inside.any():
                strings.append(_strings(data, start[inside], size[inside], owner, text_id))
            raw = data.tobytes() if mine.any() else b""
            for i in np.flatnonzero(mine & ~inside):
                first, length = int(start[i]), int(size[i]) + MIN_BYTES - 1
                run = raw[first : first + length]
                if seen.setdefault(run, text_id) < text_id:
                    repeated.setdefault(owner, []).append((first, length))
                else:
                    rows.append((int(group[i]), owner, text_id, first, length, int(short[i]), run))
        packed = np.concatenate(strings)
        earlier = _in_earlier_documents(packed)
        settled, rest = packed[earlier], packed[~earlier]
        for _, i in _by_group(settled["owner"]):
            repeated.setdefault(settled["owner"][i[0]], []).extend((start, MIN_BYTES) for start in settled["start"][i])
        for text_id, owner, (data, _) in zip(table["id"], table["owner"], dealt, strict=True):
            if owner in repeated:
                begins, ends = stretches(covered(*np.array(repeated[owner]).T, len(data)))
                rows += [(-1 - key[0], owner, text_id, int(b), int(e - b), 0, None) for b, e in zip(begins, ends, strict=True)]
        rows += [(groups + part, 0, 0, 0, 0, 0, rest[i].tobytes()) for part, i in _by_group(rest["hash"] % np.uint64(groups))]
        return pd.DataFrame(rows, columns=["part", "owner", "id", "start", "size", "anchor", "run"])

    return texts.groupBy("part").cogroup(shared.groupBy("part")).applyInPandas(cut, _FOUND)


def _repeats_in_group(key: tuple, table: pd.DataFrame, groups: int) -> pd.DataFrame:
    """Stretches covered by maximal repeats among the runs of a group: ``owner, id, start, size``, in later documents."""
    columns = ["owner", "id", "start", "size"]
    if key[0] < 0:
        return table[columns]
    if key[0] >= groups:
        strings = np.frombuffer(b"".join(table["run"]), dtype=STRING)
        later = strings[_in_earlier_documents(strings)]
        return pd.DataFrame({"owner": later["owner"], "id": later["id"], "start": later["start"], "size": MIN_BYTES})
    least = table["id"].groupby(table["run"]).transform("min")
    whole = table[table["id"] > least][columns]
    # Equal runs are settled.  Of those left, only runs that share a string with another one need a suffix array.
    rest = table[table["id"] == least]
    rest = rest[rest["anchor"].duplicated(keep=False)]
    if not rest.empty:
        rest = rest[_share_strings(rest["run"], rest["size"].to_numpy())]
    if rest.empty:
        return whole
    # Runs with different anchors share no string, so each suffix array takes few anchors and stays in the processor's cache.
    rest = rest.sort_values("anchor", kind="stable")
    offset = (rest["size"].cumsum() - rest["size"]).groupby(rest["anchor"]).transform("min")
    return pd.concat([whole, *(_partly_repeated(runs) for _, runs in rest.groupby(offset // SORTED_BYTES))], ignore_index=True)


def _partly_repeated(runs: pd.DataFrame) -> pd.DataFrame:
    """Stretches of different runs that a maximal repeat covers and a smaller id also has: ``owner, id, start, size``."""
    sizes = runs["size"].to_numpy()
    text = np.frombuffer(b"\0".join(runs["run"]) + b"\0", dtype=np.uint8).astype(np.int64)
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 256 + np.arange(len(ends))  # no two runs end alike
    begins = ends - sizes
    before = np.concatenate([[-1], text[:-1]])
    before[begins] = -1 - np.arange(len(begins))  # nor begin alike
    order, lcp = enhanced_suffix_array(text)
    run_of = np.repeat(np.arange(len(sizes)), sizes + 1)
    ids, owners, starts = (runs[c].to_numpy() for c in ("id", "owner", "start"))
    places, lengths = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for length, low, high in maximal_repeats(order, lcp, before, MIN_BYTES):
        at = order[low : high + 1]
        later = at[ids[run_of[at]] > ids[run_of[at]].min()]
        places.append(later)
        lengths.append(np.full(len(later), length))
    first, last = stretches(covered(np.concatenate(places), np.concatenate(lengths), len(text)))
    run = run_of[first]
    return pd.DataFrame({"owner": owners[run], "id": ids[run], "start": starts[run] + first - begins[run], "size": last - first})


def _share_strings(runs: pd.Series, sizes: np.ndarray) -> np.ndarray:
    """Which runs hold a string of ``MIN_BYTES`` whose hash occurs more than once."""
    data = np.frombuffer(b"".join(runs), dtype=np.uint8)
    counts = sizes - MIN_BYTES + 1
    run = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(counts.sum()) + run * (MIN_BYTES - 1)
    strings = span_hashes(data, start, start + MIN_BYTES)
    by = np.argsort(strings)
    same = strings[by][1:] == strings[by][:-1]
    shares = np.zeros(len(sizes), dtype=bool)
    shares[run[by[np.append(same, False) | np.append(False, same)]]] = True
    return shares


def repeated_spans(docs: DataFrame) -> DataFrame:
    """What each text repeats: ``text_key, first_id, copies, spans``, for texts that repeat anything or have copies.

    ``first_id`` is the smallest id among documents with this text.  ``spans``
    are byte spans of ``MIN_BYTES`` or more that also occur in a document with
    a smaller id than that; they may overlap.
    """
    checkpoint_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    keys = docs.select(text_key(F.col("text")).alias("text_key"), id_key(F.col("doc_id")).alias("id"), F.octet_length("text").alias("n"))
    keys = keys.groupBy("text_key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("n")).checkpoint()
    size = keys.agg(F.sum("n")).first()[0] or 0
    groups = max(8, size // GROUP_BYTES)
    owner = F.xxhash64("text_key").alias("owner")
    texts = first_copies(docs, keys.where("copies > 1").select("text_key", "id")).select("id", "text", owner)
    texts = texts.withColumn("part", F.pmod("owner", F.lit(groups)))
    popular = popular_substrings(texts, size)
    runs = _runs_of_texts(texts, _shared_anchors(texts, groups, popular), groups, popular)

    def repeats(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        return _repeats_in_group(key, table, groups)

    found = runs.groupBy("part").applyInPandas(repeats, "owner bigint, id bigint, start int, size int")
    spans = found.groupBy("owner", "id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return (
        keys.select("text_key", "id", "copies", owner)
        .join(spans, ["owner", "id"], "left")
        .where("copies > 1 or spans is not null")
        .select("text_key", F.col("id").alias("first_id"), "copies", "spans")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept, n_removed, n_spans``: each text as UTF-8 bytes without what earlier documents hold.

    A byte goes if it is covered by a string of ``MIN_BYTES`` that also begins
    in a document with a smaller id.  Texts are judged as they come in, so
    removals do not depend on each other.  NULL reads as an empty text; a
    NULL id counts as the largest.  ``n_spans`` counts removed stretches.
    """
    with shuffles_dropped_early(docs.sparkSession):
        known = repeated_spans(docs).checkpoint()

    def cut(texts: pd.Series, ids: pd.Series, first_ids: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, doc_id, first_id, mine in zip(texts, ids, first_ids, spans, strict=True):
            data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
            gone = np.zeros(len(data), dtype=bool)
            if doc_id > first_id:
                gone[:] = len(data) >= MIN_BYTES
            elif mine is not None and len(mine):
                starts, sizes = (np.array([m[name] for m in mine], dtype=np.int64) for name in ("start", "size"))
                gone = covered(starts, sizes, len(data))
            begins = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
            rows.append((data[~gone].tobytes(), int(gone.sum()), int(begins)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    columns = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    whole = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")  # keeps the names of docs apart from those below
    keyed = docs.select(whole, text_key(F.col("text")).alias("text_key"), id_key(F.col("doc_id")).alias("id"))
    marked = keyed.withColumn("known", may_contain(known, "text_key", F.col("text_key")))
    text = F.coalesce("doc.text", F.lit(""))
    untouched = marked.where("not known").select("doc.*", text.cast("binary").alias("kept"), F.lit(0).alias("n_removed"), F.lit(0).alias("n_spans"))
    joined = marked.where("known").join(known, "text_key", "left")
    parts = F.pandas_udf(cut, "struct<kept: binary, n_removed: int, n_spans: int>")(text, F.col("id"), F.coalesce("first_id", "id"), F.col("spans"))
    return untouched.unionByName(joined.select("doc", parts.alias("cut")).select("doc.*", "cut.*"))
