"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Examples lie in an inverted index whose posting lists are cut into blocks.
The largest weight of each term in each block bounds what any example of the
block can score, so blocks are searched from the highest bound down until no
other block can change the nearest neighbours.  Neighbours vote by
similarity; isotonic regression over votes on the examples themselves turns
votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.calibration import isotonic_apply, isotonic_fit
from ledgerlens.llm.labels import sample_labels

MAX_EXAMPLES = 3_000  # of each label
MAX_EXAMPLE_CHARS = 50_000_000  # of all example texts together; longer samples are thinned out
MIN_EXAMPLES_PER_TERM = 5
MIN_CONTRAST = 5.0
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
STEM_CHARS = 5

_WORD = re.compile(r"\w+")


def text_terms(text: str | None) -> list[str]:
    """Lower-case words, and with a trailing ``*`` the first letters that longer ones share with their inflections."""
    words = _WORD.findall((text or "").lower())
    return words + [w[:STEM_CHARS] + "*" for w in words if len(w) > STEM_CHARS]


class ExampleIndex:
    """A block-max inverted index over unit TF-IDF vectors of labelled examples."""

    def __init__(self, ids: list[int], texts: list[str | None], labels: np.ndarray, frequency: dict[str, int], n_docs: int):
        self.vocabulary = {term: i for i, term in enumerate(frequency)}
        counts = np.array(list(frequency.values()), dtype=float)
        self.idf = np.log((1 + n_docs) / (1 + counts)).clip(0.0)
        vectors = [self.vector(t) for t in texts]
        # Examples with the same label and strongest term stand together, which makes the bounds of blocks tight.
        strongest = [terms[np.argmax(weights)] if len(terms) else -1 for terms, weights in vectors]
        order = np.lexsort((strongest, labels))
        self.labels = np.asarray(labels, dtype=float)[order]
        self.blocks = max(1, -(-len(order) // BLOCK_EXAMPLES))
        sizes = [len(vectors[i][0]) for i in order]
        example = np.repeat(np.arange(len(order)), sizes)
        term = np.concatenate([vectors[i][0] for i in order] or [np.empty(0, dtype=np.int64)])
        weight = np.concatenate([vectors[i][1] for i in order] or [np.empty(0)])
        by = np.lexsort((example, term))
        self.example, self.weight = example[by], weight[by]
        cell = term[by] * self.blocks + self.example // BLOCK_EXAMPLES
        self.starts = np.searchsorted(cell, np.arange(len(frequency) * self.blocks + 1))
        self.bound = np.zeros(len(frequency) * self.blocks, dtype=np.float32)
        np.maximum.at(self.bound, cell, np.nextafter(self.weight.astype(np.float32), np.float32(2)))
        self.bound = self.bound.reshape(-1, self.blocks)
        self.order, self.ids = order, [ids[i] for i in order]

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their weights, with unit length; terms of no weight are left out."""
        found = Counter(filter(self.vocabulary.__contains__, text_terms(text)))
        terms = np.fromiter((self.vocabulary[t] for t in found), dtype=np.int64, count=len(found))
        weights = (1 + np.log(np.fromiter(found.values(), dtype=float, count=len(found)))) * self.idf[terms]
        terms, weights = terms[weights > 0], weights[weights > 0]
        return terms, weights / (np.sqrt(weights @ weights) or 1.0)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines, exactly; those without a common term do not count."""
        if not len(terms):
            return np.empty(0, dtype=np.int64), np.empty(0)
        bounds = weights @ self.bound[terms]
        by = np.argsort(-bounds)
        scores = np.zeros(self.blocks * BLOCK_EXAMPLES)
        done, step, least = 0, 8, 0.0
        while done < self.blocks and bounds[by[done]] > least:
            cells = (terms[:, None] * self.blocks + by[done : done + step]).ravel()
            first, size = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
            held = size > 0
            first, size = first[held], size[held]
            postings = np.repeat(first - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
            query = np.repeat(np.repeat(weights, len(by[done : done + step]))[held], size)
            scores += np.bincount(self.example[postings], self.weight[postings] * query, minlength=len(scores))
            if leave_out >= 0:
                scores[leave_out] = 0.0
            done, step = done + step, step * 2
            least = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        best = np.argpartition(-scores, min(k, len(scores)) - 1)[:k]
        best = best[scores[best] > 0]
        return best[np.argsort(-scores[best], kind="stable")], np.sort(scores[best])[::-1]

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Share of toxic neighbours, weighted by squared cosine; 0 without neighbours."""
        strength = cosine**2
        return float(strength @ self.labels[near] / strength.sum()) if len(near) else 0.0


def telling_terms(texts: list[str | None], labels: np.ndarray) -> list[str]:
    """Terms whose share of toxic examples differs from that of others by ``MIN_CONTRAST`` standard errors."""
    seen = {mark: Counter(t for text, y in zip(texts, labels, strict=True) if y == mark for t in set(text_terms(text))) for mark in (0, 1)}
    sizes = [max(int((labels == mark).sum()), 1) for mark in (0, 1)]
    terms = []
    for term in seen[0].keys() | seen[1].keys():
        clean, toxic = seen[0][term], seen[1][term]
        share = (clean + toxic) / sum(sizes)
        error = np.sqrt(max(share * (1 - share), 1e-9) * (1 / sizes[0] + 1 / sizes[1]))
        if clean + toxic >= MIN_EXAMPLES_PER_TERM and abs(toxic / sizes[1] - clean / sizes[0]) >= MIN_CONTRAST * error:
            terms.append(term)
    return sorted(terms)


def _count_terms(docs: DataFrame, vocabulary: list[str]) -> tuple[dict[str, int], int]:
    """In how many of all documents each term of the vocabulary occurs, and the number of documents."""
    known = {t: i for i, t in enumerate(vocabulary)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            seen[-1] += len(batch)
            for text in batch["text"]:
                seen[[known[t] for t in set(text_terms(text)) if t in known]] += 1
        yield pd.DataFrame({"term": np.flatnonzero(seen), "n": seen[seen > 0]})

    total = dict(docs.select("text").mapInPandas(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    return {t: total.get(i, 0) for i, t in enumerate(vocabulary)}, total.get(len(vocabulary), 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> tuple[ExampleIndex, tuple]:
    """An index of about ``max_examples`` labelled documents of each label, and the calibration of its votes.

    The vocabulary is the terms that tell the labels of the examples apart;
    their frequencies are counted over all of ``docs``.
    """
    known = labels.where(F.col(label).isNotNull())
    shares, samples = {}, []
    for value in (0, 1):
        of_label = known.where(F.col(label) == value)
        shares[value] = of_label.count()
        samples.append(sample_labels(of_label, label, max_examples, salt="toxicity"))
    chosen = samples[0].unionByName(samples[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_EXAMPLE_CHARS:
        rows = rows.where(F.crc32(F.col("text").cast("binary")) < int((1 << 32) * MAX_EXAMPLE_CHARS / size))
    examples = rows.orderBy("doc_id").collect()  # bounded in number and in size
    texts, marks = [r["text"] for r in examples], np.array([r["target"] >= 0.5 for r in examples], dtype=float)
    frequency, n_docs = _count_terms(docs, telling_terms(texts, marks))
    index = ExampleIndex([r["doc_id"] for r in examples], texts, marks, frequency, n_docs)
    votes = np.array([index.vote(*index.nearest(*index.vector(texts[i]), leave_out=place)) for place, i in enumerate(index.order)])
    per_label = np.array([shares[v] / max((index.labels == v).sum(), 1) for v in (0, 1)])
    return index, isotonic_fit(votes, index.labels, per_label[index.labels.astype(int)] if len(votes) else None)


def toxicity_score(docs: DataFrame, text: Column, model: tuple[ExampleIndex, tuple]) -> Column:
    """``struct<score, evidence, cosine>``: probability that a text is toxic, and its nearest example with its cosine.

    ``evidence`` is the example's ``doc_id``.  Texts without any known term,
    NULL and empty ones included, have none and get the score of no vote.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.DataFrame:
        index, knots = shipped.value
        rows = []
        for text in texts:
            near, cosine = index.nearest(*index.vector(text))
            rows.append((index.vote(near, cosine), index.ids[near[0]] if len(near) else None, cosine[0] if len(near) else None))
        table = pd.DataFrame(rows, columns=["score", "evidence", "cosine"])
        table["score"] = isotonic_apply(knots, table["score"].to_numpy(dtype=float))
        return table.astype({"evidence": "Int64", "cosine": "float64"})

    return F.pandas_udf(score, "struct<score: double, evidence: bigint, cosine: double>")(text)
