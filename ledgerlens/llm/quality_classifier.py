"""Quality scores from a Gaussian-kernel ridge model over document statistics.

Random Fourier features turn the Gaussian kernel into a plain dot product, so
fitting needs only the normal equations of a linear model.  Those are summed
within partitions and then across them; their size depends on the number of
features and never on the number of documents.  Scores of rows that took no
part in the fit are then calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.calibration import isotonic_apply, isotonic_fit
from ledgerlens.llm.labels import sample_labels
from ledgerlens.session import checkpoint_dir

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
MAX_TRAINING_ROWS = 20_000
FIT_PARTITIONS = 16
CALIBRATION_SHARE = 4  # one sampled row in four calibrates the others' fit

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER = np.arange(ord("a"), ord("z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_MARKUP = np.frombuffer(b"#*$%&<>{}[]\\^~=_", dtype=np.uint8)
_STOPS = np.frombuffer(b".,;:?", dtype=np.uint8)


def document_statistics(text: str | None) -> list[float]:
    """Shape of a text: length, vocabulary, repetition and character classes.  NULL reads as empty."""
    data = (text or "").encode("utf-8", "replace")
    size = max(len(data), 1)
    words = data.split()
    n_words = max(len(words), 1)
    seen = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    letters = max(int(seen[_UPPER].sum() + seen[_LOWER].sum()), 1)
    return [
        np.log1p(len(words)),
        size / n_words if words else 0.0,
        len(set(words)) / n_words,
        sum(map(eq, words, islice(words, 1, None))) / n_words,
        seen[_UPPER].sum() / letters,
        seen[_DIGITS].sum() / size,
        seen[_MARKUP].sum() / n_words,
        seen[ord("|")] / n_words,
        seen[ord("!")] / n_words,
        seen[_STOPS].sum() / n_words,
        np.sqrt(seen[ord("\n")] / n_words),
        seen[128:].sum() / size,
    ]


N_STATISTICS = len(document_statistics(""))


@dataclass(frozen=True)
class QualityModel:
    """Everything a task needs to score a text; its size is fixed by the number of features."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def lift(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, with a constant column."""
        z = np.clip((statistics - self.mean) / self.scale, -5.0, 5.0)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2.0 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return isotonic_apply(self.knots, self.lift(statistics) @ self.weights)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS, seed: int = 7
) -> QualityModel:
    """Fit on about ``max_rows`` labelled documents, spread evenly over all labelled ids.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id`` and ``label``.
    With no labelled document at all, every text scores one half.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = sample_labels(labels, label, max_rows, salt="quality")

    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(document_statistics)

    statistics = F.pandas_udf(measure, "array<double>")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most about max_rows pairs of numbers
        .select("target", statistics("text").alias("x"), (F.crc32(F.col("doc_id").cast("string").cast("binary")) % CALIBRATION_SHARE == 1).alias("calibrates"))
        .repartition(FIT_PARTITIONS)
        .checkpoint()
    )
    rng = np.random.default_rng(seed)
    moments = rows.select(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("x")[i]) for i in range(N_STATISTICS)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(N_STATISTICS)]).alias("scale"),
    ).first()
    empty = moments["n"] == 0
    scale = np.ones(N_STATISTICS) if empty else np.array(moments["scale"], dtype=float)
    model = QualityModel(
        mean=np.zeros(N_STATISTICS) if empty else np.array(moments["mean"], dtype=float),
        scale=np.where(scale > 1e-9, scale, 1.0),
        directions=rng.normal(0.0, 1.0 / KERNEL_WIDTH, (N_STATISTICS, FOURIER_FEATURES)),
        phases=rng.uniform(0.0, 2 * np.pi, FOURIER_FEATURES),
        weights=np.zeros(FOURIER_FEATURES + 1),
        knots=isotonic_fit(np.array([]), np.array([])),
    )
    if empty:
        return model
    gram, moment = _normal_equations(rows.where(~F.col("calibrates")), model)
    penalty = RIDGE * max(gram[-1, -1], 1.0) * np.eye(len(gram))
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(gram + penalty, moment)
    fitted = QualityModel(model.mean, model.scale, model.directions, model.phases, weights, model.knots)
    held = rows.where("calibrates").select("x", "target").toPandas()  # a share of the bounded sample
    if held.empty:
        held = rows.select("x", "target").toPandas()
    raw = fitted.lift(np.array(held["x"].tolist(), dtype=float)) @ weights
    knots = isotonic_fit(raw, held["target"].to_numpy())
    return QualityModel(model.mean, model.scale, model.directions, model.phases, weights, knots)


def _normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """``Z'Z`` and ``Z'y`` of the lifted rows: one partial sum a partition, added up at the end."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = FOURIER_FEATURES + 1
        gram, moment = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            if len(batch):
                z = model.lift(np.array(batch["x"].tolist(), dtype=float))
                gram += z.T @ z
                moment += z.T @ batch["target"].to_numpy()
        yield pd.DataFrame({"gram": [gram.tobytes()], "moment": [moment.tobytes()]})

    parts = rows.select("x", "target").mapInPandas(partial, "gram binary, moment binary").collect()
    size = FOURIER_FEATURES + 1
    gram = sum((np.frombuffer(p["gram"]).reshape(size, size) for p in parts), np.zeros((size, size)))
    moment = sum((np.frombuffer(p["moment"]) for p in parts), np.zeros(size))
    return gram, moment


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability-like quality score (0 to 1) of each text; NULL and empty texts are scored too."""

    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([document_statistics(t) for t in texts], dtype=float)))

    return F.pandas_udf(score, "double")(text)
