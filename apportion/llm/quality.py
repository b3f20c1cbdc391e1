"""Text quality with naive Bayes support vectors.

Features are hashed indicators of byte n-grams and of word patterns. Each is
scaled by the logarithm of the ratio of its frequencies in the two classes,
counted over all labelled texts. A linear hinge-loss model is then fitted on
the scaled features by dual coordinate descent, over a bounded sample of the
labelled texts, and its margin is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.llm.language import fold
from apportion.llm.ngrams import buckets, pieces
from apportion.llm.shared import read_input, staged

LENGTHS = (1, 2, 3)
BITS = 13
SIZE = 1 << BITS
#: At most about this many labelled texts are used to fit the hinge-loss model.
FIT_ROWS = 20_000
PENALTY = 1.0
EPOCHS = 10


def features(text: str | None) -> np.ndarray:
    """Which of the ``SIZE`` features the whole text has.

    Beside its byte n-grams, one feature tells how many words (in tenths)
    follow themselves, and another how many occurred before.
    """
    present = np.zeros(SIZE, bool)
    data = (text or "").encode("utf-8", "replace")
    for piece in pieces(data, max(LENGTHS) - 1):
        for length in LENGTHS:
            present[buckets(piece, length, BITS)] = True
    words = data.split()
    if words:
        present[SIZE - 1 - 10 * sum(map(eq, words, words[1:])) // len(words)] = True
        present[SIZE - 12 - 10 * (len(words) - len(set(words))) // len(words)] = True
    return present


def with_features(docs: DataFrame, name: str = "features") -> DataFrame:
    """``docs`` with the packed features of each whole text, a fixed number of bytes."""

    @F.pandas_udf(T.BinaryType())
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(features(t)).tobytes() for t in texts], dtype=object)

    return docs.withColumn(name, packed(F.col("text")))


def _rows(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint8).reshape(-1, SIZE // 8)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each label, how many rows of the task have each feature; the last entry counts the rows."""
    counts = np.zeros((2, SIZE + 1), np.int64)
    for batch in batches:
        for label in (0, 1):
            rows = _rows(batch["features"][batch["label"] == label])
            counts[label, SIZE] += len(rows)
            for i in range(0, len(rows), 1000):
                counts[label, :SIZE] += np.unpackbits(rows[i : i + 1000], axis=1).sum(axis=0, dtype=np.int64)
    for label in (0, 1):
        used = np.flatnonzero(counts[label])
        yield pd.DataFrame({"label": np.full(len(used), label), "feature": used, "n": counts[label, used]})


def dual_coordinate_descent(rows: np.ndarray, labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the features and offset that minimise the hinge loss with a squared penalty.

    ``rows`` are packed indicators and ``labels`` -1 or 1. Each row's scaled
    indicators have length one, and its dual variable stays between 0 and
    ``PENALTY``.
    """
    squares = ratios**2
    weights, offset, duals = np.zeros(SIZE), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            scaled = squares * np.unpackbits(rows[i])
            length = np.sqrt(scaled.sum()) or 1.0
            margin = weights[scaled != 0].sum() / length + offset
            dual = min(max(duals[i] - (labels[i] * margin - 1) / 2, 0.0), PENALTY)
            step = (dual - duals[i]) * labels[i]
            if step:
                weights += step / length * scaled
                offset += step
                duals[i] = dual
    return weights, offset


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities of label 1."""
    points, beta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ beta, -30, 30)))
        hessian = (points * (p * (1 - p))[:, None]).T @ points + 1e-3 * np.eye(2)
        beta -= np.linalg.solve(hessian, points.T @ (p - labels) + 1e-3 * (beta - [1.0, 0.0]))
    return float(beta[0]), float(beta[1])


@dataclass(frozen=True)
class QualityModel:
    """Probability of label 1 from the packed features of texts."""

    weights: np.ndarray
    squares: np.ndarray
    offset: float
    slope: float
    shift: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        out = np.empty(len(rows))
        for i in range(0, len(rows), 1000):
            bits = np.unpackbits(rows[i : i + 1000], axis=1).astype(np.float32)
            lengths = np.sqrt(bits @ self.squares)
            out[i : i + 1000] = bits @ self.weights / np.where(lengths > 0, lengths, 1) + self.offset
        return out

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.shift, -30, 30)))


def train(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Model from rows of ``id``, packed ``features`` and ``label`` (0 or 1).

    Ratios are counted over all rows. The hinge-loss model is fitted on all
    rows, or on about ``fit_rows`` of them, chosen by a hash of the id, where
    there are more; a fifth of these sets the probability curve. With only
    one label present, every text gets that label's share.
    """
    counts = labelled.select("features", "label").mapInPandas(_count_features, "label int, feature int, n long")
    table = np.zeros((2, SIZE + 1))
    for label, feature, n in counts.groupBy("label", "feature").agg(F.sum("n")).collect():
        table[label, feature] = n
    rows = table[:, SIZE]
    if not rows.all():
        share = (rows[1] + 0.5) / (rows.sum() + 1)
        return QualityModel(np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    rates = (table[:, :SIZE] + 1) / (table[:, :SIZE].sum(axis=1, keepdims=True) + SIZE)
    ratios = np.log(rates[1] / rates[0])
    part = int(1_000_000 * min(1.0, fit_rows / rows.sum()))
    sample = labelled.where(F.expr(f"pmod(xxhash64(id), 1000000) < {part}")).select("id", "features", "label").toPandas().sort_values("id")
    packed, labels = _rows(sample["features"]), sample["label"].to_numpy()
    held = np.arange(len(labels)) % 5 == 0
    weights, offset = dual_coordinate_descent(packed[~held], 2 * labels[~held] - 1, ratios)
    model = QualityModel(weights.astype(np.float32), (ratios**2).astype(np.float32), offset, 1.0, 0.0)
    slope, shift = fit_sigmoid(model.margins(packed[held]), labels[held])
    return QualityModel(model.weights, model.squares, offset, slope, shift)


def with_score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs``, which have packed ``features``, with the probability of label 1."""

    @F.pandas_udf(T.DoubleType())
    def score(packed: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_rows(packed)))

    return docs.withColumn(name, score(F.col("features")))


def agreed_labels(labels: DataFrame, label: str = "quality") -> DataFrame:
    """One ``(id, label)`` for each document whose label rows say 0 or 1 and agree; others teach nothing."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    each = usable.groupBy(F.col("doc_id").alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
    return each.where("label = other").select("id", F.col("label").cast("int").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model that never sees the labels of the held-out third of the ids."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    docs = with_features(read_input(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "features")
    docs = staged(docs, "quality-features")
    labels = agreed_labels(read_input(spark, folder, "labels"))
    model = train(docs.where(~held_out).join(labels, F.col("doc_id") == F.col("id")).select("id", "features", "label"))
    scored = with_score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
