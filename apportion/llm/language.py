"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, a
naive Bayes model on hashed byte n-grams, predicts that bit of a text's
codeword, once for each window of n-grams, so that a long text looks no more
certain than its parts. Decoding weighs each bit by its mean loss and takes the
nearest codeword. A text whose two nearest codewords are about equally near, such
as one that is written in two languages, is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.ngrams import buckets, pieces
from apportion.llm.shared import read_input

UNDETERMINED = "und"
LENGTHS = (2, 3)
BITS = 14
SMOOTHING = 0.5
EXHAUSTIVE_UP_TO = 5
#: How many n-grams in a row vote together on the bits.
WINDOW = 64
#: A text is ambiguous if the best language gets less than this share of the text that is in it or the second best.
CLEAR_SHARE = 0.55
#: Characters that say nothing about the language become blanks: ASCII other than letters.
BLANKED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def language_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of the lower-cased text, in bounded pieces."""
    for piece in pieces(text.lower().encode("utf-8", "replace"), max(LENGTHS) - 1):
        blanked = BLANKED[piece]
        blanked = blanked[(blanked != 32) | np.append(True, blanked[:-1] != 32)]
        for length in LENGTHS:
            yield buckets(blanked, length, BITS)


def codewords(languages: int) -> np.ndarray:
    """A matrix of -1 and 1 with a distinct row for each language.

    Few languages get the exhaustive code (every way to part them in two).
    More get the best spread of a hundred random codes of fixed seed, with
    ten bits for each doubling of their number.
    """
    if languages <= EXHAUSTIVE_UP_TO:
        splits = [c for n in range(1, languages) for c in combinations(range(languages), n) if 0 in c]
        bits = [1 if row in side else -1 for row in range(languages) for side in splits]
        return np.array(bits, int).reshape(languages, len(splits))
    draw, best = np.random.default_rng(0), None
    for _ in range(100):
        code = draw.permuted(np.tile(np.resize([1, -1], languages), (10 * int(np.ceil(np.log2(languages))), 1)), axis=1).T
        spread = min(int((code[i] != code[i + 1 :]).sum(axis=1).min()) for i in range(languages - 1))
        if best is None or spread > best[0]:
            best = spread, code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, bit]`` votes for a bit of the codeword; ``code[language, bit]`` are the codewords."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of the text against the second best (0 to 1), and whether the text is ambiguous."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        opinion, total = np.zeros(self.code.shape[1]), 0
        for found in language_buckets(text):
            if len(found):
                starts = np.arange(0, len(found), WINDOW)
                sizes = np.diff(starts, append=len(found))
                odds = np.add.reduceat(self.weights[found], starts, axis=0, dtype=np.float64)
                opinion += sizes @ np.tanh(odds / 2)
                total += len(found)
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = (1 - self.code * opinion / max(1, total)).mean(axis=1)
        best, second = np.argsort(loss, kind="stable")[:2]
        share = float(loss[second] / (loss[best] + loss[second]))
        return self.languages[best], share, share < CLEAR_SHARE


def _count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each language and used bucket of the task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            own = counts.setdefault(lang, np.zeros(1 << BITS, np.int64))
            for found in language_buckets(text):
                own += np.bincount(found, minlength=1 << BITS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int64), "n": own[used]})


def train(examples: DataFrame) -> LanguageModel:
    """Model from all rows of ``examples`` with a ``text`` and a ``lang``; rows lacking either teach nothing.

    The driver gets one count for each language and bucket, whatever the
    size of the corpus. Without any usable row, every text is undetermined.
    """
    usable = examples.select("text", "lang").where("text is not null and lang is not null")
    counts = usable.mapInPandas(_count_buckets, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((len(languages), 1 << BITS))
    table[counts["lang"].map(languages.index).to_numpy(int), counts["bucket"].to_numpy(int)] = counts["n"]
    code = codewords(len(languages))
    rates = (table + SMOOTHING) / (table + SMOOTHING).sum(axis=1, keepdims=True)
    sides = [np.log((rates.T @ (code == side)) / np.maximum(1, (code == side).sum(axis=0))) for side in (1, -1)]
    return LanguageModel(languages, code, (sides[0] - sides[1]).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name``: predicted ``lang``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter gets ``und``, 0 and true.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return docs.withColumn(name, predicted(F.col("text")))


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; null ids are in no fold."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model that never sees the held-out quarter of the ids."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"))
