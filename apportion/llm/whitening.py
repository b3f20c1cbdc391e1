"""Whitening of embeddings: projection on the leading components of their covariance, to unit variance.

Sums and the covariance are gathered in Spark, one partial result for each task.
Only the covariance, whose size depends on the vectors' length alone, reaches
the driver, which finds the components there (see ``eigen``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.eigen import leading_eigenpairs
from apportion.llm.shared import read_input, staged

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
ROWS = 4096
LARGEST_LONG = float(2**63 - 1024)


def fixed_point(vectors: DataFrame, column: str, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """``vectors`` with ``column`` as whole numbers, floor(scale * entry) + shift.

    Rows go whose vector is null or empty, holds entries that are null, not finite or too large for a
    long, or has another length than most (the longer, of lengths equally frequent).
    """
    entry = lambda c: F.when(F.abs(c.cast("double") * scale) < LARGEST_LONG, F.try_add(F.floor(c.cast("double") * scale), F.lit(shift)))
    whole = vectors.withColumn(column, F.transform(column, entry)).where(F.forall(column, lambda c: c.isNotNull()) & (F.size(column) > 0))
    lengths = whole.groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return whole.where(F.size(column) == (usual["length"] if usual else 0))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        column = batch.iloc[:, 0]
        for i in range(0, len(column), ROWS):
            yield np.stack(column.iloc[i : i + ROWS].to_numpy())


def _product_sums(points: DataFrame, ready: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all points of the outer product of ``ready(point)`` with itself."""

    def partial(batches):
        total = np.zeros((size, size))
        for block in _blocks(batches):
            values = ready(block)
            total += values.T @ values
        yield pd.DataFrame({"i": range(size), "products": list(total)})

    sums = points.mapInPandas(partial, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    total = np.zeros((size, size))
    for i, j, product in sums.groupBy("i", "j").agg(F.sum("product")).collect():
        total[i, j] = product
    return (total + total.T) / 2


@dataclass(frozen=True)
class Whitening:
    """Components of a set of points. ``floor`` and ``rest`` hold the mean: floor + rest / n."""

    n: int
    floor: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points less their mean. Whole parts are subtracted first, so large offsets cost no precision."""
        return (points - self.floor) - self.rest / self.n

    def apply(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ (self.vectors.T / np.sqrt(self.values))

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Exact sums of (n * entry - total)^2; null where one doesn't fit in a long."""
        rough = ((self.n * self.centred(points)) ** 2).sum(axis=1)
        if rough.max(initial=0.0) < LARGEST_LONG / 2:
            return ((self.n * (points - self.floor) - self.rest) ** 2).sum(axis=1).tolist()
        exact = self.n * (points - self.floor).astype(object) - self.rest.astype(object)
        return [v if v < 2**63 else None for v in (exact**2).sum(axis=1).tolist()]


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the stored points, a table with one column of long arrays; None without points."""

    def partial(batches):
        n, total = 0, 0
        for block in _blocks(batches):
            n, total = n + len(block), total + block.sum(axis=0)
        if n:
            yield pd.DataFrame({"n": [n], "total": [total]})

    sums = points.mapInPandas(partial, "n long, total array<long>").select("n", F.posexplode("total").alias("i", "total"))
    sums = sums.groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    if not sums:
        return None
    n, size = sums[0]["n"], len(sums)
    floor = np.array([int(row["total"]) // n for row in sums])
    rest = np.array([int(row["total"]) % n for row in sums])
    mean = Whitening(n, floor, rest, np.zeros(0), np.zeros((0, size)), np.zeros(0))
    covariance = _product_sums(points, mean.centred, size) / n
    values, vectors = leading_eigenpairs(covariance, components)
    found = Whitening(n, floor, rest, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny))
    check = _product_sums(points, found.apply, len(values)) / n if len(values) else np.zeros((0, 0))
    error = float(np.abs(check - np.eye(len(values))).max(initial=0.0))
    return Whitening(n, floor, rest, values, vectors, found.explained, error)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with ``whitening.whitened`` and ``whitening.deviation`` added, and the components.

    Components come from the distinct vectors, so copies weigh once. Directions without variance are
    left out: a table of equal vectors has none. ``column`` becomes whole numbers, and unusable rows
    go, as in ``fixed_point``; repeated rows stay.
    """
    whole = fixed_point(vectors, column)
    model = fit(staged(whole.select(column).distinct(), "distinct-vectors"), components)

    @F.pandas_udf("whitened array<double>, deviation long")
    def project(batch: pd.Series) -> pd.DataFrame:
        points = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(model.floor)), int)
        return pd.DataFrame({"whitened": list(model.apply(points)), "deviation": pd.array(model.deviations(points), "Int64")})

    none = F.lit(None).cast("struct<whitened: array<double>, deviation: bigint>")
    return whole.withColumn("whitening", project(F.col(column)) if model else none), model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector on each component, with the share of variance that the component explains."""
    rows, model = whiten(read_input(spark, folder, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*(F.lit(float(e)) for e in model.explained)) if model else F.array().cast("array<double>")
    flat = rows.select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("at", "whitened"))
    return flat.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
