"""Exact search for the vectors with the highest inner products, by a Voronoi join.

Pivots divide the space. Each vector belongs to the cell of its nearest pivot,
and each cell is summarised by its radius and its longest vector. A query's
tenth best product with a small set of real vectors is a lower bound of its
tenth best overall; the summaries give an upper bound for each cell. Queries
are grouped by their own cells, and a group is sent only to the cells that can
hold a result for one of its members. There, blocks of the cell are
multiplied with the queries, and each block returns its best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.llm.shared import read_input, staged

TOP = 10
PIVOTS = 64
#: Real vectors that give each query its lower bound.
PROBES = 1024
#: Vectors of a cell that are multiplied at a time.
BLOCK_ROWS = 50_000
#: Whole numbers up to this size are exact as doubles.
EXACT = 2.0**53


def whole_vectors(table: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component take no
    part, nor do rows without an id. If an id repeats, its smallest vector counts.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = table.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = whole.select("vec_id", F.transform(value, lambda x: F.floor(x * scale)).alias("vector"))
    return whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, as doubles inside where these are exact."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if most < EXACT else left @ right.T


def _nearest(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = (rows**2.0).sum(axis=1)[:, None] - 2.0 * rows @ pivots.T + (pivots**2.0).sum(axis=1)
    cell = squares.argmin(axis=1)
    return cell, np.linalg.norm(rows - pivots[cell], axis=1)


def _places(pivots: np.ndarray):
    """Function from vectors to cell, distance to the pivot, and length."""

    @F.pandas_udf("cell int, distance double, length double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        rows = _matrix(vectors, pivots.shape[1]).astype(float)
        cell, distance = _nearest(rows, pivots)
        return pd.DataFrame({"cell": cell.astype(np.int32), "distance": distance, "length": np.linalg.norm(rows, axis=1)})

    return place


def _bounds(probe_ids: np.ndarray, probes: np.ndarray, cells: np.ndarray, pivots: np.ndarray, radius: np.ndarray, longest: np.ndarray, top: int):
    """Function from queries to their lower bound and to each cell's upper bound above it.

    For a vector v of a cell with pivot p, q.v is at most q.p + |q| radius, and
    at most |q| times the longest vector.
    """

    @F.pandas_udf("least double, above array<double>")
    def bound(ids: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        rows = _matrix(vectors, pivots.shape[1])
        found = products(rows, probes).astype(float)
        found[ids.to_numpy()[:, None] == probe_ids] = -np.inf
        least = np.partition(found, -top, axis=1)[:, -top] if found.shape[1] >= top else np.full(len(rows), -np.inf)
        lengths = np.linalg.norm(rows.astype(float), axis=1)[:, None]
        upper = np.minimum(rows.astype(float) @ pivots[cells].T + lengths * radius, lengths * longest)
        # Room for rounding, so that no cell is left out wrongly.
        above = upper * (1 + 1e-9 * np.sign(upper)) + 1 - least[:, None]
        return pd.DataFrame({"least": least, "above": list(above)})

    return bound


def _best_of_blocks(width: int, top: int):
    """Solver of one task: rows come sorted by cell and block, each block's vectors before its queries."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, parts, ids, rows = None, [], None, None
        for batch in batches:
            for (cell, number, is_query), part in batch.groupby(["cell", "block", "is_query"]):
                if block != (cell, number):
                    block, parts, rows = (cell, number), [], None
                if not is_query:
                    parts.append((part["vec_id"].to_numpy(), _matrix(part["vector"], width)))
                    continue
                if rows is None and parts:
                    ids, rows = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
                    order = np.argsort(ids)
                    ids, rows, parts = ids[order], rows[order], []
                for i in range(0, len(part) if rows is not None else 0, 100):
                    some = part.iloc[i : i + 100]
                    yield _best(some["vec_id"].to_numpy(), _matrix(some["vector"], width), some["least"].to_numpy(), ids, rows, top)

    return solve


def _best(query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, rows: np.ndarray, top: int) -> pd.DataFrame:
    """The best rows for each query, smaller ids first among equals; ``ids`` are sorted."""
    scores, found = products(queries, rows), []
    for query, own, floor in zip(query_ids, scores, least):
        able = np.flatnonzero((own >= floor) & (ids != query))
        if len(able) > top:
            able = able[own[able] >= np.partition(own[able], -top)[-top]]
        able = able[np.argsort(-own[able], kind="stable")[:top]]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[able], "score": own[able]}))
    return pd.concat(found)


def highest_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``top`` best other vectors.

    ``vectors`` has a unique ``vec_id`` and whole-number ``vector``; see
    ``whole_vectors``. Ties go to the smaller id. A query with fewer others
    gets them all, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    stored = staged(vectors, "vectors")
    width = stored.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()
    probes = _matrix(sample["vector"], width) if len(sample) else np.zeros((1, width), np.int64)
    pivots = np.unique(probes[:PIVOTS], axis=0).astype(float)
    placed = stored.withColumn("place", _places(pivots)("vector")).select("vec_id", "vector", "place.*")
    placed = staged(placed, "vector-cells")
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius"), F.max("length").alias("longest")).toPandas()
    order = cells["cell"].to_numpy(int)
    bounds = _bounds(sample["vec_id"].to_numpy(), probes, order, pivots, cells["radius"].to_numpy(), cells["longest"].to_numpy(), top)
    queries = placed.where(is_query).withColumn("bound", bounds("vec_id", "vector"))
    queries = staged(queries.select("vec_id", "vector", F.col("cell").alias("group"), "bound.*"), "vector-queries")
    reach = queries.select("group", F.posexplode("above").alias("at", "above")).groupBy("group", "at").agg(F.max("above").alias("above")).where("above >= 0")
    # At most one row for each pair of cells.
    reach = reach.collect()
    blocks = {int(c): -(-int(n) // BLOCK_ROWS) for c, n in zip(order, cells["n"])}
    sent = spark.createDataFrame([(r["group"], int(order[r["at"]])) for r in reach], "`group` int, cell int")
    count = F.element_at(F.create_map(*(F.lit(x) for c, b in blocks.items() for x in (c, b))), F.col("cell")) if blocks else F.lit(1)
    data = placed.select("cell", F.pmod(F.xxhash64("vec_id"), count).cast("int").alias("block"), F.lit(False).alias("is_query"), "vec_id", "vector", F.lit(None).cast("double").alias("least"))
    every_block = F.explode(F.sequence(F.lit(0), count - 1)).alias("block")
    asked = queries.join(F.broadcast(sent), "group").select("cell", every_block, F.lit(True).alias("is_query"), "vec_id", "vector", "least")
    together = data.unionByName(asked).repartition("cell", "block").sortWithinPartitions("cell", "block", "is_query")
    found = together.mapInPandas(_best_of_blocks(width, top), "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth id, searched among all."""
    return highest_products(whole_vectors(read_input(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0)
