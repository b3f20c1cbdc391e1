"""Connected components of an undirected graph by alternating star contractions.

Every round moves each node's links to the smallest node it knows of, once
from below and once from above, until each component is a star around its
smallest node. The number of rounds grows with the logarithm of the graph's
diameter, not with the diameter, so long chains of near copies converge too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.llm.shared import staged


def _links(hi, lo) -> list:
    return [F.greatest(hi, lo).alias("hi"), F.least(hi, lo).alias("lo")]


def _from_below(links: DataFrame) -> DataFrame:
    """Link each node above ``lo`` to the smallest neighbour of ``lo``, itself included."""
    ends = links.select(F.col("lo").alias("node"), F.col("lo").alias("least")).union(
        links.select(F.col("hi").alias("node"), F.col("lo").alias("least"))
    )
    least = ends.groupBy("node").agg(F.min("least").alias("least"))
    moved = links.join(least, links["lo"] == least["node"]).select("hi", F.col("least").alias("lo"))
    return moved.distinct()


def _from_above(links: DataFrame) -> DataFrame:
    """Link ``hi`` and every node below it to the smallest node below ``hi``."""
    least = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    moved = links.join(least, links["hi"] == least["node"]).where("lo <> least").select(*_links(F.col("lo"), F.col("least")))
    return moved.union(least.select(F.col("node").alias("hi"), F.col("least").alias("lo"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(hi, lo)``: root is its component's smallest node.

    Links must have ``hi > lo``. A node without links does not appear. No
    node's neighbours are ever gathered in one place: minima combine before
    the shuffle, and the joins can be split where a node is hot.
    """
    seen = None
    while True:
        links = staged(links, "links")
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == seen or not state[0]:
            break
        seen, links = state, _from_above(_from_below(links))
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(roots)
