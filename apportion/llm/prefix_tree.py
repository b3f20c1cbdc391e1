"""Prefix tree of conversations, with totals over every subtree.

A node stands for the conversations that start with the same turns. It is named
by a 128-bit hash of those turns and their places, so nodes are found with one
grouping and no conversation is compared with another.

Totals over subtrees come from parallel tree contraction. Each round rakes all
leaves into their parents, and takes out nodes with a single child where neither
neighbour in the chain goes in the same round. So a tree of any depth shrinks
to its root in a number of rounds that grows with the logarithm of its size.
Nodes taken out of chains get their totals afterwards, last round first, from
the child that stood in for them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.llm.shared import broadcast_if_small, staged

#: Parents with more children than this are few, and are looked up apart from the rest.
MANY_CHILDREN = 1000


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, node, parent, bytes, ends)``: each conversation's first turns, from none to all.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null
    first, and those of equal number by a hash. Null roles and texts count as empty. ``conversations``
    names further conversations, which may have no turns. Only hashes of the turns are shuffled.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.select(
        "conv_id",
        F.lit(1).alias("real"),
        "turn",
        F.xxhash64(*said).alias("a"),
        F.xxhash64(F.lit(1), *said).alias("b"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    none = F.lit(None).cast(turns.schema["turn"].dataType)
    roots = ids.distinct().select("conv_id", F.lit(0), none, F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("real", F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.union(roots).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    own = lambda half: F.when(F.col("real") == 1, F.xxhash64("depth", half)).otherwise(F.lit(0).cast("long"))
    placed = placed.withColumns({"a": own("a"), "b": own("b"), "ends": F.lead("real").over(order).isNull()})
    placed = placed.withColumns({"all a": F.bit_xor("a").over(so_far), "all b": F.bit_xor("b").over(so_far)})
    node = F.struct(F.col("all a").alias("a"), F.col("all b").alias("b"))
    before = F.struct(F.expr("`all a` ^ a").alias("a"), F.expr("`all b` ^ b").alias("b"))
    return placed.select("conv_id", "depth", node.alias("node"), F.when(F.col("depth") > 0, before).alias("parent"), "bytes", "ends")


def _coin(node: Column | str, turn: int) -> Column:
    """Heads or tails for a node, new in every round and the same if a task runs again."""
    return F.pmod(F.xxhash64(F.lit(turn), node), F.lit(2)) == 1


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """``(node, *values)`` with each value summed over the node's subtree, itself included.

    ``nodes`` has ``node``, ``parent`` (null for a root), ``children`` (their number) and the values.
    """
    live = staged(nodes.select("node", "parent", "children", *values, *(F.lit(0).cast("long").alias(f"on {v}") for v in values)), "tree")
    done, taken_out = [], []
    while True:
        done.append(live.where("children = 0").select("node", *values))
        if live.where("children > 0").isEmpty():
            break
        turn = len(done)
        leaf = F.col("children") == 0
        below = live.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(
            F.count_if(leaf).alias("raked"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(f"on {v}"))), F.lit(0)).alias(f"raked {v}") for v in values),
            F.max(F.struct("children", "node", *(f"on {v}" for v in values))).alias("child"),
        )
        inner = live.where("children > 0").join(below, F.col("node") == F.col("of")).drop("of")
        chain = (F.col("children") == 1) & (F.col("child.children") > 0) & F.col("parent").isNotNull() & _coin("node", turn)
        inner = staged(inner.withColumn("out", chain & ~((F.col("child.children") == 1) & _coin("child.node", turn))), "inner-nodes")
        out = inner.where("out").select(
            F.col("node"),
            F.col("child.node").alias("heir"),
            F.col("parent").alias("next parent"),
            *((F.col(v) + F.col(f"child.on {v}")).alias(v) for v in values),
            *((F.col(v) + F.col(f"child.on {v}") + F.col(f"on {v}")).alias(f"next {v}") for v in values),
        )
        taken_out.append(out.select("node", "heir", *values))
        moved = out.drop("node", *values)
        left = inner.where("not out").join(moved, F.col("node") == F.col("heir"), "left")
        live = staged(
            left.select(
                "node",
                F.coalesce("next parent", "parent").alias("parent"),
                (F.col("children") - F.col("raked")).alias("children"),
                *((F.col(v) + F.col(f"raked {v}")).alias(v) for v in values),
                *(F.coalesce(f"next {v}", f"on {v}").alias(f"on {v}") for v in values),
            ),
            "tree",
        )
    totals = done.pop()
    while taken_out:
        heirs = totals.select(F.col("node").alias("heir"), *(F.col(v).alias(f"heir {v}") for v in values))
        out = taken_out.pop().join(heirs, "heir").select("node", *((F.col(v) + F.col(f"heir {v}")).alias(v) for v in values))
        totals = totals.union(staged(out, "chain-nodes")).union(done.pop())
    return totals


def _end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's comma-joined ids from rows sorted by node and id, in constant memory."""
    at, digest = None, None
    for batch in batches:
        found = []
        for (a, b), ids in batch.groupby(["a", "b"], sort=False)["id"]:
            text = ",".join(ids).encode()
            if (a, b) == at:
                digest.update(b"," + text)
                continue
            if at is not None:
                found.append((*at, digest.hexdigest()))
            at, digest = (a, b), hashlib.sha256(text)
        yield pd.DataFrame(found, columns=["a", "b", "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(*at, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of all conversations.

    ``conv_id`` is the smallest conversation of the node, ``parent_conv_id`` that of its parent (null
    for the root). ``n_leaves`` and ``saved_tokens`` are totals of the subtree: childless nodes, and the
    bytes that a cache of shared prefixes saves, (n_convs - 1) times those of the node's last text.
    ``ends_sha256`` covers the ids of the conversations that end at the node, ascending.

    No conversations give no rows, not even a root. Repeated turns stay as turns of their own. Turns
    without ``conv_id`` form one conversation, which counts but is never named.
    """
    rows = staged(prefixes(turns, conversations), "prefixes")
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("bytes").alias("bytes"),
    )
    nodes = staged(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    nodes = nodes.join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0)))
    nodes = nodes.withColumn("n_leaves", (F.col("children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = staged(nodes, "nodes-with-children")
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])

    ends = rows.where("ends and conv_id is not null").select("node.a", "node.b", "conv_id")
    ends = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").select("a", "b", F.col("conv_id").cast("string").alias("id"))
    ends = ends.mapInPandas(_end_digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "children")
    popular = broadcast_if_small(staged(parents.where(F.col("children") > MANY_CHILDREN).drop("children"), "popular-parents"))
    others = parents.where(F.col("children").between(1, MANY_CHILDREN)).drop("children")
    found = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left")
    below = found.join(popular, "parent", "left_anti").join(others, "parent", "left")
    below = below.unionByName(found.join(popular, "parent"))
    return below.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.col("children").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
