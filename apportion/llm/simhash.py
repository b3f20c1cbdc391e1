"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of
the hashes of the text's word shingles. Two fingerprints are linked when
they differ in at most ``max_bits`` bits, and linked documents form groups.

Search: each fingerprint is stored under the value of each of its segments. Two
fingerprints within the allowed distance are close in at least one segment, so
each one looks up the small Hamming ball around each of its segments and the
full distance to what it finds is verified.

A group of many near copies crowds a few entries, and verifying its pairs would
cost the square of its size. Fingerprints that meet a crowded entry are linked by
balls around the whole fingerprint instead: all that share such a ball's value
are within the distance, so each is linked to the smallest only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.llm.components import connected_components
from apportion.llm.shared import broadcast_if_small, in_slices, read_input, staged

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Parts of a fingerprint that are looked up on their own; must divide 64.
SEGMENTS = 2
#: Table entries with more fingerprints than this are searched by balls around whole fingerprints.
CROWDED = 64
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, unsigned; 0 without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A text
    of fewer words than a shingle has one shingle, the whole sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text as a long (the 64 bits read as signed)."""

    @in_slices(T.LongType())
    def fingerprint(texts: list[str | None]) -> pa.Array:
        values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return pa.array(values.astype(np.int64))

    return docs.withColumn(name, fingerprint(F.col(text)))


def ball(bits: int, radius: int) -> list[int]:
    """Masks that flip at most ``radius`` bits of a ``bits``-wide value."""
    masks = {0}
    for _ in range(radius):
        masks |= {m ^ (1 << b) for m in masks for b in range(bits)}
    return sorted(masks)


def _long(value: int) -> int:
    """The signed value of 64 unsigned bits."""
    return value - (1 << 64) if value >> 63 else value


def _links(pairs: DataFrame, max_bits: int) -> DataFrame:
    """Distinct links ``(hi, lo)`` of the pairs ``(fingerprint, other)`` that are within the distance."""
    near = pairs.where("other <> fingerprint").where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
    return near.select(F.greatest("fingerprint", "other").alias("hi"), F.least("fingerprint", "other").alias("lo")).distinct()


def whole_ball_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(hi, lo)`` that connect all distinct values within ``max_bits`` bits, at a cost in proportion to their number.

    The differing bits of a pair can be split between the two, so their balls of half the distance share a value.
    """
    inner = set(ball(64, max_bits // 2))
    masks = F.array(*(F.struct(F.lit(_long(m)).cast("long").alias("mask"), F.lit(m in inner).alias("inner")) for m in ball(64, -(-max_bits // 2))))
    entries = fingerprints.select("fingerprint", F.inline(masks))
    entries = entries.select("fingerprint", F.expr("fingerprint ^ mask").alias("entry"), F.expr("if(inner, fingerprint, null)").alias("stored"))
    return _links(entries.withColumn("other", F.expr("min(stored) over (partition by entry)")), max_bits)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, crowded: int = CROWDED) -> DataFrame:
    """Links ``(hi, lo)`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    width = 64 // segments
    low_bits = F.lit(_long((1 << width) - 1)).cast("long")
    parts = [F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(low_bits).alias("value")) for i in range(segments)]
    table = fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*parts)))
    masks = F.array(*(F.lit(_long(m)).cast("long") for m in ball(width, max_bits // segments)))
    lookups = table.select("fingerprint", "segment", "value", F.explode(masks).alias("mask")).select("fingerprint", "segment", F.expr("value ^ mask").alias("value"))
    # The planner takes exploded rows for as few as those they came from, and would broadcast the lookups.
    lookups = lookups.hint("merge")
    full = staged(table.groupBy("segment", "value").count().where(F.col("count") > crowded).select("segment", "value"), "crowded-segments")
    if full.isEmpty():
        return _links(lookups.join(table.withColumnRenamed("fingerprint", "other"), ["segment", "value"]), max_bits)
    entry = ["segment", "value"]
    others = table.join(broadcast_if_small(full), entry, "left_anti").withColumnRenamed("fingerprint", "other")
    crowd = lookups.join(broadcast_if_small(full), entry, "left_semi").select("fingerprint").distinct()
    return _links(lookups.join(others, entry), max_bits).union(whole_ball_links(crowd, max_bits)).distinct()


def near_groups(marked: DataFrame, max_bits: int = MAX_BITS, id_column: str = "doc_id") -> DataFrame:
    """``(fingerprint, root, component_id)`` for every distinct fingerprint of a stored table.

    ``root`` names the group by its smallest fingerprint; ``component_id`` is
    the smallest id in the group, null if all its ids are null.
    """
    ids = marked.groupBy("fingerprint").agg(F.min(id_column).alias("least_id"))
    roots = connected_components(near_links(marked, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = ids.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = staged(rooted, "fingerprint-groups")
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.select("fingerprint", "root").join(least, "root").select("fingerprint", "root", "component_id")


def simhash_groups(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, fingerprint (long) and ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay and share a group. Other columns do not matter.
    """
    bare = docs.select(F.col(id_column), F.col("text"))
    marked = staged(with_fingerprint(bare, "text", shingle_words).select(id_column, "fingerprint"), "fingerprints")
    return marked.join(near_groups(marked, max_bits, id_column), "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one document left of every group: the one with the smallest id.

    If several texts carry that id (or all ids of a group are null), one of
    them stays; of rows repeated in full, one stays. Columns are those of
    ``docs``. Only ids, keys and fingerprints are grouped; texts stay where
    they are unless the dropped rows are too many to broadcast.
    """
    key = F.struct(F.xxhash64(id_column, "text").alias("a"), F.xxhash64(F.lit(1), id_column, "text").alias("b"))
    bare = docs.select(F.col(id_column), F.col("text"), key.alias("row"))
    marked = staged(with_fingerprint(bare, "text", shingle_words).select(id_column, "row", "fingerprint"), "fingerprints")
    roots = near_groups(marked, max_bits, id_column).select("fingerprint", "root")
    rows = marked.groupBy("fingerprint", id_column, "row").agg(F.count(F.lit(1)).alias("copies")).join(roots, "fingerprint")
    order = F.struct(F.col(id_column).isNull().alias("n"), F.col(id_column).alias("i"), F.col("row").alias("r"))
    rows = staged(rows.select("root", "row", "copies", order.alias("place")), "near-copy-rows")
    first = rows.groupBy("root").agg(F.min("place").alias("first"))
    later = staged(rows.join(first, "root").where(F.col("place") != F.col("first")).select("row"), "near-copies")
    kept = docs.join(broadcast_if_small(later), key == later["row"], "left_anti")
    repeated = staged(rows.where("copies > 1").select("row"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = kept.join(broadcast_if_small(repeated), key == repeated["row"], "left_semi").dropDuplicates([id_column, "text"])
    return kept.join(broadcast_if_small(repeated), key == repeated["row"], "left_anti").unionByName(once)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document id of its near-copy group."""
    groups = simhash_groups(read_input(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
