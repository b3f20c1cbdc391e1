"""MinHash fingerprints of texts, and near copies found through bands of them.

A shingle is a word with up to four before it. Each of many random hash functions
keeps its minimum over a text's shingles; two texts agree in a minimum with the
probability of their Jaccard similarity. The fingerprint holds one byte for each.

Texts whose fingerprints agree in a band become candidates, and their similarity is
verified on the shingles themselves. Each text of a band is first compared with the band's
leader only, so the pairs of a large group of near copies grow with its size, not with
its square. Where that leaves several groups in a band, every link between them is found
through rare shingles: similar texts have most shingles in common, so they share one of
their rarest. A part of these pairs comes first, and then all whose texts are still in
different groups.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.llm.components import connected_components
from apportion.llm.shared import broadcast_if_small, in_slices, staged, text_key

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Two texts of similarity 0.8 agree in one of 25 bands of 5 hashes with a probability of 0.99995.
BANDS, BAND_HASHES = 25, 5
HASHES = BANDS * BAND_HASHES
#: Shingles hashed at a time, so that the products stay in the processor's cache.
CHUNK = 512
#: In how many orders bands choose the text that the others are compared with.
LEADERS = 8
#: One in so many pairs between groups is compared before all others: its links join most texts to a large group.
FIRST_PAIRS = 8
#: Added where a product of a size and a similarity is compared with a whole number.
ROUNDING = 1e-6
#: Largest table of shingles that is broadcast.
BROADCAST_BYTES = 16 << 20

_draw = np.random.default_rng(20)
FACTORS = _draw.integers(0, 1 << 64, HASHES, np.uint64) | np.uint64(1)
OFFSETS = _draw.integers(0, 1 << 64, HASHES, np.uint64)
PLACES = _draw.integers(0, 1 << 64, SHINGLE_WORDS, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's shingles, one for each word; a single one for a text without words.

    Words are runs without ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(1, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    hashes = codes * PLACES[0]
    for back in range(1, min(SHINGLE_WORDS, len(codes))):
        hashes[back:] += codes[:-back] * PLACES[back]
    return (hashes ^ (hashes >> np.uint64(32))) * MIX


def minhash(text: str | None) -> bytes:
    """``HASHES`` bytes, each from the least value of one hash function over the text's shingles."""
    each = shingles(text)[:, None]
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(each), CHUNK):
        np.minimum(least, (each[i : i + CHUNK] * FACTORS + OFFSETS).min(axis=0), out=least)
    return ((least ^ (least >> np.uint64(29))) * MIX >> np.uint64(56)).astype(np.uint8).tobytes()


@in_slices(T.BinaryType())
def fingerprint(texts: list[str | None]) -> pa.Array:
    """MinHash fingerprint of each text. Null counts as empty; equal texts have equal fingerprints."""
    return pa.array([minhash(t) for t in texts], pa.binary())


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints; null if one is null."""
    known = one.notna() & other.notna()
    a, b = (np.frombuffer(b"".join(side[known]), np.uint8).reshape(-1, HASHES) for side in (one, other))
    result = pd.Series(np.nan, one.index)
    # Different minima share their byte once in 256 times.
    result[known] = np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)
    return result


@in_slices(T.BinaryType())
def shingle_set(texts: list[str | None]) -> pa.Array:
    """The distinct shingles of each text as sorted 32-bit hashes."""
    return pa.array([np.unique((shingles(t) >> np.uint64(32)).astype(np.uint32)).tobytes() for t in texts], pa.binary())


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def shingle_numbers(sets: pd.Series) -> pd.Series:
    """The hashes of each shingle set."""
    return pd.Series([np.frombuffer(each, np.int32) for each in sets], dtype=object)


@F.pandas_udf(T.DoubleType())
def jaccard(one: pd.Series, other: pd.Series) -> pd.Series:
    """Jaccard similarity of two shingle sets."""

    def similarity(a: bytes, b: bytes) -> float:
        both = np.concatenate([np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)])
        union = len(np.unique(both))
        return (len(both) - union) / union

    return pd.Series([similarity(a, b) for a, b in zip(one, other)], dtype=float)


def _bands(fingerprint: str) -> Column:
    """Hash of each band of a fingerprint."""
    return F.array(*(F.xxhash64(F.lit(i), F.substring(fingerprint, i * BAND_HASHES + 1, BAND_HASHES)) for i in range(BANDS)))


def band_members(texts: DataFrame) -> DataFrame:
    """``(band, key)`` for the texts of ``(key, fingerprint)`` that share a band with another one."""
    each = texts.select("key", F.explode(_bands("fingerprint")).alias("band"))
    shared = each.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    return each.join(broadcast_if_small(staged(shared, "shared-bands"), size=BROADCAST_BYTES), "band")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``(hi, lo)`` of texts to compare: each text of a band with the band's leader."""
    order = F.xxhash64("key", F.pmod("band", F.lit(LEADERS)))
    leaders = broadcast_if_small(staged(members.groupBy("band").agg(F.min_by("key", order).alias("leader")), "band-leaders"), size=BROADCAST_BYTES)
    pairs = members.join(leaders, "band").where("key <> leader")
    return pairs.select(F.greatest("key", "leader").alias("hi"), F.least("key", "leader").alias("lo")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, least_similarity: float) -> DataFrame:
    """Those of the stored pairs whose texts have a Jaccard similarity of at least ``least_similarity``."""
    few = staged(sets.join(pairs.select(F.col("lo").alias("key")).distinct(), "key", "left_semi"), "leader-sets")
    few = broadcast_if_small(few.select(F.col("key").alias("lo"), F.col("shingles").alias("lo set")), size=BROADCAST_BYTES)
    met = pairs.join(sets.select(F.col("key").alias("hi"), F.col("shingles").alias("hi set")), "hi").join(few, "lo")
    return staged(met.where(jaccard("hi set", "lo set") >= least_similarity).select("hi", "lo"), "near-copy-links")


def rare_shingles(texts: DataFrame, least_similarity: float) -> DataFrame:
    """``(key, size, place, shingle)``: the rarest shingles of each text that can link it to another group.

    ``texts`` has ``(key, root, shingles)``. All texts order their shingles alike: those of a single group
    first, then by the number of texts that have them. Two similar texts share one of the first
    ``size * (1 - least_similarity) + 1``, and ``place`` counts from 0 in that order.
    """
    size = F.length("shingles") / 4
    each = texts.select("key", "root", size.cast("int").alias("size"), F.explode(shingle_numbers("shingles")).alias("shingle"))
    # Half a key tells two groups apart.
    groups = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("root.a").alias("least"), F.max("root.a").alias("most"))
    shared = staged(groups.where("least <> most").select("shingle", "n"), "shared-shingles")
    found = each.join(broadcast_if_small(shared, size=BROADCAST_BYTES), "shingle")
    found = found.groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    first = F.size("shared") - F.ceil(F.col("size") * least_similarity - ROUNDING) + 1
    found = found.withColumn("first", first.cast("int")).where("first > 0")
    found = found.select("key", "size", (F.col("size") - F.size("shared")).alias("own"), F.posexplode(F.slice("shared", 1, F.col("first"))))
    return staged(found.select("key", "size", (F.col("own") + F.col("pos")).alias("place"), "col.shingle"), "rare-shingles")


def pairs_between_groups(rare: DataFrame, roots: DataFrame, least_similarity: float, one_in: int = 1) -> DataFrame:
    """Distinct pairs ``(hi, lo)`` of texts in different groups that share a rare shingle and can be similar.

    Sizes and places bound what two texts can have in common if the shingle is the first that they share.
    ``one_in`` limits the result to about one in so many of the pairs.
    """
    placed = staged(rare.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "placed-shingles")
    split = placed.groupBy("shingle").agg(F.min("root.a").alias("least"), F.max("root.a").alias("most")).where("least <> most")
    placed = placed.join(broadcast_if_small(staged(split.select("shingle"), "split-shingles"), size=BROADCAST_BYTES), "shingle")
    common = least_similarity / (1 + least_similarity)
    short = placed.where(F.col("size") - F.col("place") >= 2 * common * F.col("size") - ROUNDING)
    fits = f"""a.shingle = b.shingle and a.root <> b.root and a.size <= b.size and a.size >= {least_similarity} * b.size - {ROUNDING}
        and least(a.size - a.place, b.size - b.place) >= {common} * (a.size + b.size) - {ROUNDING}
        and pmod(xxhash64(a.key, b.key), {one_in}) = 0"""
    pairs = short.alias("a").join(placed.alias("b"), F.expr(fits))
    return pairs.select(F.greatest("a.key", "b.key").alias("hi"), F.least("a.key", "b.key").alias("lo")).distinct()


def near_roots(members: DataFrame, sets: DataFrame, least_similarity: float) -> DataFrame:
    """``(key, root)`` for texts that are linked: those of one group share their root."""
    links = similar_pairs(staged(leader_pairs(members), "pairs"), sets, least_similarity)
    roots = connected_components(links).withColumnRenamed("node", "key")
    placed = members.join(roots, "key", "left").select("band", "key", F.coalesce("root", "key").alias("root"))
    placed = staged(placed, "band-groups")
    split = placed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    left = placed.join(split.select("band"), "band", "left_semi").select("key", "root").distinct()
    rare = rare_shingles(staged(left.join(sets, "key"), "texts-of-split-bands"), least_similarity)
    for one_in in (FIRST_PAIRS, 1):
        pairs = staged(pairs_between_groups(rare, roots, least_similarity, one_in), "pairs")
        links = links.union(similar_pairs(pairs, sets, least_similarity))
        roots = connected_components(links).withColumnRenamed("node", "key")
    return roots


def near_copy_groups(marked: DataFrame, docs: DataFrame, id_column: str = "doc_id", least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``marked`` with ``component_id``, the smallest id in the group of near copies.

    ``marked`` is a stored table of ids, text keys (``key``) and fingerprints, and ``docs`` holds the
    texts. Exact copies are one text here, whatever their number.
    """
    each = marked.groupBy("key").agg(F.first("fingerprint").alias("fingerprint"), F.min(id_column).alias("chosen"), F.count(F.lit(1)).alias("n"))
    texts = staged(each, "distinct-texts")
    members = staged(band_members(texts), "band-members")
    # One document stands for all copies of its text.
    chosen = texts.select("key", "chosen").join(members.select("key").distinct(), "key")
    chosen = broadcast_if_small(staged(chosen, "candidate-texts"), size=BROADCAST_BYTES)
    found = docs.select(F.col(id_column).alias("id"), text_key(F.coalesce("text", F.lit(""))).alias("key"), "text")
    found = found.join(chosen, "key").where(F.col("id").eqNullSafe(F.col("chosen")))
    sets = staged(found.select("key", shingle_set("text").alias("shingles")), "shingle-sets")
    roots = near_roots(members, sets, least_similarity)
    # Most texts have neither a copy nor a link, so only the others are looked up, and the rows of marked stay where they are.
    grouped = texts.select("key", "chosen", "n").join(roots, "key", "left").where("n > 1 or root is not null")
    grouped = staged(grouped.select("key", "chosen", F.coalesce("root", "key").alias("root")), "grouped-texts")
    least = grouped.groupBy("root").agg(F.min("chosen").alias("component_id"))
    found = staged(grouped.join(least, "root").select("key", F.struct("component_id").alias("group")), "groups")
    component = F.when(F.col("group").isNotNull(), F.col("group.component_id")).otherwise(F.col(id_column))
    return marked.join(broadcast_if_small(found, size=BROADCAST_BYTES), "key", "left").withColumn("component_id", component).drop("group")


def minhash_groups(docs: DataFrame, id_column: str = "doc_id", least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per document: id, fingerprint and ``component_id``, the smallest id of its near copies.

    Null and empty texts are equal, so they form one group. Repeated rows stay and share a group; a
    group whose ids are all null has a null ``component_id``. Other columns do not matter.
    """
    bare = docs.select(F.col(id_column), text_key(F.coalesce("text", F.lit(""))).alias("key"), fingerprint("text").alias("fingerprint"))
    return near_copy_groups(staged(bare, "minhashes"), docs, id_column, least_similarity).drop("key")
