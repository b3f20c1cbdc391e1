"""Byte-level BPE encoding and decoding with a given rank file.

A text is split by a pattern, and each match is merged on its own: the
adjacent pair with the lowest rank first, the leftmost among equals, until
no pair has a rank. A segment tree over the byte positions, with wide nodes,
holds the lowest pair rank below each node, leftmost on ties. Each merge finds
its pair at the root and updates the pairs that changed in logarithmic time. Long
matches, such as a text without blanks, therefore take time in proportion to
their length, not to its square.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.llm.shared import in_slices, read_input

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Split pattern of the rank file: contractions, words, numbers and other signs with a leading blank, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
NO_RANK = 1 << 60
LONG_TEXT = 1 << 22
FANOUT = 16
CACHED_PIECES = 600_000
CACHED_LENGTH = 64


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    count, rank_of = len(piece), ranks.get
    # A leaf's key is rank * count + position: the minimum is the leftmost of the lowest ranks.
    leaves = [NO_RANK] * count
    for i in range(count - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            leaves[i] = rank * count + i
    tree = [leaves]
    while len(tree) == 1 or len(tree[-1]) > 1:
        below = tree[-1]
        tree.append([min(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])
    root = tree[-1]
    stop, before = list(range(1, count + 1)), list(range(-1, count - 1))
    while root[0] != NO_RANK:
        left = root[0] % count
        gone = stop[left]
        middle = stop[left] = stop[gone]
        leaves[gone] = leaves[left] = NO_RANK
        if middle < count:
            before[middle] = left
            rank = rank_of(piece[left : stop[middle]])
            if rank is not None:
                leaves[left] = rank * count + left
        first = before[left]
        if first >= 0:
            rank = rank_of(piece[first:middle])
            leaves[first] = NO_RANK if rank is None else rank * count + first
        else:
            first = left
        if count <= FANOUT:
            root[0] = min(leaves)
            continue
        touched = {first // FANOUT, left // FANOUT, gone // FANOUT}
        for below, level in zip(tree, tree[1:]):
            for node in touched:
                level[node] = min(below[node * FANOUT : node * FANOUT + FANOUT])
            touched = {node // FANOUT for node in touched}
    ids, at = [], 0
    while at < count:
        ids.append(ranks[piece[at : stop[at]]])
        at = stop[at]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token of a rank file: a token in Base64, a blank and its rank on each line."""
    with open(path) as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, lines))}


class KnownPieces(dict):
    """Ids of pieces as bytes: worked out when first asked for, and kept if the piece is short."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", merge_bytes(piece.encode(), self.ranks))
        if sys.byteorder == "big":
            ids.byteswap()
        found = ids.tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = found
        return found


class Codec:
    """Encoder and decoder of one rank table; it keeps the ids of short pieces that it met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known = KnownPieces(ranks)

    def __reduce__(self):
        return Codec, (self.ranks,)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, each as a little-endian unsigned 32-bit integer."""
        text = text or ""
        found = SPLIT.findall(text) if len(text) < LONG_TEXT else (m.group() for m in SPLIT.finditer(text))
        return b"".join(map(self.known.__getitem__, found))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def codec_from(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The codec of the rank file in ``folder`` (``TOKENIZER_DIR`` if not given), sent to each executor once.

    Its size is that of the vocabulary, not of the corpus.
    """
    return spark.sparkContext.broadcast(Codec(read_ranks(f"{folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")))


def with_tokens(docs: DataFrame, codec: Broadcast, name: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each whole text as binary: little-endian unsigned 32-bit integers.

    A null or empty text has no tokens, so its value is empty and never null.
    """

    @F.pandas_udf(T.BinaryType())
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([codec.value.encode(t) for t in texts], dtype=object)

    # Spark repeats a deterministic function inside each Python function that takes its result.
    return docs.withColumn(name, encoded.asNondeterministic()(F.col("text")))


def with_decoded(docs: DataFrame, codec: Broadcast, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids in column ``tokens`` stand for; null ids give none."""

    @F.pandas_udf(T.BinaryType())
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([codec.value.decode(i or b"") for i in ids], dtype=object)

    return docs.withColumn(name, decoded(F.col(tokens)))


def with_checked_tokens(docs: DataFrame, codec: Broadcast, name: str = "encoded") -> DataFrame:
    """``docs`` with a struct column ``name``: ``tokens``, as in ``with_tokens``, and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back (null
    counts as empty). Both are done where the text is, so no second Python
    worker is needed and the decoded bytes are never sent.
    """

    @in_slices(T.StructType().add("tokens", "binary").add("restored", "boolean"))
    def checked(texts: list[str | None]) -> pa.Array:
        tokens = [codec.value.encode(t) for t in texts]
        restored = [codec.value.decode(ids) == (t or "").encode() for ids, t in zip(tokens, texts)]
        return pa.StructArray.from_arrays([pa.array(tokens, pa.binary()), pa.array(restored, pa.bool_())], ["tokens", "restored"])

    return docs.withColumn(name, checked(F.col("text")))


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    codec = codec_from(spark, tokenizer_folder)
    docs = with_decoded(with_tokens(read_input(spark, folder, "documents").select("doc_id", "text"), codec), codec)
    return docs.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
