"""Secrets in texts, judged by who else in the corpus has them.

Fixed patterns find assignments to names such as ``password``, access key
ids and long hexadecimal strings. They miss credentials that stand alone.
For these, every token that looks random is a candidate, and its hash is
looked up over the whole corpus by distinct text and by owner. A value that
several owners have in texts of their own is a copied example. Otherwise it
looks live, and its spans are added. One quotation elsewhere does not hide a
credential, and copying a text to another owner changes nothing, since each
text counts for one owner only.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.shared import broadcast_if_small, read_input, staged, text_key

KINDS = ("assign", "access", "hex", "live")
#: Names of secrets, in either case, with the value assigned to them.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Whole tokens of the letters that credentials are written in.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
NAMES = ("passw", "secret", "token", "api")
VALUE_LENGTH, ACCESS_LENGTH = 8, 16
#: A value that this many owners have in texts of their own is a copied example.
COPYING_OWNERS = 3
#: Bits for each letter that a token needs to look random.
RANDOM_BITS = 3.0


def looks_random(token: str) -> bool:
    """Letters and digits mixed, with a high entropy of its letters."""
    if not re.search("[0-9]", token) or not re.search("[A-Za-z]", token):
        return False
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()) >= RANDOM_BITS


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` in code points, by start and then kind.

    Candidates (kind ``live``) that touch a span of the fixed patterns are
    left out, since that span stands already.
    """
    low = text.lower()
    found = []
    if any(name in low for name in NAMES):
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= VALUE_LENGTH]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    for m in CANDIDATE.finditer(text):
        if looks_random(m[0]):
            at = bisect_left(taken, (m.end(),))
            if not any(end > m.start() for _, end in taken[max(0, at - 3) : at]):
                found.append(("live", m.start(), m.end(), m[0]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame, owner: Column, keep: tuple[str, ...] = ("doc_id",), name: str = "secrets") -> DataFrame:
    """The ``keep`` columns of ``docs`` with an array of the secrets in each whole text.

    Each has ``kind``, ``start``, ``end`` (code points, end exclusive) and the
    hash of its ``value``. Exact copies count as one text of several owners.
    ``owner`` says whose a text is, and unknown owners count as none. A null text has no secrets. Values and texts are not kept.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, value: string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "value"), s)) for s in find_secrets(t or "")] for t in texts])

    scanned = docs.select(*keep, owner.alias("secret owner"), text_key(F.col("text")).alias("secret text"), found("text").alias(name))
    hashed = F.transform(name, lambda s: s.withField("value", F.xxhash64(s["value"])))
    scanned = staged(scanned.withColumn(name, hashed), "secrets")
    uses = scanned.select("secret owner", "secret text", F.explode(F.array_distinct(F.col(f"{name}.value"))).alias("value"))
    owned = uses.where(F.col("secret owner").isNotNull()).groupBy("value", "secret text").agg(F.min("secret owner").alias("owner"))
    copied = owned.groupBy("value").agg(F.count_distinct("owner").alias("owners")).where(F.col("owners") >= COPYING_OWNERS).select("value")
    is_live = lambda s: s["kind"] == "live"
    texts = scanned.select(F.col("secret text").alias("text"), F.explode(F.filter(name, is_live)).alias("s")).select("text", "s.value").distinct()
    texts = texts.join(broadcast_if_small(staged(copied, "copied-values")), "value", "left_anti").groupBy("text").agg(F.collect_set("value").alias("live values"))
    # Only texts with candidates need the join, so copies of other texts never meet in one task.
    plain = scanned.where(~F.exists(name, is_live)).select(*keep, name)
    joined = scanned.where(F.exists(name, is_live)).join(broadcast_if_small(staged(texts, "live-values")), F.col("secret text") == F.col("text"), "left")
    kept = F.filter(name, lambda s: ~is_live(s) | F.coalesce(F.array_contains("live values", s["value"]), F.lit(False)))
    return joined.select(*keep, kept.alias(name)).union(plain)


def _places(secrets: Column) -> Column:
    """``kind:start:end`` of the secrets, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = with_secrets(read_input(spark, folder, "documents"), F.col("source"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_places(F.filter("secrets", lambda s: s["kind"] != "live")), 256).alias("base_sha256"),
        _places(F.col("secrets")).alias("spans"),
    )
