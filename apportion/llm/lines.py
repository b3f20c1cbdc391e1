"""Removing lines that repeat, exactly or within one edit, across the corpus.

Exact repeats share a key of the whole line.

Two lines within one edit become equal when the edited character is deleted.
So lines emit their deletion variants as hashed keys, and equal keys join.
Emitting a variant for every character of every line would multiply the
corpus, and a long line would cost the square of its length. Instead, first
large blocks of a line are deleted, then smaller ones inside the blocks that
some other line shares, and single characters last. A pair within one edit
shares a key at each step, so none is lost.

All members of a group of equal variants are within one edit of each other
(or of the line that is the variant itself), so the earliest is found with a
minimum and no pairs are made. The edit is then verified on the texts.

All work is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.shared import broadcast_if_small, read_input, staged, text_key, unused_name

#: Shorter lines go only as exact repeats. One edit in a short line often changes what it says ("Step 1", "Step 2").
LEAST_LENGTH = 0
#: Into how many blocks a line, and then each shared block, is cut.
BLOCKS = (2, 12)
#: Shared blocks are cut again until they have no more characters than this.
SHORT_BLOCK = 32
#: Range of the hash that orders texts of the same id.
TEXTS_OF_AN_ID = 10**9


def _has_text(text: Column | str) -> Column:
    """Whether there is anything but white space."""
    return F.regexp_like(text, F.lit(r"(?U)\S"))


def text_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, at, place, key, line)`` for each line that is not blank.

    ``place`` orders lines by document and position; lines of documents
    without an id come last. Texts that share an id are told apart by a hash.
    """
    split = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line")).where(_has_text("line"))
    order = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("decimal(20,0)") * F.lit(TEXTS_OF_AN_ID << 32).cast("decimal(19,0)")
    order += F.pmod("text_key.a", F.lit(TEXTS_OF_AN_ID)) * F.lit(1 << 32) + F.col("at")
    return split.select("doc_id", "text_key", "at", order.cast("decimal(38,0)").alias("place"), text_key(F.col("line")).alias("key"), "line")


def _whole_lines(lines: DataFrame) -> DataFrame:
    """The lines with the block ``start`` to ``stop`` that covers them, once for each side of a pair.

    Once as the shorter or equal line of a pair, and once as the longer one
    (``longer`` is 1), whose blocks then have one character more.
    """
    sides = [F.struct(F.lit(n).alias("longer"), F.lit(0).alias("start"), (F.length("line") - n).alias("stop")) for n in (0, 1)]
    return lines.select("*", F.inline(F.array(*sides)))


def _shared_blocks(blocks: DataFrame, parts: int, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns and those parts of each block whose deletion makes its line equal another line."""
    # Parts become rows before anything is computed on them, so that the plan has each expression once.
    each = blocks.withColumn("part", F.explode(F.lit(list(range(parts)))))
    start, stop = ((F.col("start") + F.floor((F.col("stop") - F.col("start")) * i / parts)).cast("int") for i in (F.col("part"), F.col("part") + 1))
    each = each.withColumns({"start": start, "stop": stop})
    size = F.length("line") - F.col("longer")
    rest = F.col("line").substr(F.lit(1), F.col("start")), F.col("line").substr(F.col("stop") + F.col("longer") + 1, size)
    each = each.select(*keep, "longer", F.col("key.a").alias("own"), F.xxhash64(size, "start", *rest).alias("hash"), "start", "stop")
    shared = each.groupBy("hash").agg(F.min("own").alias("least"), F.max("own").alias("most")).where("least <> most").select("hash")
    return each.join(broadcast_if_small(staged(shared, "shared-blocks")), "hash", "left_semi").drop("own", "hash")


def _short_blocks(texts: DataFrame) -> DataFrame:
    """Shared blocks of at most ``SHORT_BLOCK`` characters, with their lines; the number of steps grows with the longest line's logarithm."""
    keep, is_short = ("key", "place", "line"), F.col("stop") - F.col("start") <= SHORT_BLOCK
    # Blocks depend on the length of the shorter line, so both lines of a pair are on the same side of this limit.
    whole, limit = _whole_lines(texts), BLOCKS[1] * SHORT_BLOCK
    short, rest = _shared_blocks(whole.where(F.col("stop") <= limit), BLOCKS[1], keep), whole.where(F.col("stop") > limit)
    while not rest.isEmpty():
        cut = staged(_shared_blocks(rest, BLOCKS[1], keep), "blocks-of-long-lines")
        short, rest = short.unionByName(cut.where(is_short)), cut.where(~is_short)
    return short


def _without(line: Column | str, at: Column | str) -> Column:
    """``line`` without the character at ``at``, counted from 0."""
    line, at = (F.col(c) if isinstance(c, str) else c for c in (line, at))
    return F.concat(line.substr(F.lit(1), at), line.substr(at + 2, F.length(line)))


def _character_deletions(blocks: DataFrame) -> DataFrame:
    """``(variant, role, key, place, at)``: the deletion variants inside each line's shared blocks.

    Role ``same`` pairs lines that differ in the character at one position.
    Roles ``long`` and ``short`` pair a line with one that lacks a character.
    """
    spot = blocks.select("key", "place", "line", "longer", F.explode(F.sequence("start", F.greatest("start", F.col("stop") - 1 + F.col("longer")))).alias("at"))
    rest = _without("line", "at")
    deleted = spot.select(
        F.when(F.col("longer") == 1, F.xxhash64(rest)).otherwise(F.xxhash64("at", rest)).alias("variant"),
        F.when(F.col("longer") == 1, F.lit("long")).otherwise(F.lit("same")).alias("role"),
        "key",
        "place",
        "at",
    )
    whole = blocks.where("longer = 0").select(F.xxhash64("line").alias("variant"), F.lit("short").alias("role"), "key", "place", F.lit(0).alias("at"))
    return deleted.unionByName(whole).groupBy("variant", "role", "key", "place").agg(F.min("at").alias("at"))


def _earlier_partners(variants: DataFrame) -> DataFrame:
    """``(key, partner, role, at)``: for each line and variant, the earliest line on the other side, if it comes earlier.

    ``at`` is the place of the edit, in the longer line where the lengths differ.
    """
    sides = variants.groupBy("variant", "role").agg(F.min("place").alias("first"), F.min_by(F.struct("key", "at"), "place").alias("partner"))
    other = F.when(F.col("role") == "same", "same").when(F.col("role") == "long", "short").otherwise("long")
    sides = sides.select(F.col("variant").alias("at variant"), other.alias("for role"), "first", "partner")
    met = variants.join(sides, (F.col("variant") == F.col("at variant")) & (F.col("role") == F.col("for role"))).where("first < place")
    at = F.when(F.col("role") == "short", F.col("partner.at")).otherwise(F.col("at"))
    return met.select("key", F.col("partner.key").alias("partner"), "role", at.alias("at")).dropDuplicates(["key", "partner"])


def near_repeats(lines: DataFrame) -> DataFrame:
    """Keys of those of the ``text_lines`` given that have an earlier line exactly one edit away."""
    suspects = _shared_blocks(_whole_lines(lines), BLOCKS[0], ("key",)).select("key").distinct()
    suspects = broadcast_if_small(staged(suspects, "suspect-lines"))
    texts = lines.join(suspects, "key", "left_semi").groupBy("key").agg(F.min("place").alias("place"), F.min("line").alias("line"))
    texts = staged(texts, "suspect-texts")
    pairs = _earlier_partners(_character_deletions(_short_blocks(texts)))
    named = pairs.join(texts.select("key", "line"), "key")
    named = named.join(texts.select(F.col("key").alias("partner"), F.col("line").alias("earlier")), "partner")
    # Levenshtein distance would take the square of the length; the place of the edit is known.
    line, earlier = (F.when(F.col("role").isin("same", side), _without(text, "at")).otherwise(F.col(text)) for side, text in (("long", "line"), ("short", "earlier")))
    return named.where(line == earlier).select("key").distinct()


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` without the lines that occurred earlier, exactly or within one edit; the earliest stays.

    Earlier means in a document of smaller ``doc_id``, or above in the same
    one. A line goes if any line within one edit comes earlier, even one
    that goes itself. Lines shorter than ``least_length`` characters go only
    as exact repeats, and blank lines stay.
    Documents that lose all their text are dropped; null and empty texts stay
    as they are. Rows that share both id and text count as one document.
    Column ``lines_dropped`` is added, in place of one of that name.
    """
    lines = text_lines(docs)
    exact = lines.groupBy("key").agg(F.min("place").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "kept")
    near = near_repeats(lines.where(F.length("line") >= least_length)).select("key", F.lit(None).cast("decimal(38,0)").alias("kept"))
    # A line can be in both tables; it then goes everywhere.
    repeated = staged(exact.unionByName(near), "repeated-lines")
    gone = lines.join(broadcast_if_small(repeated), "key").where("kept is null or place <> kept")
    gone = gone.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("at"))
    mark = unused_name(docs, "gone")
    gone = broadcast_if_small(staged(gone, "lines-to-drop")).select(F.struct("doc_id", "text_key", "at").alias(mark))
    found = docs.join(gone, F.col("doc_id").eqNullSafe(F.col(f"{mark}.doc_id")) & (text_key(F.col("text")) == F.col(f"{mark}.text_key")), "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(f"{mark}.at", at)), "\n")
    changed = found.withColumn("text", F.when(F.col(mark).isNotNull(), rest).otherwise(F.col("text")))
    changed = changed.withColumn("lines_dropped", F.coalesce(F.size(f"{mark}.at"), F.lit(0)))
    return changed.where(F.col(mark).isNull() | _has_text("text")).drop(mark)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that has text of its own, without the lines that occurred earlier in the corpus."""
    return drop_repeated_lines(read_input(spark, folder, "documents").select("doc_id", "text"))
