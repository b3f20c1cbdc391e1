"""Finding benchmark items inside training texts with a positional inverted index.

The terms of the benchmark are counted in the training texts. From each
window of an item (``WINDOW`` consecutive words), the two rarest terms are
looked up: their postings, with word positions, are stored. Lists are
intersected after taking off each term's offset in the item, so a text that
holds a window has both terms at the same difference. What remains is compared
word by word. Where both terms merely stand close together in the text, all
places around them are checked for proximity matches: all words of a window,
in any order, within a few words more.

Equal texts are searched once. All work on texts is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.shared import broadcast_if_small, lower_ascii, read_input, staged, text_key, unused_name

WINDOW = 10
RARE_TERMS = 2
#: How many words a term of a proximity match may be outside its window, on either side.
SLACK = 3
#: The most words that a proximity match spans.
SPAN = WINDOW + 2 * SLACK
#: What separates words: ASCII characters other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column | str) -> Column:
    """Lower-cased words of a text in order; none for null."""
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``(item, words, ids)``: each distinct item text that has words, with its item ids as sorted strings."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), words_of("text").alias("words")).where(F.size("words") > 0)
    return items.groupBy("words").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("item", F.xxhash64("words"))


def rare_terms(items: DataFrame, texts: DataFrame) -> DataFrame:
    """``(term, item, place, need)``: the terms to look up, the rarest of every window by their count in the texts.

    A term that a window repeats is taken once, at its first place there.
    ``need`` is how many terms every window of the item has at least.
    """
    terms = items.select("item", F.posexplode("words").alias("place", "term"))
    vocabulary = broadcast_if_small(staged(terms.select("term").distinct(), "benchmark-terms"))
    counts = texts.select(F.explode("words").alias("term")).join(vocabulary, "term", "left_semi").groupBy("term").count()
    counted = terms.join(counts, "term", "left").fillna(0, ["count"])
    each = counted.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "count", "term"))).alias("terms"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("terms") - (WINDOW - 1)))
    by_count = F.transform("terms", lambda t: F.struct(t["count"].alias("count"), t["term"].alias("term"), t["place"].alias("place")))
    window = lambda s: F.array_sort(F.slice(by_count, s, WINDOW))
    first = lambda those: F.filter(those, lambda t, i: (i == 0) | (F.get(those, i - 1)["term"] != t["term"]))
    rarest = F.transform(F.transform(starts, window), lambda those: F.slice(first(those), 1, RARE_TERMS))
    chosen = each.select("item", rarest.alias("rarest"))
    need = F.array_min(F.transform("rarest", F.size)).alias("need")
    return chosen.select("item", need, F.inline(F.array_distinct(F.flatten("rarest")))).select("term", "item", "place", "need")


def _common_places(words: Column, item: Column, shift: Column) -> Column:
    """Starts (from 0, in the text) of the item's windows that stand in the text at this shift."""
    size = F.least(F.size(item), F.lit(WINDOW))
    starts = F.sequence(F.lit(0), F.size(item) - size)
    there = lambda s: (s + shift >= 0) & (F.slice(words, F.greatest(s + shift, F.lit(0)) + 1, size) == F.slice(item, s + 1, size))
    return F.transform(F.filter(starts, there), lambda s: s + shift)


def _close_by(words: Column, item: Column, block: Column) -> Column:
    """Whether all words of some window stand together, with ``SLACK`` words more on either side.

    Looks at every such span of the text whose first rare term can be in the block of ``SPAN`` words.
    """
    size = F.least(F.size(item), F.lit(WINDOW))
    windows = F.transform(F.sequence(F.lit(0), F.size(item) - size), lambda s: F.slice(item, s + 1, size))
    begin = F.greatest(block * SPAN - (SPAN - 1), F.lit(0))
    inside = lambda window, start, length: F.size(F.array_except(window, F.slice(words, start + 1, length))) == 0
    near = F.filter(windows, lambda w: inside(w, begin, F.lit(3 * SPAN)))
    spans = F.sequence(begin, F.greatest(begin, block * SPAN + SPAN - 1))
    return F.exists(near, lambda w: F.exists(spans, lambda b: inside(w, b, size + 2 * SLACK)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(key, n_hit, item_ids, near_ids)`` for each distinct text that holds a benchmark window.

    ``key`` is the text's key, ``n_hit`` counts the words inside occurring
    windows, ``item_ids`` are the items with such windows, and ``near_ids``
    those with proximity matches only. The result is stored.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), words_of("text").alias("words"))
    items = staged(benchmark_items(benchmark), "benchmark-items")
    terms = broadcast_if_small(staged(rare_terms(items, texts), "rare-terms"))
    wanted = broadcast_if_small(staged(terms.select("term").distinct(), "rare-vocabulary"))
    postings = staged(texts.select("key", F.posexplode("words").alias("at", "term")).join(wanted, "term", "left_semi"), "postings")
    spots = postings.join(terms, "term")
    shifts = spots.groupBy("key", "item", (F.col("at") - F.col("place")).alias("shift"), "need").count()
    exact = shifts.where("count >= need").groupBy("key", "item").agg(F.collect_list("shift").alias("shifts"))
    # Two terms of a span share the block of the first one, if each also counts for the block before its own.
    block = F.floor(F.col("at") / SPAN).cast("int")
    blocks = spots.select("key", "item", "need", "term", F.explode(F.array(block - 1, block)).alias("block")).where("block >= 0").distinct()
    close = blocks.groupBy("key", "item", "block", "need").count().where("count >= need")
    close = close.groupBy("key", "item").agg(F.collect_list("block").alias("blocks"))
    found = staged(close.join(exact, ["key", "item"], "left"), "aligned-items")
    keys = broadcast_if_small(staged(found.select("key").distinct(), "aligned-texts"))
    held = staged(texts.join(keys, "key", "left_semi").dropDuplicates(["key"]), "aligned-words")
    pairs = found.join(held, "key").join(broadcast_if_small(items.withColumnRenamed("words", "asked")), "item")
    shifts = F.coalesce("shifts", F.array().cast("array<int>"))
    starts = F.flatten(F.transform(shifts, lambda shift: _common_places(F.col("words"), F.col("asked"), shift)))
    close = F.exists("blocks", lambda block: _close_by(F.col("words"), F.col("asked"), block))
    pairs = pairs.select("key", "ids", starts.alias("starts"), close.alias("close"), F.least(F.size("asked"), F.lit(WINDOW)).alias("size"))
    inside = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("size") - 1))))
    pairs = pairs.where((F.size("starts") > 0) | F.col("close")).select("key", "ids", "starts", inside.alias("inside"))
    listed = lambda those: F.array_distinct(F.flatten(F.collect_set(those)))
    per_text = pairs.groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("inside")))).cast("long").alias("n_hit"),
        F.sort_array(listed(F.when(F.size("starts") > 0, F.col("ids")))).alias("item_ids"),
        listed(F.col("ids")).alias("near_ids"),
    )
    return staged(per_text.withColumn("near_ids", F.sort_array(F.array_except("near_ids", "item_ids"))), "benchmark-matches")


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str = "benchmark") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_hit``, ``item_ids`` and ``near_ids``; null where nothing matches.

    Null texts and texts without words never match, nor do items without
    words. An item shorter than a window counts as one window. Items without
    an id mark words but are not listed. Repeated documents each get their
    text's result. A column of ``docs`` called ``name`` is replaced.
    """
    docs = docs.drop(name)
    mark = unused_name(docs, "matched")
    matches = benchmark_matches(docs, benchmark).select(F.col("key").alias(mark), F.struct("n_hit", "item_ids", "near_ids").alias(name))
    return docs.join(broadcast_if_small(matches), text_key(F.col("text")) == F.col(mark), "left").drop(mark)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in windows of benchmark items, and which items these are."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    found = with_matches(docs, read_input(spark, folder, "benchmark"))
    ids = F.coalesce("benchmark.item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("benchmark.n_hit", F.lit(0).cast("long"))
    return found.select(
        "doc_id",
        F.size(words_of("text")).cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("benchmark.near_ids", F.array().cast("array<string>")).alias("near_items"),
    )
