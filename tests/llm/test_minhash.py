"""MinHash fingerprints, and groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from apportion.llm.minhash import fingerprint, likeness, minhash_groups, shingles
from made_up import prose


def plain_groups(rows: list[tuple]) -> dict:
    """Smallest id of each text's group, from the similarity of every pair."""
    texts = sorted({text or "" for _, text in rows})
    sets = {text: set(shingles(text).tolist()) for text in texts}
    group = {text: text for text in texts}
    for i, a in enumerate(texts):
        for b in texts[:i]:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {text: new if name == old else name for text, name in group.items()}
    ids = {}
    for doc_id, text in rows:
        if doc_id is not None:
            name = group[text or ""]
            ids[name] = min(ids.get(name, doc_id), doc_id)
    return {text: ids.get(name) for text, name in group.items()}


def _edited(text: str, share: float, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("xyz") * 3 if draw.random() < share else word for word in text.split())


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = [prose(seed, 120) for seed in range(20)]
    texts += [_edited(texts[i % 4], 0.005 * (i % 9), i) for i in range(150)]
    texts += [None, "", " \n", "one", "One", "one two three four", texts[0], texts[0] + " end"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(0, texts[0]), (None, prose(99, 40)), (None, None)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, key string")
    expected = plain_groups(rows)
    got = minhash_groups(docs).join(docs.distinct(), "doc_id").select("doc_id", "text", "component_id").collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, expected[t or ""]) for i, t in rows if i is not None}
    assert minhash_groups(docs).count() == len(rows)
    assert minhash_groups(docs.limit(0)).count() == 0


def test_texts_unlike_every_leader_keep_their_links(spark):
    """Made-up variants of a few texts, most of them just below the threshold to each other."""
    texts = []
    for seed in range(300):
        draw, words = random.Random(seed), prose(seed % 3, 150).split()
        for place in draw.sample(range(len(words)), 2 + seed % 5 // 2):
            words[place] = f"w{draw.randrange(50)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    expected = plain_groups(rows)
    got = minhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert dict(map(tuple, got)) == {i: expected[text] for i, text in rows}


def test_fingerprints_are_not_shuffled_for_few_groups(spark):
    docs = spark.createDataFrame([(i, prose(i % 30, 40)) for i in range(40)], "doc_id long, text string")
    found = minhash_groups(docs)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i % 30) for i in range(40)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_likeness_estimates_the_similarity(spark):
    base = prose(1, 2000)
    pairs = [(base, _edited(base, share, 7)) for share in (0.0, 0.02, 0.1, 0.3)] + [(base, prose(2, 2000)), (None, ""), ("x" * 90_000, "x")]
    marked = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fingerprint("a").alias("fa"), fingerprint("b").alias("fb"))
    for row in marked.withColumn("like", likeness("fa", "fb")).collect():
        a, b = (set(shingles(text).tolist()) for text in (row.a, row.b))
        assert abs(row.like - len(a & b) / len(a | b)) < 0.15
        assert row.like == 1 or row.a != row.b
    assert marked.select(likeness("fa", F.lit(None).cast("binary")).alias("like")).first().like is None
