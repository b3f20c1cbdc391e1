"""Near copies, repeated lines and benchmark passages against brute-force versions."""

from __future__ import annotations

import random
import re
import time

import pytest
import xxhash
from made_up import prose
from pyspark.sql import functions as F

from apportion.llm import decontamination, lines, simhash
from apportion.llm.components import connected_components


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest id reachable from each id over fingerprints that differ in at most ``bits`` bits."""
    least = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if (nodes[a] ^ nodes[b]).bit_count() <= bits and least[a] > least[b]:
                    least[a], changed = least[b], True
    return least


def test_fingerprints_match_a_plain_count(odd_rows):
    for _, text, *_ in odd_rows:
        assert simhash.simhash(text) == _fingerprint(text)


def test_fingerprint_links_find_every_group(spark):
    # chains of values one and two bits apart, and some three apart
    values = [0, 1, 3, 15, 31 << 20, 30 << 20, (1 << 63) | 5, 1 << 63, (1 << 63) | 7 << 40, 0xFFFF, 0xFFF8, 0xFFFF]
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    table = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    for bits in (1, 2, 3):
        groups = table.join(simhash.near_groups(table, bits), "fingerprint").collect()
        assert {r.doc_id: r.component_id for r in groups} == _groups(dict(enumerate(values)), bits)


@pytest.mark.parametrize("crowded", [1, 8, 1000])
def test_crowded_segments_lose_no_links(spark, crowded):
    # values that share half of their bits with many others, some of them near
    draw = random.Random(5)
    halves = [draw.getrandbits(32) for _ in range(4)]
    values = [draw.choice(halves) << 32 | draw.choice(halves) ^ sum(1 << b for b in draw.sample(range(32), draw.randrange(4))) for _ in range(250)]
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    table = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(table, 2, crowded=crowded)).collect()}
    groups, expected = {}, {}
    for i, value in signed:
        groups.setdefault(roots.get(value, value), set()).add(i)
    for i, least in _groups(dict(enumerate(values)), 2).items():
        expected.setdefault(least, set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_fingerprint_lookups_are_never_broadcast(spark):
    # There are 66 lookups for each fingerprint, so they would outgrow the memory of Spark's driver.
    table = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.near_links(table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i + 1, i) for i in range(100, 200)] + [(i, 5) for i in range(6, 60)]
    found = connected_components(spark.createDataFrame(links, "hi long, lo long")).collect()
    assert {r.node: r.root for r in found} == {i: 100 for i in range(100, 201)} | {i: 5 for i in range(5, 60)}


def test_one_document_of_each_group_of_near_copies_stays(odd_documents, no_documents):
    kept = simhash.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    groups = {r.component_id for r in simhash.simhash_groups(odd_documents).collect()}
    assert sorted(ids, key=str) == sorted(groups, key=str) and 0 in ids and 1 not in ids
    assert simhash.drop_near_copies(no_documents).count() == simhash.simhash_groups(no_documents).count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_repeated_lines_go_except_the_earliest(spark):
    base = prose(7, 8)
    changes = [base, base[:10] + "X" + base[11:], base[:20] + base[21:], base + "!", "?" + base, base[:5] + "zz" + base[5:], prose(8, 9), base]
    texts = {9: changes[:4], 4: changes[4:], 6: [changes[1], "short", "short"], 7: [prose(9, 9), base[:-2]], 8: [base]}
    rows = [(i, "\n".join(t)) for i, t in texts.items()] + [(10, None), (11, "")]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen, expected = [], {}
    for i in sorted(texts):
        for line in texts[i]:
            edits = int(len(line) >= lines.LEAST_LENGTH)
            if all(_distance(line, other) > edits for other in seen):
                expected.setdefault(i, []).append(line)
            seen.append(line)
    assert {i: r.text for i, r in found.items()} == {i: "\n".join(t) for i, t in expected.items()} | {10: None, 11: ""}


def test_lines_below_the_least_length_go_as_exact_repeats_only(spark):
    texts = ["Step 1\n\nAll rights reserved.", "Step 2\n\nAll rights reserved.\n \t\nStep 1", "Step 2\n\nStep 1"]
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least_length=30).collect()
    assert {r.doc_id: (r.text, r.lines_dropped) for r in found} == {0: (texts[0], 0), 1: ("Step 2\n\n \t", 2)}


def test_short_lines_one_edit_apart_go_by_default(spark):
    texts = ["a", "b\nlonger", "ab", "xyz\nxyzw", "xz\n ", "longest", "lnger\nother"]
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: "a", 1: "longer", 3: "xyz", 5: "longest", 6: "other"}


def test_long_lines_take_time_in_proportion_to_their_length(spark):
    whole = prose(40, 80_000)[:300_000]
    middle = len(whole) // 2
    texts = [whole, whole[:middle] + whole[middle + 1 :], whole[:-1] + "#", "?" + whole, whole[:9] + "##" + whole[11:], "_" + whole[1:]]
    start = time.monotonic()
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == [0, 4]
    assert time.monotonic() - start < 150


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, "the same line", "a", 1, "b"), (2, "the same line\nanother one", "c", 2, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string, at int, `gone id` string")
    found = lines.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(*rows[0], 0), (2, "another one", "c", 2, "d", 1)]


def test_texts_that_share_an_id_lose_only_their_own_repeated_lines(spark):
    rows = [(1, "seen before"), (None, "seen before\nfirst"), (None, "only here\nsecond"), (None, "only there"), (7, "both\nx"), (7, "both\ny")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_length=30).collect()
    assert {r.text for r in found if r.doc_id != 7} == {"seen before", "first", "only here\nsecond", "only there"}
    assert {r.text for r in found if r.doc_id == 7} in ({"both\nx", "y"}, {"x", "both\ny"})


def test_line_dedup_takes_odd_rows(odd_documents, no_documents):
    rest = lines.drop_repeated_lines(odd_documents)
    assert rest.columns == [*odd_documents.columns, "lines_dropped"]
    texts = {r.doc_id: r.text for r in rest.collect()}
    assert 1 not in texts and texts[3] is None and texts[4] == "" and len(texts[10]) == 50_000
    assert lines.drop_repeated_lines(no_documents).count() == 0


def _matches(text: str | None, items: list[tuple]) -> tuple[int, list[str]]:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        asked = words(item)
        size = min(10, len(asked))
        for s in range(len(asked) - size + 1) if size else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == asked[s : s + size]:
                    hit |= set(range(at, at + size))
                    ids.add(str(item_id))
    return len(hit), sorted(ids)


def test_benchmark_passages_are_found_word_by_word(spark):
    passage, common = prose(20, 30), "the of and " * 8
    items = [(1, passage), (2, passage.upper()), (3, "Only, three words"), (4, common), (5, None), (6, "..."), (10, prose(21, 12))]
    texts = [
        prose(22, 50) + " " + passage + " " + prose(23, 20),
        " ".join(passage.split()[5:16]),
        " ".join(passage.split()[5:14]),
        "so only three; words here",
        common + common,
        passage.replace(" ", " ... "),
        " ".join(passage.split()[:12]) + " extra " + " ".join(passage.split()[12:]),
        None,
        "",
        prose(24, 3000),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    found = decontamination.with_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        got = (row.benchmark.n_hit, row.benchmark.item_ids) if row.benchmark else (0, [])
        assert got == _matches(row.text, items)


def test_words_moved_a_little_give_a_proximity_match(spark):
    words = prose(30, 10).split()
    docs = spark.createDataFrame([(1, " ".join(words[:5] + ["between"] + words[5:])), (2, prose(31, 40))], "doc_id long, text string")
    found = decontamination.with_matches(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    assert {r.doc_id: r.near for r in found.select("doc_id", F.col("benchmark.near_ids").alias("near")).collect()} == {1: ["7"], 2: None}


def test_words_in_any_order_give_a_proximity_match(spark):
    words, others = prose(30, 10).split(), prose(31, 40)
    orders = [words[::-1], *([*words[i:j][::-1], *words[:i], *words[j:]] for i in range(0, 9, 2) for j in (i + 2, 10))]
    texts = [f"{others} {' '.join(order)} {others}" for order in orders] + [f"{' '.join(words[:5])} {others} {' '.join(words[5:])}"]
    found = decontamination.with_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    near = {r.doc_id: r.benchmark and (r.benchmark.near_ids or r.benchmark.item_ids) for r in found.collect()}
    assert near == {i: ["7"] for i in range(len(orders))} | {len(orders): None}


def test_decontamination_takes_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, prose(1, 60)), (None, prose(2, 9))], "item_id long, text string")
    found = decontamination.with_matches(odd_documents, items).collect()
    assert len(found) == odd_documents.count()
    assert {r.doc_id for r in found if r.benchmark and r.benchmark.n_hit} == {0, 1, 2, 7}
    assert decontamination.with_matches(no_documents, items).count() == 0
    named = odd_documents.withColumns({"benchmark": F.lit(1), "matched": F.lit(2), "key": F.lit(3)})
    assert decontamination.with_matches(named, items).where("benchmark.n_hit > 0 and matched = 2").select("key", "doc_id").distinct().count() == 4
    assert decontamination.with_matches(odd_documents, items.limit(0)).where("benchmark is not null").count() == 0
