"""Vector search, URL rules and archive conversion against plain versions."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from apportion.llm import archives, search, urls


@pytest.mark.parametrize("block", [50_000, 40])
def test_search_finds_the_highest_products(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_ROWS", block)
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(5, 6))
    vectors = [(centers[i % 5] + 0.2 * draw.normal(size=6)).tolist() for i in range(400)]
    vectors[10:60] = [vectors[0]] * 50
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, []), (405, [1.0]), (None, [9.0] * 6), (0, vectors[0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    whole = {r.vec_id: np.pad(r.vector, (0, 6 - len(r.vector))) for r in search.whole_vectors(table).collect()}
    assert set(whole) == {*range(400), 404, 405} and whole[3].tolist() == np.floor(1024 * np.array(vectors[3])).tolist()
    found = search.highest_products(search.whole_vectors(table), F.col("vec_id") % 20 == 0)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    expected = {}
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected


def test_search_in_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [-1, 0])], "vec_id long, vector array<long>")
    found = search.highest_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 11), (0, 2, 2, -1)]
    assert search.highest_products(table.limit(0), F.lit(True)).count() == 0


def test_products_beyond_exact_doubles():
    left, right = np.array([[3_000_000_001, 7]]), np.array([[1_000_000_007, 1]])
    assert search.products(left, right).item() == 3_000_000_001 * 1_000_000_007 + 7


def test_the_longest_rule_judges_a_url(spark):
    cases = {
        "http://a.com": ("a.com", "", None, "allow"),
        "http://A.COM/x": ("a.com", "/x", "com/", "allow"),
        "https://example.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/a": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/ES/a": ("x.net", "/ES/a", None, "allow"),
        "http://x.org/login?next=/": ("x.org", "/login", None, "block"),
        "http://x.org/loginless": ("x.org", "/loginless", None, "allow"),
        "http://x.org?u=http://y.com/": ("x.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "old") for i, url in enumerate(cases)] * 2
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string")).collect()
    assert len(judged) == len(rows)
    for r in judged:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert urls.judge_urls(spark.createDataFrame([], "url string")).count() == 0


def test_a_rule_that_ends_inside_a_token_still_fits(spark):
    rules = urls.site_rules(spark.createDataFrame([("x.org/pre", "block"), (None, "block"), ("y.org", None)], "rule string, verdict string"))
    rules = rules.union(spark.createDataFrame([(1, "digits", "block", r"/\d{6}$", [])], "rank int, rule string, verdict string, pattern string, tokens array<string>"))
    pages = spark.createDataFrame([("http://x.org/prefix",), ("http://y.org/123456",), ("http://y.org/1",)], "url string")
    assert [r.verdict for r in urls.judge_urls(pages, rules).orderBy("url").collect()] == ["block", "allow", "block"]


def test_ten_thousand_rules_from_a_table(spark):
    table = spark.range(10_000).select(F.concat(F.lit("Site-"), "id", F.lit(".org"), F.when(F.col("id") % 2 == 0, "/a+b/").otherwise("")).alias("rule"), F.lit("block").alias("verdict"))
    cases = {"http://site-8.org/a+b/c": "block", "http://site-8.org/aab/": "allow", "http://w.site-9.org": "block", "http://site-9.organic/": "allow", "http://site-10001.org/": "allow"}
    pages = spark.createDataFrame([(url, "kept", "too") for url in cases], "url string, address string, judged string")
    judged = urls.judge_urls(pages, urls.site_rules(table))
    assert judged.columns == ["url", "address", "judged", "host", "path", "rule", "page_rule", "verdict"]
    assert {r.url: r.verdict for r in judged.where("address = 'kept' and judged = 'too'").collect()} == cases


def test_a_damaged_archive_gives_what_comes_before_the_damage():
    # archives made up for the test
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %b\r\n\r\n%b\r\n\r\n"
    noise = np.random.default_rng(1).bytes(500_000)
    packed = gzip.compress(record % (b"5", b"first") + record % (b"many", b"lost") + record % (b"4", b"next") + record % (b"500000", noise))
    found = [r["block"] for r in archives.warc_records(packed[:300_000])]
    assert found[:3] == [b"first", b"", b"next"] and noise.startswith(found[3]) and len(found) == 4


def test_arc_files_of_both_versions_become_warc(spark, tmp_path):
    # captures made up for the test, with bytes that are no valid text
    page, small = b"<p>" + bytes(range(256)) * 5 + b"\r\n\r\nWARC/1.1\r\n", b"tiny"
    http = lambda body: b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    captures = [
        (b"http://a.org/", b"20010101000000", http(page)),
        (b"http://b.org/with blank", b"20030101000000", http(page)),
        (b"http://c.org/", b"20020101000000", http(small)),
        (b"http://d.org/", b"20020101000001", http(small)),
        (b"dns:a.org", b"20020101000002", b"a.org 1.2.3.4\n"),
        (b"http://e.org/", b"20020101000003", b""),
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "none.arc").write_bytes(b"")
    for version, extra in ((1, b""), (2, b"200 - - 0 x.arc ")):
        fields = b" ".join(f.encode() for f in archives.ARC_FIELDS[version])
        block = b"%d 0 Test\n%s\n" % (version, fields)
        data = b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(block), block)
        for url, date, content in captures[version - 1 :: 2]:
            data += b"%s 192.0.2.1 %s text/html %s%d\n%s\n" % (url, date, extra, len(content), content)
        (tmp_path / "arc" / f"v{version}.arc").write_bytes(data)
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {r.url: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(found) == {url.decode() for url, _, _ in captures}
    kept, again = found["http://b.org/with blank"], found["http://a.org/"]
    assert (kept.type, bytes(kept.payload), kept.date) == ("response", page, "2003-01-01T00:00:00Z")
    assert (again.type, again.refers_to, again.bytes, bytes(again.payload)) == ("revisit", kept.id, len(page), b"")
    assert again.digest == kept.digest == hashlib.sha1(page).hexdigest()
    assert found["http://c.org/"].type == found["http://d.org/"].type == "response"
    assert (found["dns:a.org"].type, bytes(found["dns:a.org"].payload)) == ("resource", b"a.org 1.2.3.4\n")
    assert len({r.id for r in found.values()}) == len(captures)
