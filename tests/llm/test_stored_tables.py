"""Results over whole stored tables, compared with plain versions row by row."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from apportion.llm import bpe, decontamination, language, lines, quality, search, secrets, simhash, urls

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def documents(spark, folder) -> dict[int, str | None]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in rows}


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _digest(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _rows(result, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in result.select(*columns).collect()), key=str)


def test_neighbours_are_those_of_a_full_scan(spark, folder):
    vectors = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            vectors[r.vec_id] = np.array([math.floor(1024 * x) for x in r.embedding])
    expected = []
    for query in (v for v in vectors if v % 100 == 0):
        scores = sorted((-int(vectors[query] @ vector), v) for v, vector in vectors.items() if v != query)
        expected += [(query, rank, v, -score) for rank, (score, v) in enumerate(scores[:10], 1)]
    assert expected and _rows(search.embedding_neighbours(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(expected, key=str)


def test_every_page_gets_the_verdict_of_its_longest_site_rule(spark, folder):
    expected = {}
    for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
        _, mark, rest = (r.url or "").partition("://")
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest if mark else "", re.S).groups()
        host = _lower(host)
        fits = []
        for rule in SITE_RULES:
            site, start = rule.split("/", 1)
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
                fits.append(rule)
        expected[r.page_id] = (host, path, max(fits, key=len, default=None))
    found = urls.page_verdicts(spark, folder).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in found} == expected and len(found) == len(expected)
    assert all(r.verdict == SITE_RULES[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_every_benchmark_window_is_found(spark, folder, documents):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        item = words(r.text)
        for i in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[i : i + 10])].add(str(r.item_id))
    expected = []
    for doc_id, text in documents.items():
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                found = windows.get(tuple(own[i : i + size]))
                if found:
                    hit |= set(range(i, i + size))
                    items |= found
        expected.append((doc_id, len(own), len(hit), len(items), _digest(",".join(sorted(items))), bool(hit)))
    result = decontamination.document_contamination(spark, folder)
    assert _rows(result, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(expected, key=str)


def test_near_copy_groups_are_those_of_all_pairs(spark, folder, documents):
    marks = {}
    for doc_id, text in documents.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", _lower(text)) if w]
        size = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
        marks[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {mark: mark for mark in marks.values()}
    for one in list(group):
        for other in list(group):
            if (one ^ other).bit_count() <= 2 and group[one] != group[other]:
                old, new = group[one], group[other]
                group = {mark: new if root == old else root for mark, root in group.items()}
    least = defaultdict(lambda: math.inf)
    for doc_id, mark in marks.items():
        least[group[mark]] = min(least[group[mark]], doc_id)
    expected = [(doc_id, f"{mark:016x}", least[group[mark]]) for doc_id, mark in marks.items()]
    assert _rows(simhash.near_copy_groups(spark, folder), "doc_id", "fingerprint", "component_id") == sorted(expected, key=str)


def _one_edit(a: str, b: str) -> bool:
    """Whether the lines are equal but for at most one character changed, added or missing."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1:
        return False
    same = len(os.path.commonprefix([a, b]))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_lines_that_repeat_an_earlier_one_are_those_of_a_full_scan(spark, folder, documents):
    by_length, expected = defaultdict(set), []
    for doc_id, text in sorted(documents.items()):
        kept, dropped = [], 0
        for line in (text or "").split("\n"):
            if line.strip():
                near = (other for size in (len(line) - 1, len(line), len(line) + 1) for other in by_length[size])
                again = line in by_length[len(line)] or any(_one_edit(line, other) for other in near)
                by_length[len(line)].add(line)
                if again:
                    dropped += 1
                    continue
            kept.append(line)
        rest = "\n".join(kept)
        if not dropped or rest.strip():
            expected.append((doc_id, rest if text is not None else None, dropped))
    assert _rows(lines.documents_without_repeated_lines(spark, folder), "doc_id", "text", "lines_dropped") == sorted(expected, key=str)


def test_spans_of_secret_patterns_are_those_of_a_plain_scan(spark, folder, documents):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = {}
    for doc_id, text in documents.items():
        text = text or ""
        found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        expected[doc_id] = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
    result = secrets.document_secrets(spark, folder).collect()
    assert sorted(r.doc_id for r in result) == sorted(expected)
    for r in result:
        base = expected[r.doc_id]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(kind) for s in base) for kind in ("assign", "access", "hex"))
        assert r.base_sha256 == _digest(",".join(base)) and set(base) <= set(r.spans.split(","))


def test_tokens_of_every_document_equal_those_of_the_library(spark, folder, documents):
    with open(f"{os.environ['TOKENIZER_DIR']}/{bpe.RANK_FILE}", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text in documents.items():
        ids = plain.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), _digest(np.array(ids, "<u4").tobytes()), _digest(text or "")))
    assert _rows(bpe.document_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=str)


def _held_out(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_languages_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()}
    found = language.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    learned = {r.lang for r in docs.values() if r.lang is not None}
    for r in found:
        assert r.held_out == _held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1
        has_letter = any(c.isalpha() for c in docs[r.doc_id].text or "")
        assert r.lang_pred in learned if has_letter else r.lang_pred == "und"
    right = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and r.lang_pred != "und" and docs[r.doc_id].lang]
    assert np.mean(right) > 0.95


def test_quality_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = quality.document_quality(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for r in found:
        assert r.held_out == _held_out(r.doc_id, 3, 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    right = [r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) in (0, 1)]
    assert np.mean(right) > 0.9
