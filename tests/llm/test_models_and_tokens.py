"""Language, quality, secrets and tokens: held-out accuracy, round trips and brute-force versions."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from made_up import prose
from pyspark.sql import functions as F

from apportion.llm import bpe, language, quality, secrets

LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop", "dd": "mnopqrst", "ee": "qrstuvwx", "ff": "abmnuvyz"}


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)))


@pytest.mark.parametrize("count", [2, 4, 6])
def test_languages_of_unseen_texts(spark, count):
    names = list(LETTERS)[:count]
    rows = [(prose(100 * i + n, 60, LETTERS[name]), name) for i, name in enumerate(names) for n in range(12)]
    model = language.train(spark.createDataFrame(rows + [(None, "aa"), ("text", None)], "text string, lang string"))
    assert len({tuple(row) for row in model.code}) == count
    unseen = [(model.predict(prose(5000 + n, 40, LETTERS[name])), name) for name in names for n in range(5)]
    assert all(found == name and 0.9 < score <= 1 and not ambiguous for (found, score, ambiguous), name in unseen)


def test_a_text_in_two_languages_is_ambiguous(spark):
    rows = [(prose(100 * i + n, 60, letters), name) for i, (name, letters) in enumerate(LETTERS.items()) for n in range(12)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    first, second = (prose(n, 2000, LETTERS[name]) for n, name in ((7000, "aa"), (7001, "cc")))
    size = min(len(first), len(second))
    assert model.predict(first[:size] + " " + second[:size])[2]
    assert not model.predict(first[:size] + " " + second[: size // 4])[2]


def test_language_of_odd_rows(odd_documents, no_documents):
    model = language.train(odd_documents)
    found = {r.doc_id: r.language for r in language.with_language(odd_documents, model).collect()}
    assert all(found[i].lang == "und" and found[i].score == 0 and found[i].ambiguous for i in (3, 4, 5, 6))
    assert found[0].lang == "en"
    assert language.train(no_documents).predict("some text") == ("und", 0.0, True)


def test_quality_of_unseen_texts(spark, odd_documents, no_documents):
    bad = lambda n: prose(n, 40).upper() if n % 2 else " ".join(w for w in prose(n, 8).split() for _ in range(6))
    rows = [(n, prose(n, 60) if n % 3 else bad(n), int(n % 3 > 0)) for n in range(240)]
    docs = quality.with_features(spark.createDataFrame(rows, "id long, text string, label int"))
    model = quality.train(docs.where("id < 160").select("id", "features", "label"))
    scored = quality.with_score(docs.where("id >= 160"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.95
    odd = quality.with_score(quality.with_features(odd_documents), model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    one_label = quality.train(docs.where("label = 1").select("id", "features", "label"))
    assert quality.with_score(docs, one_label).where("score < 0.9").count() == 0
    nothing = quality.train(quality.with_features(no_documents).select(F.col("doc_id").alias("id"), "features", F.lit(1).alias("label")))
    assert nothing.shift == 0


def test_labels_that_disagree_teach_nothing(spark):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (2, 1), (3, None), (None, 1), (4, 7)], "doc_id long, quality int")
    assert [tuple(r) for r in quality.agreed_labels(labels).collect()] == [(2, 1)]


def test_secrets_of_single_owners_are_added(spark):
    # credentials made up for the test
    copied, live = "9f3KxQ7mZt2LwB8vRn5Y", "Qz81LmvX07TgbPkW3dRs"
    texts = [f"é password = {'a1b2' * 3} and secret: short", f"see {copied}", f"see {copied} too", f"key is {live}.", "AKIA" + "Z" * 12, f"AKIASHORT {copied}", "0a" * 20, None]
    docs = spark.createDataFrame([(i, t, f"owner{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = secrets.with_secrets(docs, F.col("source")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in found}
    assert spans[0] == [("assign", "password = a1b2a1b2a1b2")]
    assert spans[1] == spans[2] == spans[5] == spans[7] == []
    assert spans[3] == [("live", live)]
    assert spans[4] == [("access", texts[4])] and spans[6] == [("hex", texts[6])]


def test_long_tokens_are_candidates():
    # a signature made up for the test
    signature = "Qz81LmvX07TgbPkW3dRs-_" * 16
    assert secrets.find_secrets(f"see {signature}.") == [("live", 4, 4 + len(signature), signature)]


def test_only_values_of_several_owners_are_copied_examples(spark):
    # credentials made up for the test
    quoted, copied, shared = "Qz81LmvX07TgbPkW3dRs", "Hy27RtbN94KsdMvC6xLp", "9f3KxQ7mZt2LwB8vRn5Y"
    rows = [(f"{n} {quoted}", "b") for n in range(50)] + [(f"somebody wrote {quoted}", "a")]
    rows += [(f"1 {copied}", owner) for owner in ("b", "a", "c", "d", None)] + [(f"2 {copied}", "b")]
    rows += [(f"{owner} {shared}", owner) for owner in "abc"] + [(f"3 {shared}", "b")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secrets.with_secrets(docs, F.col("source")).collect()}
    assert found == {i: [] if shared in text else ["live"] for i, (text, _) in enumerate(rows)}


def test_secrets_take_odd_rows(odd_documents, no_documents):
    assert secrets.with_secrets(odd_documents, F.col("source")).count() == odd_documents.count()
    assert secrets.with_secrets(no_documents, F.col("source")).count() == 0


def test_tokens_equal_those_of_the_library_and_decode_to_the_text(spark, codec, odd_documents, no_documents):
    library = tiktoken.Encoding("same", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    shared = spark.sparkContext.broadcast(codec)
    rows = bpe.with_decoded(bpe.with_tokens(odd_documents, shared), shared).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    for text in ["don't  stop\n\n now", "ab" * 3000, "aaaa" * 999 + "é" * 77, "<|endoftext|>", "\x1c\x1d 12٣"]:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)
    assert bpe.with_tokens(no_documents, shared).count() == 0


def test_checked_tokens_equal_the_plain_ones(spark, codec, odd_documents, no_documents):
    shared = spark.sparkContext.broadcast(codec)
    rows = bpe.with_checked_tokens(bpe.with_tokens(odd_documents, shared), shared).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.encoded.tokens == r.tokens and r.encoded.restored for r in rows)
    assert bpe.with_checked_tokens(no_documents, shared).count() == 0
