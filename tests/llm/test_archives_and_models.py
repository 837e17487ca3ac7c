"""Archives round trip, and the trained scorers on held-out rows."""

import base64
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxscore.llm import archives, common, domain_scores, secret_scan
from tests.llm.rows import documents

# Pages made up for the test.
PAGES = [(5, "http://a.example/x y", "<p>one</p>"), (3, "http://b.example/é", "<p>one</p>"), (9, None, None), (4, "u", ""),
         (7, "u", "<p>zwei\r\n\r\nWARC/1.1</p>"), (8, "u", "<p>one</p>"), (2 ** 40 + 1, "u", "ß" * 9000)]


def expected(pages, least=0):
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(first.get(html or "", i), i)
    rows = set()
    for i, _, html in pages:
        payload = (html or "").encode()
        revisit = first[html or ""] != i and len(payload) >= least
        rows.add((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "revisit" if revisit else "response", first[html or ""] if revisit else None))
    return rows


def written(spark, pages, **options):
    folder = common.new_folder(spark, "archives")
    manifest = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, **options)
    return manifest, archives.read_archives(manifest, folder)


def test_round_trip(spark):
    for least in (0, 5):
        manifest, records = written(spark, PAGES, min_revisit_bytes=least)
        rows = records.collect()
        assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected(PAGES, least)
        texts = {i: (html or "").encode() for i, _, html in PAGES}
        assert all(bytes(r.payload) == texts[r.page_id] for r in rows if r.record_type == "response")
        assert manifest.agg(F.sum("records")).first()[0] == len(PAGES)


def test_files_are_the_same_in_each_run_and_roll_by_size(spark):
    pages = [(i, "u", hashlib.sha256(b"%d" % i).hexdigest() * 20) for i in range(900)]
    first, second = (sorted(map(tuple, written(spark, pages, file_bytes=600)[0].collect())) for _ in range(2))
    assert first == second and len(first) > 64 and sum(r[1] for r in first) == 900


def test_null_and_repeated_pages(spark):
    pages = [(None, "u", "same"), (1, "u", "same"), (1, "u", "same"), (None, None, "alone")]
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in written(spark, pages)[1].collect())
    assert kinds == [(0, "response", 0), (0, "revisit", 1), (1, "response", 0), (1, "response", 0)]
    assert written(spark, [])[1].count() == 0


def test_target_like_documents_score_lower(spark, data_dir):
    docs = common.read_table(spark, f"{data_dir}/sf0.01", "documents")
    labels = common.read_table(spark, f"{data_dir}/sf0.01", "labels")
    good = labels.filter("quality = 1 and toxic = 0")
    scored = domain_scores.domain_scores(docs, good.filter("doc_id % 2 = 0")).cache()
    assert scored.count() == docs.count()
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("loss_difference is not null")
    means = {r.bad: r.m for r in held_out.groupBy(F.expr("quality = 0").alias("bad")).agg(F.avg("loss_difference").alias("m")).collect()}
    assert means[False] < means[True]


def test_scores_of_odd_rows(spark):
    docs = documents(spark)
    scored = {r.doc_id: r for r in domain_scores.domain_scores(docs, docs.filter("doc_id > 4")).collect()}
    assert [scored[i].loss_difference for i in range(3)] == [None] * 3 and scored[17].n_words == 250_000
    assert domain_scores.domain_scores(docs.limit(0), docs.limit(0)).count() == 0


def plain_scores(texts, targets):
    """The same model, counted word by word."""
    pairs, context, single = ([Counter(), Counter()] for _ in range(3))
    for i, text in enumerate(texts):
        words = text.split()
        single[i in targets].update(words)
        context[i in targets].update(words[:-1])
        pairs[i in targets].update(zip(words, words[1:]))
    n = [sum(c.values()) for c in single]
    scale = [n[1] / n[0], 1]

    def loss(k, before, word):
        own = (single[k][word] / n[k] + (single[0][word] + single[1][word]) / sum(n)) / 2
        return -math.log((scale[k] * pairs[k][before, word] + 20 * own) / (scale[k] * context[k][before] + 20))

    return [sum(loss(1, a, b) - loss(0, a, b) for a, b in zip([None, *words], words)) / len(words)
            for words in map(str.split, texts)]


@pytest.mark.parametrize("size, entries", [(2, 1 << 20), (12, 1 << 20), (2048, 1 << 20), (2, 150), (3, 20)])
def test_every_word_counts_in_the_scores(spark, monkeypatch, size, entries):
    """With few ``entries`` to a part, the commonest words and pairs are spread over several."""
    monkeypatch.setattr(domain_scores, "PART_ENTRIES", entries)
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += ["w1 w2 rare", "w1 w2 other"]
    docs = documents(spark, texts)
    found = {r.doc_id: r.loss_difference for r in domain_scores.domain_scores(
        docs, docs.filter("doc_id % 3 = 0"), size).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_scores(texts, range(0, 99, 3)), abs=1e-4)
    assert found[60] != found[61]


def test_heavy_words_are_counted_beforehand(spark):
    texts = ["a b a b a b", "b a", "c a", "a"]
    heavy = domain_scores.heavy_words(documents(spark, texts).selectExpr("text", "doc_id = 1 as is_target"), {b"c": 1}, 2)
    a, b = (int(domain_scores.rare_codes([word])[0]) for word in (b"a", b"b"))
    order = [a, b].index(heavy.words[0])
    assert heavy.words.tolist() == sorted([a, b])
    assert heavy.single[:, order].tolist() == [5, 1] and heavy.ends[:, order].tolist() == [2, 1]
    assert heavy.together[:, heavy.pairs.tolist().index(domain_scores.pair_keys(np.array([b]), np.array([a]))[0])].tolist() == [3, 0]


@pytest.mark.parametrize("text, values", [
    ("password: hunter2 and more", ["hunter2"]), ("DB_PASSWORD='correct horse'", ["correct horse"]),
    ("secret=abcdefABCDEFghijklmnop\n", ["abcdefABCDEFghijklmnop"]), ('{"api_key": "k3y"}', ["k3y"]),
    ("secret=0123456789abcdef0123", ["0123456789abcdef0123"]), ("id=0123456789abcdef0123", ["0123456789abcdef0123"]),
    ("see 0123456789abcdefABCDEg== here", ["0123456789abcdefABCDEg=="]), ("the secret of the token", [])])
def test_candidates_after_names_of_credentials(text, values):
    """All credentials are made up."""
    assert [text[a:b] for a, b in secret_scan.candidate_spans(text)] == values


def test_forest_removes_false_alarms(spark):
    """Random hexadecimal values are secrets; long words with a number are not.  All are made up."""
    def rows(start, n):
        for i in range(start, start + n):
            yield (hashlib.sha1(b"%d" % i).hexdigest(), "key = \"", "\"", "src/app", True)
            yield (f"river-stone-window-garden-{i}", "see the ", " page", "docs/site", False)
    schema = "value string, before string, after string, path string, is_secret boolean"
    words = frozenset(["river", "stone", "window", "garden"])
    texts = [f"{before}{value}{after}" for value, before, after, _, _ in rows(1000, 40)] + [None, "", "no candidate"]
    found = secret_scan.scan_secrets(documents(spark, texts), spark.createDataFrame(list(rows(0, 200)), schema), words).collect()
    assert {r.doc_id: r.is_secret for r in found} == {i: i % 2 == 0 for i in range(80)}


def test_bigrams_of_long_texts(monkeypatch):
    """Blocks of a text count the same pairs as the whole text."""
    monkeypatch.setattr(domain_scores, "BLOCK", 3)
    ids = domain_scores.word_ids("b a x b b\na y", {b"a": 1, b"b": 2})
    pairs = [int(p) for block in domain_scores.bigrams(ids, 10) for p in block]
    assert pairs == [2, 21, 10, 2, 22, 21, 10]
    assert list(domain_scores.bigrams(domain_scores.word_ids(None, {}), 10)) == []
