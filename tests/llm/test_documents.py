"""Each document operator against a plain version of the same definition."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from boxscore.llm import benchmark_leaks, common, mixing, pseudonyms, quality, sharding, simhash, token_lengths
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_word_blocks_cover_every_run_of_words_once():
    text = b" ".join(b"w%d" % i for i in range(5000))
    blocks = list(common.word_blocks(text, 3, size=97))
    runs = [tuple(b[i:i + 4]) for b in blocks for i in range(len(b) - 3)]
    words = text.split()
    assert runs == [tuple(words[i:i + 4]) for i in range(len(words) - 3)]


@pytest.mark.parametrize("text, blocks", [
    (b"a b c d e" + b" " * 50, [[b"a", b"b", b"c", b"d", b"e"]]),
    (b"a" * 30 + b" ", [[b"a" * 30]]),
    (b"a" * 30 + b" b", [[b"a" * 30, b"b"]]),
    (b" " * 50, []),
])
def test_word_blocks_of_texts_that_end_in_white_space(text, blocks):
    assert list(common.word_blocks(text, 3, size=9)) == blocks


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def test_quality_measures(spark, data_dir):
    docs = documents(spark).select("doc_id", "text").unionByName(
        spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select(F.col("doc_id") + 100, "text")
        .toDF("doc_id", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality.clean_lines(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == measures(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_a_very_long_text_has_no_repeated_windows_by_chance(spark):
    """Three million different words."""
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(3_000_000)), lambda i: i.cast("string")), " ").alias("text"))
    row, = quality.clean_lines(docs).select("n_words", "n_repeat_words").collect()
    assert tuple(row) == (3_000_000, 0)


@pytest.mark.parametrize("names", [("_text", "_row", "input", "words"), ("_key", "_part", "part", "prediction")])
def test_columns_of_any_name_are_kept(spark, names):
    docs = documents(spark).withColumns({name: F.lit(f"own {name}") for name in names})
    good = spark.createDataFrame([(5, 1, 0), (13, 0, 0), (14, 0, 0), (16, 1, 0)], "doc_id long, quality int, toxic int")
    for out in (quality.clean_lines(docs), quality.keep_good(docs), sharding.shard(docs), mixing.mix(docs, good)):
        rows = out.select(*names).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(f"own {name}" for name in names)]


def test_quality_removes_lines_and_keeps_columns(spark):
    good = "\n".join(sentence(random.Random(i), 12) for i in range(20))
    docs = documents(spark, [good + "\nAll rights reserved.", "Home | News | Shop | About\n" * 40, good])
    kept = {r.doc_id: r for r in quality.keep_good(docs).collect()}
    assert kept.keys() == {0, 2} and kept[0].text == good and kept[0].shard == "old"
    assert quality.keep_good(docs).columns == docs.columns


def test_a_notice_phrase_in_a_long_line_is_no_notice(spark):
    words = sentence(random.Random(1), 80)
    text = f"{words} They changed the privacy policy. {words[::-1]}"
    row, = quality.clean_lines(documents(spark, [f"{text}\nSee our privacy policy."])).collect()
    assert row.kept and row.clean_text == text


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    ids = sorted(prints)
    group = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and group[i] != group[j] and (prints[i] ^ prints[j]).bit_count() <= radius:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates(spark, data_dir):
    texts = odd_texts()[:-1] + [r.text for r in spark.read.parquet(
        f"{data_dir}/sf0.001/documents.parquet").collect()]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 4)


def test_near_links_in_large_buckets(spark, monkeypatch):
    """A chain of fingerprints that share most bits, in buckets of more than one tile."""
    monkeypatch.setattr(simhash, "TILE", 16)
    chain = [(1 << 40) * (i // 30) + (1 << i % 30) - 1 for i in range(120)]
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(chain)], "fp long, node long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.near_links(rows)).collect()}
    expected = plain_components(dict(enumerate(chain)), 4)
    assert {i: found.get(i, i) for i in expected} == expected


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.filter("doc_id in (5, 15)")))
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 5, 15} <= set(ids) and not {1, 2, 6} & set(ids)
    assert kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_equal_and_gapless(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    hot = docs.limit(1).select(F.explode(F.sequence(F.lit(10_000), F.lit(12_999))).alias("doc_id"),
                               F.lit("the same text").alias("text"))
    docs = docs.select("doc_id", "text").unionByName(hot)
    rows = sharding.shard(docs, 8).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 16
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 4000 and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == list(range(8))
    largest = max(len((r.text or "").encode()) for r in rows) + 16
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_shards_of_odd_tables(spark):
    rows = sharding.shard(documents(spark)).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.shard < 40 for r in rows)
    assert sharding.shard(documents(spark).limit(0)).collect() == []


def test_leaks_need_question_and_answer(spark):
    rng = random.Random(5)
    item = sentence(rng, 25) + " " + sentence(rng, 8)
    others = [sentence(rng, 30) for _ in range(20)]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), *enumerate(others, 20)], "item_id long, text string")
    filler = [" ".join(f"filler{rng.randrange(999)}" for _ in range(300)) for _ in range(3)]
    docs = documents(spark, [f"{filler[0]} {item} {filler[1]}", f"{filler[0]} {item.upper()}", " ".join(item.split()[:25]),
                             filler[2], None, "", item.replace(" ", "\n")])
    found = docs.select("doc_id", F.inline(benchmark_leaks.leaks_in(F.col("text"), items))).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7), (6, 7)]
    assert [r.doc_id for r in benchmark_leaks.drop_leaked(docs, items).collect()] == [2, 3, 4, 5]
    assert benchmark_leaks.drop_leaked(docs, items.limit(0)).count() == 7


def test_token_totals_for_any_limit(spark, tmp_path):
    import base64
    ranks = tmp_path / "bytes.tiktoken"  # every byte is a token
    ranks.write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    lengths = [len((t or "").encode()) for t in odd_texts()]
    totals = token_lengths.limit_totals(token_lengths.length_histogram(documents(spark), str(ranks))).cache()
    for row in totals.collect():
        longer = [n for n in lengths if n >= row.n_tokens]
        assert (row.docs, row.docs_at_least, row.tokens_at_least) == (
            lengths.count(row.n_tokens), len(longer), sum(longer))
    for limit in (1, 5, 100, 1000, 10 ** 9):
        assert token_lengths.at_limit(totals, limit) == sum(min(n, limit) for n in lengths)
    assert token_lengths.at_quantile(totals, 0.5) == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_lengths.limit_totals(spark.createDataFrame([], "n_tokens long, docs long")).count() == 0


# Made-up personal values, each valid in its format.
VALUES = ["4111 1111 1111 1111", "+1 (743) 555-3824", "123-45-6789", "10.20.30.40", "1987-02-28", "31.12.1999",
          "anna.k7@mail.example.org"]


@pytest.mark.parametrize("value", VALUES)
def test_pseudonyms_keep_format_and_can_be_undone(value):
    key = b"k" * 32
    text = f"First {value}, then {value}. Not 4111 1111 1111 1112, 999.1.1.1 or 2021-02-30."
    new = pseudonyms.replace_values(text, key)
    first, second = re.fullmatch(r"First (.*), then (.*)\. Not 4111 1111 1111 1112, 999.1.1.1 or 2021-02-30.", new).groups()
    assert first == second != value
    if "." not in value or "@" in value:
        assert re.sub(r"[a-z]", "a", re.sub(r"\d", "0", first)) == re.sub(r"[a-z]", "a", re.sub(r"\d", "0", value))
    assert pseudonyms.replace_values(new, key, undo=True) == text


@pytest.mark.parametrize("value, rest", [
    ("+1 (184) 555-7766", ""), ("(212) 155-0187", ""), ("012-055-0187", ""), ("12/25/1990", ""), ("4111 1111 1111 1111", " 123"),
    ("4111 1111 1111 1111", " 12/25"), ("212-555-0187", " 90210"), ("4111111111111111", " 10.20")])
def test_values_beside_other_digits_and_in_rare_ranges(value, rest):
    """All values are made up."""
    for i in range(50):
        key = bytes([i]) * 32
        new = pseudonyms.replace_values(f"See {value}{rest}, thanks", key)
        assert value not in new and new.endswith(f"{rest}, thanks")
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"See {value}{rest}, thanks")
        assert pseudonyms.replace_values(new, key, undo=True) == f"See {value}{rest}, thanks"


def test_permutation_is_one_to_one():
    for size in (1, 2, 97, 1000):
        images = [pseudonyms.permute(x, size, b"key", b"test") for x in range(size)]
        assert sorted(images) == list(range(size))
        assert [pseudonyms.permute(x, size, b"key", b"test", undo=True) for x in images] == list(range(size))


def test_pseudonymised_table_keeps_rows(spark):
    docs = documents(spark)
    back = pseudonyms.pseudonymise(pseudonyms.pseudonymise(docs, b"key"), b"key", undo=True)
    assert back.exceptAll(docs).count() == 0 and back.count() == docs.count()


def test_mixing_meets_targets_and_separates_domains(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = common.read_table(spark, root, "labels")
    docs = common.read_table(spark, root, "documents").unionByName(documents(spark), allowMissingColumns=True)
    held_out = labels.filter("doc_id % 4 = 0")
    rated = mixing.mixing_rates(docs, labels.filter("doc_id % 4 > 0")).cache()
    got = rated.agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("domains")[k]) for k in range(3)]).first()
    assert abs(got[1] / sum(got) - 0.02) < 0.01 and got[2] / sum(got) < 0.01
    best = F.array_position("domains", F.array_max("domains")) - 1
    right = (rated.join(held_out, "doc_id").select(
        (best == mixing.domain_of(F.col("quality"), F.col("toxic"))).cast("int").alias("x")).agg(F.avg("x")).first()[0])
    assert rated.count() == docs.count() and rated.filter("rate < 0").isEmpty() and right > 0.85


def placed(spark, *groups):
    """Rows of 100 tokens: (number of documents, their domain probabilities)."""
    rows = [(100, p) for n, p in groups for _ in range(n)]
    return spark.createDataFrame(rows, "n_tokens long, domains array<double>").withColumn(
        "doc_id", F.monotonically_increasing_id())


def test_rare_documents_of_an_unwanted_domain_are_left_out(spark):
    docs = placed(spark, (975, [0.999, 0.0005, 0.0005]), (20, [0.001, 0.998, 0.001]), (5, [0.001, 0.001, 0.998]))
    rated = docs.withColumn("rate", mixing.solve_rates(docs)).collect()
    assert [r.rate for r in rated if r.domains[2] > 0.5] == [0.0] * 5
    assert all(r.rate > 0.9 for r in rated if r.domains[2] < 0.5)


@pytest.mark.parametrize("low", [10, 30, 500])
@pytest.mark.parametrize("share", [0.02, 0.3])
def test_each_domain_meets_its_own_target(spark, low, share):
    docs = placed(spark, (900, [0.999, 0.0005, 0.0005]), (low, [0.03, 0.97, 0.0]), (50, [0.0, 0.0, 1.0]))
    weights = {"clean": 1 - share, "low_quality": share, "toxic": 0.0}
    rated = docs.withColumn("rate", mixing.solve_rates(docs, weights)).collect()
    clean, poor = (sum(r.rate * r.domains[k] for r in rated) for k in (0, 1))
    assert abs(poor / (clean + poor) / share - 1) < 0.03 and abs(clean / 900 - 1) < 0.03


def test_rates_equal_a_direct_solution(spark):
    """While no rate is 0, the rates are the nearest to 1 that meet the targets."""
    rng = random.Random(6)
    rows = [(rng.randrange(50, 500), [1 - p, p, 0.0]) for p in (rng.choice([0.0, 0.3, 0.5, 1.0]) for _ in range(80))]
    docs = spark.createDataFrame(rows, "n_tokens long, domains array<double>").withColumn("doc_id", F.monotonically_increasing_id())
    weights = {"clean": 0.6, "low_quality": 0.4, "toxic": 0.0}
    found = [r.rate for r in docs.withColumn("rate", mixing.solve_rates(docs, weights)).orderBy("doc_id").collect()]
    n, p = np.array([r[0] for r in rows]), np.array([r[1][:2] for r in rows])
    used = n @ p
    target = np.array([used[0], used[0] * 0.4 / 0.6])
    expected = 1 - p @ np.linalg.solve((p * n[:, None]).T @ p, used - target)
    assert min(expected) > 0 and found == pytest.approx(expected.tolist(), abs=0.05)


def test_good_documents_stay_in_the_mix(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels, docs = common.read_table(spark, root, "labels"), common.read_table(spark, root, "documents")
    rated = mixing.mixing_rates(docs, labels.filter("doc_id % 2 = 0")).select("doc_id", "rate")
    kinds = rated.join(labels.filter("doc_id % 2 = 1"), "doc_id").groupBy(
        mixing.domain_of(F.col("quality"), F.col("toxic")).alias("domain")).agg(
        F.avg((F.col("rate") < 0.1).cast("int")).alias("out"), F.count("*").alias("n"))
    out = {int(r.domain): r.out for r in kinds.collect() if r.domain is not None}
    assert out[0] < 0.05 and out[2] > 0.85, out


def test_mixing_without_labels_or_documents(spark):
    docs, labels = documents(spark), spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        assert mixing.mix(docs, some).count() == docs.count()
    assert mixing.mix(docs.limit(0), labels).count() == 0


def test_drawn_documents_follow_their_rates(spark, monkeypatch):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    for rate in (0.05, 0.93, 1.0, 2.04):
        monkeypatch.setattr(mixing, "mixing_rates", lambda docs, *_: docs.withColumn("rate", F.lit(rate)))
        assert abs(mixing.mix(docs, None).count() / 20_000 - rate) < (0.01 if rate != 1 else 1e-9)


def test_checksums_in_the_shard_report(spark, data_dir):
    rows = sharding.shard_report(spark, f"{data_dir}/sf0.001").collect()
    texts = {r.doc_id: (r.text or "").encode() for r in common.read_table(
        spark, f"{data_dir}/sf0.001", "documents").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
