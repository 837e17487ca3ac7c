"""Byte-level encoding, token alignment and the dataset manifest against plain versions."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxscore.llm import byte_bpe, merkle, pieces, token_alignment
from tests.llm.rows import documents, odd_texts

# Made-up texts that are hard to divide or to encode.
HARD = ["don't we'll  go\n\n now \t", "price: 1234,56€ <|endoftext|> x", "日本語のテキスト и русский", "a" * 5000, "\x1c\x85   x",
        "é 👩‍👩‍👧 ∑", " leading", "trailing  ", "▁under", "zwölf Boxkämpfer jagen Eva quer über den Sylter Deich",
        "<0x41> </s>", "\n", " "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_reference_encoder(spark, folder):
    import tiktoken
    path = os.path.join(folder, byte_bpe.VOCABULARY)
    known = byte_bpe.byte_vocabulary(path)
    encoder = tiktoken.Encoding("test", pat_str=pieces.PIECES, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(known.tokens)})
    texts = odd_texts() + HARD
    encoded = byte_bpe.with_token_ids(documents(spark, texts).withColumn("ids", F.lit("old")), known)
    rows = encoded.withColumn("bytes", byte_bpe.decoded(spark, known)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == encoder.encode_ordinary(texts[r.doc_id] or ""), r.doc_id
        assert bytes(r.bytes).decode() == (texts[r.doc_id] or "")


def test_whole_tokens_that_no_joins_lead_to(tmp_path):
    ranks = [bytes([i]) for i in range(256)] + [b"xyz"]
    path = tmp_path / "own.tiktoken"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(ranks)))
    encode = byte_bpe.byte_vocabulary(str(path)).encoder()
    assert [ids.tolist() for ids in encode(["xyz", "xyzz"])] == [[256], list(b"xyzz")]
    path.write_text(f"{base64.b64encode(b'a').decode()} 0\n")
    with pytest.raises(ValueError):
        byte_bpe.byte_vocabulary(str(path))


def test_the_memory_of_words_is_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    encode = pieces.PieceEncoder(lambda new: [[len(piece)] for piece in new])
    for text in ("one three's seventeen", "a bb  ccc dddd", "x" * 100, "it " + "y" * 100, "", " a\nb c", "a \n b "):
        assert encode([text, "x y"])[0].tolist() == [len(piece) for piece in encode.pattern.findall(text)]
        assert len(encode.words) <= 3 + 4 and not any(len(word) > 64 for word in encode.words)


def plain_groups(a, b):
    """Ids and end offsets of both sides, grouped at the offsets they share."""
    groups, links, at = [], [], 0
    for end in sorted({e for _, e in a} & {e for _, e in b}):
        groups.append(([i for i, e in a if at < e <= end], [i for i, e in b if at < e <= end]))
        at = end
    starts = [[0] + [e for _, e in side][:-1] for side in (a, b)]
    links = [(i, j) for (i, e), s in zip(a, starts[0]) for (j, f), t in zip(b, starts[1]) if s < f and t < e]
    return groups, links


def test_alignment_of_random_ends():
    rng = random.Random(4)
    for n in (1, 2, 5, 40, 300):
        for keep in (0.2, 0.9, 1.0):
            a, b = ([e for e in range(1, n) if rng.random() < keep] + [n] for _ in range(2))
            found = token_alignment.align(a, b)
            groups, links = plain_groups(list(enumerate(a)), list(enumerate(b)))
            numbers = [token_alignment.group_numbers(last, len(side)) for last, side in zip(found, (a, b))]
            assert [tuple([i for i, g in enumerate(side) if g == k] for side in numbers) for k in range(len(found[0]))] == groups
            assert list(zip(*(x.tolist() for x in token_alignment.links(np.array(a), np.array(b))))) == links


def test_short_texts_are_aligned_together(folder, monkeypatch):
    first, second = (os.path.join(folder, name) for name in (token_alignment.FIRST, token_alignment.SECOND))
    with open(second, "rb") as model:
        aligner = token_alignment.Aligner(byte_bpe.byte_vocabulary(first), model.read())
    sizes, align = [], token_alignment.align
    monkeypatch.setattr(token_alignment, "align", lambda a, b: sizes.append(len(a)) or align(a, b))
    texts = ["", *HARD, "", "the same the same", "the same the same", ""]
    together = pa.concat_arrays(list(aligner(texts))).to_pylist()
    assert len(sizes) == 1
    assert together == [row for text in texts for rows in aligner([text]) for row in rows.to_pylist()]
    assert len(sizes) == 1 + len(texts) and sizes[0] == sum(sizes[1:]) == sum(row["n_a"] for row in together)


@pytest.mark.parametrize("broadcast", [0, 10 ** 6])
def test_alignment_report(spark, folder, tmp_path, monkeypatch, broadcast):
    import sentencepiece
    import tokenizers
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", broadcast)
    texts = odd_texts()[:-1] + HARD
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.SECOND))
    tokens, plain, shared = byte_bpe.byte_vocabulary(os.path.join(folder, token_alignment.FIRST)).tokens, {}, Counter()

    def with_ends(ids, token_bytes):
        out, end = [], 0
        for i in ids:
            end += len(token_bytes(i))
            out.append((i, end))
        return out

    def a_bytes(i):
        return tokens[i]

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    for k, text in enumerate(texts):
        plain[k] = (0, 0, [], [])
        if text:
            x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            if b"".join(map(a_bytes, x)) == b"".join(map(b_bytes, y)) == (" " + text).encode():
                plain[k] = (len(x), len(y), *plain_groups(with_ends(x, a_bytes), with_ends(y, b_bytes)))
                shared.update(set(plain[k][3]))
    best = defaultdict(int)
    for (x, _), n in shared.items():
        best[x] = max(best[x], n)
    expected = {}
    for k, (n_a, n_b, groups, links) in plain.items():
        named = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected[k] = (n_a, n_b, len(groups), len(links), sum(shared[x] == best[x[0]] for x in links),
                       sum(shared[x] for x in links), hashlib.sha256(named.encode()).hexdigest() if n_a else "")
    rows = token_alignment.alignment_report(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(texts)
    assert plain[texts.index("▁under")][0] == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its siblings from the bottom up as (left, right)."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for k, place in enumerate(places):
            run, i = runs[place // 3], place % 3
            beside[k].append(("".join(run[:i]), "".join(run[i + 1:])))
        nodes, places = [digest(*run) for run in runs], [place // 3 for place in places]
    return nodes[0], beside


@pytest.mark.parametrize("block_levels", [1, 2, 6])
def test_manifest_of_copies(spark, block_levels):
    # Made-up rows: sources of 1 to 41 documents, one of them null and one empty.
    sizes = {None: 5, "": 1, "web": 41, "é": 9, "books": 10, "B": 3, "forum": 28}
    rows, rng = [], random.Random(1)
    ids = rng.sample(range(10 ** 6), sum(sizes.values()))
    for source, n in sizes.items():
        for _ in range(n):
            i = ids.pop()
            text = rng.choice([None, "", "one line", "two\nlines", "ä\nö\n"])
            rows.append((i, source, rng.choice([None, "de"]), rng.choice([None, 7]), text, (text or "x").replace("\n", "") if i % 2 else text))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received_text string")

    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append((row[0], leaf(row[:5]), leaf((*row[:4], row[5]))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[1] for x in groups[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = {}
    for source, upper in zip(order, above):
        subroot, beside = trees[source]
        for (i, own, copy), steps in zip(groups[source], beside):
            steps = steps + upper
            for left, right in steps:
                copy = digest(left, copy, right)
            expected[i] = (own, subroot, root, digest(*[x for step in steps for x in step]), copy, copy == root)
    found = {r.doc_id: tuple(r)[1:] for r in merkle.check_copies(docs, block_levels=block_levels).collect()}
    assert found == expected
    assert {v[-1] for v in expected.values()} == {True, False}


def test_manifest_of_odd_tables(spark):
    docs = documents(spark)
    repeated = docs.unionByName(docs.filter("doc_id in (3, 5)")).unionByName(docs.filter("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    rows = merkle.check_copies(repeated.withColumn("received_text", F.col("text"))).collect()
    assert len(rows) == docs.count() + 3 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    assert merkle.check_copies(docs.limit(0).withColumn("received_text", F.col("text"))).count() == 0
