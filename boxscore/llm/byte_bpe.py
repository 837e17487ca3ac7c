"""Encode texts with a byte-level BPE vocabulary, and decode the ids.

A rank file says which bytes each token stands for and which tokens are
formed first.  It is turned into a sentencepiece model: every byte becomes a
letter of its own, and a token's score is its negative rank, so sentencepiece
joins the same pairs in the same order.  Texts are divided by the vocabulary's
split pattern first, and each piece is encoded on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, small_batches
from boxscore.llm.pieces import PieceEncoder, as_lists, batches
from boxscore.llm.token_lengths import read_ranks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Bytes as letters that sentencepiece neither changes nor takes for a space.
LETTERS = {byte: 0x100 + byte for byte in range(256)}


def as_letters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(LETTERS)


@dataclass
class ByteVocabulary:
    """What encoding and decoding need of a rank file."""
    model: bytes                # serialised sentencepiece model; a piece's number is its rank
    tokens: list[bytes]         # by rank
    whole: dict[str, list[int]]  # pieces that are a token but that no joins lead to

    def encoder(self) -> PieceEncoder:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)

        def encode(pieces: list[str]) -> list[list[int]]:
            letters = [as_letters(piece.encode()) for piece in pieces]
            ids = model.encode(letters, num_threads=1)
            return [self.whole.get(piece, found) for piece, found in zip(letters, ids)] if self.whole else ids

        return PieceEncoder(encode)


def byte_vocabulary(path: str) -> ByteVocabulary:
    """Read a rank file; its ranks must count from 0 without gaps and include every single byte."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as messages

    ranks = read_ranks(path)
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path}: the ranks have gaps or repeat")
    if sum(len(token) == 1 for token in tokens) != 256:
        raise ValueError(f"{path}: not every single byte is a token")
    model = messages.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_letters(token), score=-rank)
    # Required by the format; all bytes are known, so it never occurs.
    model.pieces.add(piece="<unk>", type=messages.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.vocab_size = messages.TrainerSpec.BPE, len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    serialised = model.SerializeToString()
    letters = [as_letters(token) for token in tokens]
    joined = sentencepiece.SentencePieceProcessor(model_proto=serialised).encode(letters, num_threads=1)
    return ByteVocabulary(serialised, tokens, {
        piece: [rank] for rank, (piece, ids) in enumerate(zip(letters, joined)) if ids != [rank]})


def with_token_ids(docs: DataFrame, vocabulary: ByteVocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text``, an array<int>; an existing column ``ids`` is replaced.

    Whole texts of any length are encoded, every row is kept, and special
    tokens' names in a text are ordinary text.  Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    small_batches(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = shared.value.encoder()
        for texts in columns:
            yield as_lists([ids for some in batches(text or "" for text in texts.to_pylist()) for ids in encode(some)], pa.int32())

    return docs.withColumn(ids, encoded(text))


def decoded(spark: SparkSession, vocabulary: ByteVocabulary, ids: Column | str = "ids") -> Column:
    """The bytes that ``ids`` stand for, as binary; null ids give no bytes.

    The ids of a whole text give its UTF-8 bytes; those of a part may cut a character.
    """
    shared = spark.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def joined(arrays: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        return pa.array([b"".join(map(token, ids or ())) for ids in arrays.to_pylist()], pa.binary())

    return joined(ids)


def encoding_report(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``vocabulary`` is the path of a rank file on the driver.  It defaults to
    the multilingual one in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    known = byte_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = with_token_ids(read_table(spark, root, "documents").select("doc_id", "text"), known)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, known), 256).alias("decoded_sha256"))
