"""Encode texts piece by piece, with a memory of words seen before."""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from boxscore.llm.token_lengths import PIECES, chunks

BATCH = 1 << 22        # characters encoded together
REMEMBERED = 400_000   # words; common ones occur early, so words that come later aren't remembered
LONG = 64              # characters; longer words aren't remembered either
# A space that is not simply the start of the next word.
OTHER_SPACE = re.compile(r" (?:\s|$)")


def batches(texts: Iterable[str], limit: int = BATCH) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``limit`` characters; a longer text is alone."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > limit:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    if some:
        yield some


def as_lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow column of arrays, made without a Python object for each number."""
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays) if arrays else [], kind))


class PieceEncoder:
    """Token ids of texts whose pieces are encoded separately.

    ``pattern`` divides a text into pieces and ``encode`` gives the ids of
    each of several pieces.  A piece must never go on across a space that a
    word follows.  So the pieces of a word with the space before it are the
    same everywhere, and a word seen before is looked up as a whole.  With
    ``undivided`` a word and the space before it are always one piece.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pattern: str = PIECES,
                 undivided: bool = False) -> None:
        self.encode, self.pattern, self.undivided = encode, regex.compile(pattern), undivided
        self.words: dict[str, bytes] = {}  # ids as machine integers, so that joining them is fast

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.  All new pieces are encoded in one call, as a call costs more than a word."""
        # Nothing here refers to itself, and looking for such garbage takes a third of the time.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._encoded(texts)
        finally:
            if collects:
                gc.enable()

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        pieces, new, split = set(), set(), self.pattern.findall
        for part in chain.from_iterable(map(chunks, texts)):
            if OTHER_SPACE.search(part):
                pieces.update(split(part))
            else:
                first, *words = part.split(" ")
                pieces.update(split(first))
                new.update(words)
        new.difference_update(self.words)
        spelled = [[" " + word] if self.undivided else split(" " + word) for word in new]
        pieces.update(chain.from_iterable(spelled))
        ids = {piece: array("i", found).tobytes() for piece, found in zip(
            pieces, self.encode(list(pieces)))} if pieces else {}
        forgotten = [word for word in new if len(word) > LONG] if len(self.words) < REMEMBERED else new
        self.words.update((word, b"".join(map(ids.__getitem__, found))) for word, found in zip(new, spelled))
        encoded = [np.frombuffer(b"".join(self._joined(part, ids) for part in chunks(text)), np.int32) for text in texts]
        for word in forgotten:
            del self.words[word]
        return encoded

    def _joined(self, part: str, ids: dict[str, bytes]) -> bytes:
        if OTHER_SPACE.search(part):
            found = map(ids.__getitem__, self.pattern.findall(part))
        else:
            first, *words = part.split(" ")
            found = chain(map(ids.__getitem__, self.pattern.findall(first)), map(self.words.__getitem__, words))
        return b"".join(found)
