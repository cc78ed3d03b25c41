"""Packing tokenised documents into fixed windows by the online sum-of-squares rule.

Each task keeps an array with the number of open windows at every fill level. A
piece goes where the sum of the squared counts grows least, which keeps the levels
varied, so that a later piece finds an exact fit. What is still open when the
task's input ends is dealt once more into full windows; the rest of under one
window is cut into windows whose lengths are powers of two. So no token is padding
and nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable
from itertools import batched, chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .batches import kept, text_slices

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class WordCoder:
    """Token ids of texts as little-endian 32-bit bytes, remembering each word's ids.

    The vocabulary lowers letters and never joins text across white space, or a
    letter with a comma or full stop, so words are encoded once in lower case and
    without a final mark. Words are remembered until they take about ``limit`` bytes; then
    only those stay that the next texts use again, as most words never come back.
    """

    def __init__(self, vocabulary: str, limit: int = 96 << 20):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._words(t) for t in texts]
        words = set(chain.from_iterable(split))
        if self.size > self.limit:
            self.known = {word: self.known[word] for word in words.intersection(self.known)}
            self.size = self._bytes(self.known)
        self._learn(words.difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        lower = text.lower()
        # Lowering first gives other ids if it undoes composed characters or meets a final sigma.
        if not text.isascii() and ("\u03a3" in text or not is_normalized("NFC", text) or not is_normalized("NFC", lower)):
            lower = text
        # These four count as white space for str.split() but not for the tokenizer.
        return [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else lower.split()

    def _learn(self, new: set[str]) -> None:
        marked = [w for w in new if w[-1:] in (",", ".") and w[:-1].isalpha()]
        plain = new.difference(marked).union([w[:-1] for w in marked], ",." if marked else "").difference(self.known)
        for words in batched(plain, 20_000):
            coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            ends = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(words)), "right") * 4
            start = 0
            for word, end in zip(words, ends.tolist(), strict=True):
                self.known[word] = ids[start:end]
                start = end
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]
        self.size += self._bytes(new.union(plain))

    def _bytes(self, words: Iterable[str]) -> int:
        """What Python needs for the entries of known words, or a little more."""
        return sum(4 * len(word) + len(self.known[word]) + 200 for word in words)


class Windows:
    """The open windows of one task and the count of them at each fill level."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Put a piece into the best window; return the window if that fills it."""
        before, after = self.count[:self.size - length + 1], self.count[length:]
        growth = 2 * (after - before) + 2
        growth[before == 0] = 4 * self.count.sum() + 4  # no such window
        growth[0] = 2 * after[0] + 1
        growth[-1] = -2 * before[-1] + 1 if before[-1] or length == self.size else growth[-1]
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))  # the fullest of equals
        window = self._take(level) if level else []
        window.append(piece)
        if level + length == self.size:
            return window
        self.open.setdefault(level + length, []).append(window)
        self.count[level + length] += 1
        return None

    def _take(self, level: int) -> list[tuple]:
        self.count[level] -= 1
        return self.open[level].pop()

    def rest(self) -> list[tuple]:
        """The pieces of all open windows, fullest first."""
        return [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]


def _dealt(pieces: list[tuple], size: int):
    """Windows of ``size`` ids, then of falling powers of two, cutting pieces where they end."""
    total = sum(len(p[2]) // 4 for p in pieces)
    room, window = 0, []
    for row, start, ids, tokens in pieces:
        while ids:
            if not room:
                room = size if total >= size else 1 << (total.bit_length() - 1)
                total -= room
            part, ids = ids[:4 * room], ids[4 * room:]
            window.append((row, start, part, tokens))
            start += len(part) // 4
            room -= len(part) // 4
            if not room:
                yield window
                window = []


def pack(docs: DataFrame, vocabulary: str | None = None, size: int = 4096, end_id: int = 2,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: where its ids lie in the document and in which window.

    ``vocabulary`` is the file of a tokenizer that drops white space (default:
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names). Every document
    ends with ``end_id``; null and empty texts consist of it alone. ``size`` must
    be a power of two. Window ids are unique and never span tasks. Rows with equal
    or null ids are packed like any others.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = docs.select(doc_id, text)
    names = [doc_id, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    id_type = source.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        coder, windows = kept(f"word coder of {vocabulary}", lambda: WordCoder(vocabulary)), Windows(size)
        sequence = TaskContext.get().partitionId() << 33

        def rows(full):
            nonlocal sequence
            out = []
            for window in full:
                offset = 0
                for row, start, ids, tokens in window:
                    out.append((row, start, len(ids) // 4, zlib.crc32(ids), tokens, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            types = [id_arrow] + [pa.int64()] * (len(names) - 1)
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names)

        id_arrow = pa.int64()
        for part in text_slices(batches, text):
            id_arrow = part.column(doc_id).type
            full = []
            coded = coder.encode([t or "" for t in part.column(text).to_pylist()])
            for row, ids in zip(part.column(doc_id).to_pylist(), coded, strict=True):
                ids += end
                tokens = len(ids) // 4
                for start in range(0, tokens, size):
                    piece = ids[4 * start:4 * (start + size)]
                    if (done := windows.place((row, start, piece, tokens), len(piece) // 4)) is not None:
                        full.append(done)
            yield rows(full)
        yield rows(_dealt(windows.rest(), size))

    return source.mapInArrow(run, f"`{doc_id}` {id_type}, {PIECES}")
