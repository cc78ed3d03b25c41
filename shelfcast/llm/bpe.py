"""Byte-level BPE by guess and check: encoding texts to token ids, and decoding them.

Merging symbol by symbol is slow, so a word's tokens are first guessed: always the longest
token that fits next. A guess is right exactly if merging would leave every two neighbours
apart, which is checked for all pairs of many words at once. Only words that fail are merged.
Each Python worker remembers the words it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import append_columns, kept, text_slices

# A word never reaches over the space before the next one, so texts are cut there first.
CHUNK = re.compile(r"(?= \S)")
# The vocabulary's own split into words, for ASCII characters.
WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
SLICE_BYTES = 2 << 20  # a text's words take about ten times its own memory
NEVER = int(np.iinfo(np.int64).max)
LONG = 64  # bytes; longer words are merged one at a time, each in time near its length
BREAK = "Ā"  # in no token, as the characters of tokens stand for bytes here


def _cut(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Runs of ``counts`` ids, as little-endian 32-bit bytes."""
    data = ids.astype("<u4").tobytes()
    return [data[start:end] for start, end in pairwise([0, *(4 * np.cumsum(counts)).tolist()])]


class Vocabulary:
    """Tokens and merges of a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(plain)))}
        ids = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items()}
        self.texts |= {i: token.encode() for token, i in self.added.items()}
        self.texts = [self.texts.get(i, b"") for i in range(max(self.texts) + 1)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, made = (np.array([ids[t] for t in tokens], np.int64)
                             for tokens in zip(*[(a, b, a + b) for a, b in merges], strict=True))
        self.merge_of = dict(zip(zip(left.tolist(), right.tolist(), strict=True), range(len(merges)), strict=True))
        self.made = made
        self.parts = np.full((2, len(self.texts)), -1)
        self.parts[:, made] = left, right
        self.born = np.full(len(self.texts), -1)  # the merge that makes a token; bytes are there from the start
        self.born[made] = np.arange(len(made))
        pairs = left << 32 | right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.byte_ids = np.array([ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])])
        # Tokens that merging their own text doesn't give can't be guessed.
        whole = self.apart(left, right, np.arange(len(made)))
        reachable = np.ones(len(self.born), bool)
        for token, a, b, ok in zip(made.tolist(), left.tolist(), right.tolist(), whole.tolist(), strict=True):
            reachable[token] = ok and reachable[a] and reachable[b]
        self.longest = ahocorasick.Automaton()
        for token in ids.values():
            if reachable[token]:
                self.longest.add_word(self.texts[token].decode("latin-1"), token)
        self.longest.make_automaton()

    def _merge_numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = a << 32 | b
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pairs, self.order[place], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging leaves tokens ``a`` and ``b`` side by side, up to merge number ``until``.

        Goes back in time: of the two symbols that meet at the border, the one made last is
        taken apart. At no moment may the two that meet have a merge of their own that comes
        before the merges that made their successors; of equal merges, the left one goes first.
        """
        result = np.ones(len(a), bool)
        row = np.arange(len(a))
        a_until = b_until = np.broadcast_to(until, len(a))
        while len(row):
            own = self._merge_numbers(a, b)
            joined = (own < a_until) & (own <= b_until) & (own != np.broadcast_to(until, len(result))[row])
            result[row[joined]] = False
            a_born, b_born = self.born[a], self.born[b]
            go_on = ~joined & ((a_born >= 0) | (b_born >= 0))
            from_a = a_born > b_born
            a_until, b_until = np.where(from_a, a_born, a_until)[go_on], np.where(from_a, b_until, b_born)[go_on]
            a, b = np.where(from_a, self.parts[1][a], a)[go_on], np.where(from_a, b, self.parts[0][b])[go_on]
            row = row[go_on]
        return result

    def merged_together(self, words: list[bytes]) -> list[bytes]:
        """Token ids of many words by merging: in each round, every word's earliest merge wherever it fits."""
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        merges = np.append(self._merge_numbers(ids[:-1], ids[1:]), NEVER)
        merges[:-1][word[1:] != word[:-1]] = NEVER
        done = [(word[:0], ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(merges, starts), np.diff(starts, append=len(word)))
            over = least == NEVER
            done.append((word[over], ids[over]))
            hit = (merges == least) & ~over
            # In a run of one symbol, a merge takes every other pair.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place))
            hit &= run % 2 == 1
            ids[hit] = self.made[merges[hit]]
            stays = ~over
            stays[1:] &= ~hit[:-1]
            changed = (hit | np.append(hit[1:], False))[stays]  # the pairs on both sides of a merge
            ids, word, merges = ids[stays], word[stays], merges[stays]
            changed = np.flatnonzero(changed[:-1])
            same = word[changed] == word[changed + 1]
            merges[changed] = np.where(same, self._merge_numbers(ids[changed], ids[changed + 1]), NEVER)
            merges[-1:] = NEVER
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return _cut(ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words)))

    def merged(self, word: bytes) -> bytes:
        """Token ids of a long word by merging: always the earliest merge there is, from the left."""
        ids = self.byte_ids[list(word)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(self.merge_of[pair], i) for i, pair in enumerate(pairwise(ids)) if pair in self.merge_of]
        heapq.heapify(waiting)
        while waiting:
            merge, i = heapq.heappop(waiting)
            j = after[i]
            if j == len(ids) or self.merge_of.get((ids[i], ids[j])) != merge:
                continue  # one of the two has gone into another token
            ids[i], ids[j], after[i] = int(self.made[merge]), -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (merge := self.merge_of.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(waiting, (merge, k))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode(self, words: list[str]) -> list[bytes]:
        """Each word's token ids as little-endian 32-bit bytes."""
        raw = [w.encode().decode("latin-1") for w in words]
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(BREAK.join(raw))), np.int64).reshape(-1, 2)
        word = np.searchsorted(np.cumsum([len(w) + 1 for w in raw]), found[:, 0], "right")
        ids = found[:, 1]
        pair = np.flatnonzero(word[1:] == word[:-1])
        failed = np.unique(word[pair[~self.apart(ids[pair], ids[pair + 1])]])
        coded = _cut(ids, np.bincount(word, minlength=len(words)))
        short = [i for i in failed.tolist() if len(raw[i]) < LONG]
        for i, again in zip(short, self.merged_together([raw[i].encode("latin-1") for i in short]), strict=True):
            coded[i] = again
        for i in set(failed.tolist()).difference(short):
            coded[i] = self.merged(raw[i].encode("latin-1"))
        return coded


class Shapes(dict):
    """Code point -> an ASCII character of the same kind (letter, number, space or other)."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__({code: code for code in range(128)})
        self.splitter = Tokenizer.from_file(vocabulary).pre_tokenizer

    def __missing__(self, code: int) -> int:
        # Libraries know different Unicode versions, so the vocabulary's own splitter decides.
        kinds = (shape for shape in "a0!" if len(self.splitter.pre_tokenize_str(chr(code) + shape)) == 1)
        self[code] = ord(next(kinds, "\n"))
        return self[code]


class Encoder:
    """Token ids of texts. Words are remembered until they take about ``limit`` bytes."""

    def __init__(self, vocabulary: str, limit: int = 48 << 20):
        self.vocabulary, self.shapes, self.limit = Vocabulary(vocabulary), Shapes(vocabulary), limit
        self.added = {token: np.array([i], "<u4").tobytes() for token, i in self.vocabulary.added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split
        self._forget()

    def _forget(self) -> None:
        self.known, self.size = {"": b"", **self.added}, 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.size > self.limit:
            self._forget()
        chunks = [self._chunks(t) for t in texts]
        self._learn(list(set(chain.from_iterable(chunks)).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)), "<i4") for c in chunks]

    def _chunks(self, text: str) -> list[str]:
        if not any(token in text for token in self.added):
            return CHUNK.split(text)
        parts = self.split_added(text)
        return [c for part in parts for c in ([part] if part in self.added else CHUNK.split(part))]

    def _words(self, chunk: str) -> list[str]:
        if chunk.isascii():
            return [chunk] if chunk[1:].isalpha() and chunk[0] != "'" else WORD.findall(chunk)
        return [chunk[m.start():m.end()] for m in WORD.finditer(chunk.translate(self.shapes))]

    def _learn(self, chunks: list[str]) -> None:
        split = [self._words(c) for c in chunks]
        words = list(set(chain.from_iterable(split)).difference(self.known))
        coded = dict(zip(words, self.vocabulary.encode(words), strict=True)) if words else {}
        for chunk, parts in zip(chunks, split, strict=True):
            ids = coded.get(chunk) or b"".join([coded.get(w) or self.known[w] for w in parts])
            self.known[chunk] = ids
            self.size += 4 * len(chunk) + len(ids) + 200  # what Python needs for an entry, or a little more


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _encoder(path: str) -> Encoder:
    return kept(f"encoder of {path}", lambda: Encoder(path))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, keep: list[str] | None = None,
                 text: str = "text", token_ids: str = "token_ids") -> DataFrame:
    """The columns ``keep`` (default: all) and ``token_ids``, those of the whole text; null has none.

    ``vocabulary`` is a byte-level BPE file of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Ids equal those of that library
    without special tokens around the text; such tokens written in the text become their ids.
    A kept column named like the new one is replaced.
    """
    path = _path(vocabulary)

    def work(part: pa.RecordBatch) -> list:
        return [_encoder(path).encode([t or "" for t in part.column(text).to_pylist()])]

    return append_columns(docs, text, docs.columns if keep is None else keep,
                          [T.StructField(token_ids, T.ArrayType(T.IntegerType()))], work, limit=SLICE_BYTES)


def decode_tokens(tokens: DataFrame, vocabulary: str | None = None, token_ids: str = "token_ids",
                  decoded: str = "decoded") -> DataFrame:
    """All columns and ``decoded``, the text of ``token_ids``; null gives an empty text.

    Ids that the vocabulary lacks are skipped. Bytes that are no UTF-8, as cut sequences can
    leave them, become replacement characters.
    """
    path = _path(vocabulary)
    columns = [c for c in tokens.columns if c.lower() != decoded.lower()]
    schema = T.StructType([*(tokens.schema[c] for c in columns), T.StructField(decoded, T.StringType())])

    def run(batches):
        texts = _encoder(path).vocabulary.texts
        for batch in text_slices(batches, token_ids, SLICE_BYTES):
            rows = batch.column(token_ids).to_numpy(zero_copy_only=False)
            rows = [row[(row >= 0) & (row < len(texts))].tolist() if row is not None else [] for row in rows]
            found = [b"".join(map(texts.__getitem__, row)).decode("utf-8", "replace") for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], schema.names)

    return tokens.select(*columns).mapInArrow(run, schema)
