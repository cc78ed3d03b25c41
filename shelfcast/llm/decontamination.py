"""Benchmark decontamination with an FM-index over each shard of the training text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowered. A benchmark phrase is any ``window`` consecutive words of an item, or
the whole item if it has fewer. Each slice of documents is one shard: its runs of
benchmark words are indexed (suffix order, wavelet matrix over the last column,
every eighth position kept) and all phrases are searched backwards at once.
Words outside the benchmark's vocabulary cannot take part in an occurrence, so
leaving them out of the index loses nothing.
"""

from __future__ import annotations

import hashlib
import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import append_columns, stored, text_bytes

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower A-Z; turn every byte that no word holds into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))
SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def words_of(text: bytes | None) -> list[bytes]:
    """The folded words of a UTF-8 text; null has none."""
    return text.translate(FOLD).split() if text else []


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    n, step = len(symbols), 1
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.append(ranks[step:] + 1, np.zeros(min(step, n), np.int64))
        keys = ranks * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks = np.empty(n, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if ranks[order[-1]] == n - 1:
            return order
        step *= 2


class PhraseIndex:
    """FM-index of a sequence of numbers from 1 up; phrases are searched in bulk."""

    def __init__(self, symbols: np.ndarray, every: int = 8):
        text = np.append(symbols, 0)  # 0 ends the text and sorts first
        order = suffix_order(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit) & 1
            self.levels.append((bit, ones, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.first = self._descend(np.arange(len(self.before) - 1), np.zeros(len(self.before) - 1, np.int64))
        kept = order % every == 0
        self.sampled = np.where(kept, order, -1)

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, _, rank, zeros in self.levels:
            ones = rank[at]
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbol, at) - self.first[symbol]

    def _back(self, at: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one place earlier."""
        symbol = np.zeros(len(at), np.int64)
        for _, ones, rank, zeros in self.levels:
            one = ones[at]
            symbol = symbol * 2 + one
            at = np.where(one, zeros + rank[at], at - rank[at])
        return self.before[symbol] + at - self.first[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (phrase, start) of phrases given as rows filled up with 0 on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled), np.int64)
        for column in phrases.T[::-1]:
            live = (column > 0) & (high > low)
            symbol = np.minimum(column, len(self.before) - 2)
            known = live & (symbol == column)
            low = np.where(known, self.before[symbol] + self._rank(symbol, low), np.where(live, 0, low))
            high = np.where(known, self.before[symbol] + self._rank(symbol, high), np.where(live, 0, high))
        found = np.repeat(np.arange(len(phrases)), high - low)
        at = np.concatenate([[0], np.cumsum(high - low)])
        rows = np.arange(at[-1]) - np.repeat(at[:-1] - low, high - low)
        starts, steps = self.sampled[rows], 0
        while len(todo := np.flatnonzero(starts < 0)):
            steps += 1
            rows[todo] = self._back(rows[todo])
            starts[todo] = np.where(self.sampled[rows[todo]] >= 0, self.sampled[rows[todo]] + steps, -1)
        return found, starts


class Phrases:
    """The distinct phrases of one block of benchmark items."""

    def __init__(self, items: list[tuple], window: int):
        self.vocabulary: dict[bytes, int] = {}
        phrases: dict[tuple, set] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in words_of(text)]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                phrases.setdefault(tuple(numbers[i:i + window]), set()).add(item)
        self.items = list(phrases.values())
        self.lengths = np.array([len(p) for p in phrases], np.int64)
        self.rows = np.array([(0,) * (window - len(p)) + p for p in phrases], np.int64).reshape(-1, window)


def _matches(words: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, first word, phrase) of every occurrence in a shard of texts."""
    numbers = np.concatenate([np.fromiter(map(phrases.vocabulary.get, [*w, b""], repeat(1)), np.int64, len(w) + 1)
                              for w in words])
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    known = np.concatenate([[False], numbers > 1, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= phrases.lengths.min()]
    marks = np.zeros(len(numbers) + 2, np.int64)
    np.add.at(marks, edges[:, 0], 1)
    np.add.at(marks, edges[:, 1] + 1, -1)  # with the break that follows each run
    place = np.flatnonzero(np.cumsum(marks)[:len(numbers)])
    if not len(place):
        return (np.zeros(0, np.int64),) * 3
    found, at = PhraseIndex(numbers[place]).search(phrases.rows)
    word = place[at]
    text = np.searchsorted(starts, word, "right") - 1
    return text, word - starts[text], found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int):
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        block.append((row[0], bytes(row[1] or b"")))
        size += len(block[-1][1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep: list[str] | None = None,
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       block_bytes: int = 4 << 20) -> DataFrame:
    """Columns ``keep`` of ``docs`` (default: all) with the benchmark phrases each text holds.

    Adds ``n_words``; ``word_spans``, the merged runs of hit words (end
    exclusive); and ``items``, the ids (as text, sorted) of items with a phrase
    in the text. Null and wordless texts have no words, spans or items; neither
    do texts when the benchmark is empty. Items with a null id mark words but are
    not listed; repeated items count once. The benchmark is read in blocks of
    ``block_bytes`` of text, one pass over ``docs`` for each. What a pass finds is stored
    before the next one, so neither the driver nor a task ever holds more than one block.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("word_spans", SPAN),
              T.StructField("items", T.ArrayType(T.StringType()))]
    keep = keep if keep is not None else docs.columns

    def search(phrases: Phrases | None, again: bool):
        def work(part):
            words = [words_of(t) for t in text_bytes(part, text)]
            spans, items = [[] for _ in words], [set() for _ in words]
            if again:
                spans = [[(s["start"], s["end"]) for s in x] for x in part.column("word_spans").to_pylist()]
                items = [set(x) for x in part.column("items").to_pylist()]
            if phrases and len(phrases.rows):
                for t, w, p in zip(*(x.tolist() for x in _matches(words, phrases)), strict=True):
                    spans[t].append((w, w + int(phrases.lengths[p])))
                    items[t] |= phrases.items[p]
            return [[len(w) for w in words],
                    [[{"start": a, "end": b} for a, b in _merged(s)] for s in spans],
                    [sorted(i for i in x if i is not None) for x in items]]
        return work

    out, first = docs, True
    for block in _blocks(benchmark, item_id, item_text, block_bytes):
        out = out if first else stored(out, "contamination")
        out = append_columns(out, text, [*keep, text], fields, search(Phrases(block, window), not first),
                             () if first else ("word_spans", "items"))
        first = False
    if first:
        out = append_columns(out, text, [*keep, text], fields, search(None, False))
    new = [f.name for f in fields]
    return out.select(*[c for c in keep if c.lower() not in new], *new)
