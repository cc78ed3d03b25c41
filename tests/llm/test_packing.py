"""Packed pieces put back together give every document's ids, without padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from rows import documents, odd_texts
from tokenizers import Tokenizer

from shelfcast.llm.packing import Windows, WordCoder, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, size):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(texts)}
    docs, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length > 0 and zlib.crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        docs[r.doc_id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    assert docs.keys() == ids.keys()
    for parts, total in [*((docs[i], len(ids[i])) for i in ids), *((w, None) for w in windows.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == total if total else end <= size and end & (end - 1) == 0


def test_every_id_lies_in_one_piece_and_no_window_needs_padding(spark):
    texts = odd_texts()
    for size in (64, 4096):
        check(pack(documents(spark, texts), size=size).collect(), texts, size)


def test_empty_table_and_extra_columns(spark):
    docs = documents(spark).selectExpr("*", "1 AS start", "2 AS offset")
    assert pack(docs.limit(0)).count() == 0
    assert pack(docs).columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def test_a_piece_goes_where_the_squares_grow_least():
    rng, size = np.random.default_rng(2), 24
    windows = Windows(size)
    for length in rng.integers(1, size + 1, 400).tolist():
        before = windows.count.copy()
        costs = {}
        for level in [0, *np.flatnonzero(before).tolist()]:
            if level + length <= size:
                after = before.copy()
                after[level] -= level > 0
                after[level + length] += level + length < size
                costs[level] = int((after ** 2).sum())
        windows.place(("x", 0, b"", 0), length)
        assert int((windows.count ** 2).sum()) == min(costs.values())


def test_words_met_again_outlive_a_full_memory(monkeypatch):
    coder, learnt = WordCoder(VOCABULARY, limit=1), []
    learn = coder._learn
    monkeypatch.setattr(coder, "_learn", lambda new: learnt.append(new) or learn(new))
    texts = ["shelf stock", "stock order", "stock crate"]
    found = [coder.encode([text])[0] for text in texts]
    assert learnt == [{"shelf", "stock"}, {"order"}, {"crate"}]
    assert coder.known.keys() == {"stock", "crate"}
    assert found == [WordCoder(VOCABULARY).encode([text])[0] for text in texts]
