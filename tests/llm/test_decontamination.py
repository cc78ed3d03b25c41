"""Benchmark phrases found in documents, against a search of every position."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from rows import documents, odd_texts, sentence

from shelfcast.llm.decontamination import PhraseIndex, find_contamination

ITEMS = "item_id long, text string"


def words(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute(texts, items, window=10):
    out = {}
    for doc, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            for k in range(max(1, len(w) - window + 1) if w else 0):
                part = w[k:k + window]
                for i in range(len(own) - len(part) + 1):
                    if own[i:i + len(part)] == part:
                        hit |= set(range(i, i + len(part)))
                        ids.add(item)
        out[doc] = (len(own), sorted(hit), sorted(str(i) for i in ids if i is not None))
    return out


def found(df):
    return {r.doc_id: (r.n_words, [i for s in r.word_spans for i in range(s.start, s.end)], r["items"]) for r in df.collect()}


def cases():
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randrange(3, 40), 60)) for i in range(12)]
    items += [(3, items[3][1]), (None, sentence(rng, 15)), (20, None), (21, "--"), (22, "Étude du café"), (23, items[5][1])]
    texts = odd_texts()[:19]
    for _ in range(40):
        text = sentence(rng, rng.randrange(0, 60), 60)
        item = items[rng.randrange(12)][1].split()
        cut = rng.randrange(len(item))
        texts.append(f"{text}, {'; '.join(item[cut:]).upper()}! {text}")
    return texts + ["une Étude-du café", items[0][1], items[0][1]], items


def test_matches_a_search_of_every_position(spark):
    texts, items = cases()
    got = found(find_contamination(documents(spark, texts), spark.createDataFrame(items, ITEMS)))
    assert got == brute(texts, items)
    assert sum(bool(x[1]) for x in got.values()) > 20


def test_a_benchmark_read_in_blocks_gives_the_same(spark):
    texts, items = cases()
    got = find_contamination(documents(spark, texts), spark.createDataFrame(items, ITEMS), keep=["doc_id"], block_bytes=200)
    assert found(got) == brute(texts, items)


def test_empty_tables_and_clashing_columns(spark):
    texts, items = cases()
    empty = spark.createDataFrame([], ITEMS)
    docs = documents(spark, texts)
    assert all(not r.word_spans and not r["items"] for r in find_contamination(docs, empty).collect())
    assert find_contamination(docs.limit(0), spark.createDataFrame(items, ITEMS)).count() == 0
    clash = docs.selectExpr("*", "'x' AS items", "1 AS word_spans", "2 AS item_id")
    got = find_contamination(clash, spark.createDataFrame(items, ITEMS))
    assert sorted(got.columns) == sorted([*docs.columns, "item_id", "n_words", "word_spans", "items"])
    assert found(got) == brute(texts, items)


@pytest.mark.parametrize("symbols", [[1], [1, 1, 1, 1, 1], [3, 1, 2, 3, 1, 2, 3, 1], list(np.random.default_rng(3).integers(1, 5, 300))])
def test_index_finds_every_start(symbols):
    index = PhraseIndex(np.array(symbols), every=3)
    phrases = [(0, 1), (1, 2), (3, 1), (9, 1), (1, 1)]
    found, at = index.search(np.array(phrases))
    want = [(p, i) for p, phrase in enumerate(phrases) for i in range(len(symbols))
            if (w := [x for x in phrase if x]) == list(symbols[i:i + len(w)])]
    assert sorted(zip(found.tolist(), at.tolist(), strict=True)) == want
