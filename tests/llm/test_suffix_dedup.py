"""Removed bytes, against a count of every string of the texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from rows import documents, odd_texts, sentence

from shelfcast.llm.suffix_dedup import remove_repeated_bytes, repeated_spans, repeated_starts, suffix_array


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                covered[i:i + length] = True
        edges = np.flatnonzero(np.diff(covered.astype(int), prepend=0)).reshape(-1, 2).tolist()
        out.append(([tuple(e) for e in edges], bytes(b for b, c in zip(d, covered, strict=False) if not c)))
    return out


@pytest.mark.parametrize("length", [200, 60])
def test_removes_what_a_count_of_all_strings_removes(spark, length):
    rng = random.Random(7)
    shared = [sentence(rng, 60) for _ in range(5)]
    texts = odd_texts()
    texts += [f"{sentence(rng, 20)} {rng.choice(shared)[rng.randrange(90):]} é {rng.choice(shared)}" for _ in range(60)]
    got = {r.doc_id: ([(s.start, s.end) for s in r.removed_spans], bytes(r.kept_bytes))
           for r in remove_repeated_bytes(documents(spark, texts), length).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, length)


def test_a_frequent_passage_is_found_in_every_context(spark):
    rng = random.Random(9)
    passage = sentence(rng, 45)
    texts = [f"{sentence(rng, 25)} {passage} {sentence(rng, 25)}" for _ in range(1400)] + [passage]
    rows = {r.doc_id: r for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    got = [([(s.start, s.end) for s in rows[i].removed_spans], bytes(rows[i].kept_bytes)) for i in range(len(texts))]
    assert got == brute(texts, 200)


def test_parts_split_to_single_strings_give_the_same_bytes(spark):
    rng = random.Random(10)
    passage = sentence(rng, 60)
    texts = [f"{rng.choice('abc')} {passage[rng.randrange(9):]} {rng.choice('xyz')}{sentence(rng, 25)}" for _ in range(1300)] + odd_texts()

    def covered(crowded):
        out = [set() for _ in texts]
        for r in repeated_spans(documents(spark, texts), crowded=crowded).collect():
            out[r.doc].update(range(r.start, r.end))
        return out
    wanted = [{i for start, end in spans for i in range(start, end)} for spans, _ in brute(texts, 200)]
    assert covered(20) == wanted
    assert covered(1) == wanted


@pytest.mark.parametrize("text", [b"a", b"banana", b"aaaa", b"abaababaabaab" * 3, bytes(range(255, -1, -1)) * 2, b"mississippi" * 5 + b"zz"])
def test_suffixes_are_in_order(text):
    order = suffix_array(text, len(text)).tolist()
    assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_strings_never_cross_texts():
    assert not repeated_starts([b"abcdefgh", b"ijkl", b"abcdefg", b"hijkl"], 8).any()
    assert repeated_starts([b"abcdefghi", b"xbcdefghi"], 8).nonzero()[0].tolist() == [1, 10]


def test_empty_table_null_ids_and_clashing_columns(spark):
    docs = documents(spark)
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
    odd = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text", "1 AS mark", "2 AS doc", "3 AS first", "4 AS removed_spans")
    assert remove_repeated_bytes(odd).where("size(removed_spans) > 0").count() == 0
    assert remove_repeated_bytes(odd).columns == ["doc_id", "text", "mark", "doc", "first", "removed_spans", "kept_bytes"]
