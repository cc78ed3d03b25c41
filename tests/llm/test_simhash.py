"""Fingerprints and their groups, against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from rows import documents, odd_texts, sentence
from xxhash import xxh64_intdigest

from shelfcast.llm import simhash
from shelfcast.llm.components import connected
from shelfcast.llm.simhash import link_fingerprints, near_duplicates


def fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius=2):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(values))]


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(6):
        words = sentence(rng, 400).split()
        for _ in range(5):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    got = {r.doc_id: (r.simhash % 2 ** 64, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    values = [fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == values
    assert [got[i][1] for i in range(len(texts))] == components(values)


def test_links_join_all_values_within_the_radius(spark):
    rng = random.Random(4)
    values = [0, 2 ** 64 - 1]
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(12):  # chains that drift away from their start
            values.append(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    values = sorted(set(values))
    signed = [(v - 2 ** 64 if v >> 63 else v,) for v in values]
    links = link_fingerprints(spark.createDataFrame(signed, "simhash long"))
    group = {r.node % 2 ** 64: r.root % 2 ** 64 for r in connected(links).collect()}
    want = components(values)
    pairs = {(want[i], group.get(v, v)) for i, v in enumerate(values)}
    assert len(pairs) == len(set(want)) == len({b for _, b in pairs}) < len(values)


def test_empty_and_clashing_columns(spark):
    docs = documents(spark).selectExpr("*", "1 AS simhash", "2 AS root", "3 AS component_id")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(docs).count() == docs.count()


def test_a_tile_of_many_blocks_keeps_every_link(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    chain, alone = [2 ** n - 1 for n in range(9)], [3 << n for n in range(20, 28, 2)]
    order = [chain[8], chain[0], chain[3], chain[5], chain[2], alone[0], chain[6], alone[1], alone[2], chain[4], chain[1], alone[3], chain[7]]
    assert simhash._roots(np.array(order, np.uint64), 1).tolist() == components(order, 1)
    rng = random.Random(6)
    chain = [2 ** n - 1 for n in range(64)]
    for _ in range(200):
        rng.shuffle(chain)
        assert simhash._roots(np.array(chain, np.uint64), 1).tolist() == components(chain, 1)
