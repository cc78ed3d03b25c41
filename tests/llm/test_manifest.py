"""Manifests against trees built level by level in plain Python. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from rows import DOCS

from shelfcast.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]):
    """The root, and for every leaf the digests beside its path."""
    nodes, beside, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % 16
            beside[leaf] += nodes[run:place] + nodes[place + 1:run + 16]
            at[leaf] = place // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


def expected(rows):
    def leaf(doc_id, text, lang, source, n_chars):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append((row[0] is not None, row[0] or 0, leaf(*row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[s])]) for s in order]
    root, above = tree([t[0] for t in trees])
    return sorted((doc[2], subroot, root, digest("".join(beside + last)))
                  for s, (subroot, steps), last in zip(order, trees, above, strict=True)
                  for doc, beside in zip(sorted(groups[s]), steps, strict=True))


def made_up_rows(n: int, hot: int):
    """One source with a third of all rows, small sources, nulls in every column and repeated rows."""
    rng = random.Random(n)
    rows = [(i, f"Text é {rng.randrange(99)}" * rng.randrange(4), rng.choice(["en", None]), "src", 5) for i in range(hot)]
    rows += [(hot + i, "more", None, rng.choice(["a", "é", "z", "Z", "", *map(str, range(12))]), None) for i in range(n - hot)]
    rows += [(None, None, None, None, None)] * 2 + [(7, None, "en", None, 1), (7, "x", "en", "src", 1), (7, "x", "en", "src", 1)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("n,hot,levels", [(900, 300, 2), (400, 256, 1), (9000, 4400, 3)])
def test_roots_and_witnesses(spark, monkeypatch, n, hot, levels):
    # Small blocks, so that a source has several levels of them.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** levels)
    rows = made_up_rows(n, hot)
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS tree", "2 AS place", "'x' AS root").repartition(4)
    found = manifest.build_manifest(docs, COLUMNS, keep=("doc_id", "tree", "place", "root"))
    assert found.columns == ["doc_id", "tree", "place", "leaf", "subroot", "root", "witness"]
    got = found.select("leaf", "subroot", "root", manifest.witness_digest().alias("proof"), manifest.folded_root("leaf").alias("again")).collect()
    assert all(r.again == r.root for r in got)
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == expected(rows)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", "s", 6) for i in range(40)], DOCS)
    docs = docs.withColumn("received", F.when(F.col("doc_id") == 3, F.lower("text")).otherwise(F.col("text")))
    docs = docs.withColumn("received", manifest.leaf_digest("doc_id", "source", "lang", "n_chars", "received"))
    found = manifest.build_manifest(docs, COLUMNS, keep=("doc_id", "received"))
    assert [r.doc_id for r in found.where(manifest.folded_root("received") != F.col("root")).collect()] == [3]


def test_single_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)], DOCS)
    row = manifest.build_manifest(docs, COLUMNS).first()
    assert row.leaf == row.subroot == row.root and row.witness == []
    assert manifest.build_manifest(docs.limit(0), COLUMNS).collect() == []
