"""Nearest neighbours from the sharded graph, against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm.ann import build_index, search_index
from shelfcast.llm.queries import nearest_embeddings


def exact(vectors: dict, queries, k):
    usable = {i: np.array(v, float) for i, v in vectors.items()
              if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(usable))
    rows = np.stack([usable[i] for i in ids])
    out = {}
    for q in queries:
        if q in usable:
            scores = rows @ usable[q]
            order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
            out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def recall(found, want):
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys()
    for q, rows in got.items():
        assert len(rows) == len(want[q]) and rows == sorted(rows, key=lambda x: (-x[1], x[0]))
    return sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) / sum(map(len, want.values()))


def test_recall_on_the_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    assert recall(nearest_embeddings(spark, root).collect(), exact(vectors, [i for i in vectors if i % 20 == 0], 20)) >= 0.95


def test_odd_vectors_copies_and_small_shards(spark):
    rng = np.random.default_rng(1)
    vectors = {i: (rng.normal(size=8) * rng.uniform(0.2, 3)).round(3).tolist() for i in range(600)}
    vectors |= {i: vectors[5] for i in range(600, 900)}
    vectors |= {900: None, 901: [0.0] * 8, 902: [1.0] * 7 + [None], 903: [float("nan")] + [1.0] * 7, 904: [float("inf")] * 8}
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], "vec_id long, embedding array<double>, shard int")
    queries = [*range(0, 40), *range(600, 610), *range(900, 905)]
    found = search_index(build_index(table, per_shard=150), table.where(table.vec_id.isin(queries)), 20, per_block=16)
    want = exact(vectors, queries, 20)
    assert recall(found.collect(), want) >= 0.95
    # Of three hundred copies, the smallest ids are returned, the query's own left out.
    assert [r.vec_id for r in found.where("query_id = 605").orderBy("rank").collect()][:2] == [i for i, _ in want[605]][:2]


@pytest.mark.parametrize("kind", ["random", "clustered", "uneven"])
def test_recall_holds_for_any_spread_of_vectors(spark, kind):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(4000, 32))
    if kind == "clustered":
        values = values * 0.1 + np.repeat(rng.normal(size=(8, 32)), 500, 0)
    if kind == "uneven":
        values *= np.exp2(rng.integers(-3, 3, (4000, 1)))
        values[7] *= 1e4
    vectors = dict(enumerate(values.tolist()))
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = search_index(build_index(table), table.where("vec_id % 20 = 0"), 20)
    assert recall(found.collect(), exact(vectors, range(0, 4000, 20), 20)) >= 0.93


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, -1.0])], "vec_id long, embedding array<float>")
    rows = search_index(build_index(table), table, 20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in rows] == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert search_index(build_index(table.limit(0)), table, 20).count() == 0
    assert search_index(build_index(table), table.limit(0), 20).count() == 0
