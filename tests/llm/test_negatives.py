"""Mined negatives against a comparison of every anchor with every row. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm.negatives import hard_negatives, pack_planes, scores, subset_sums, unpack_planes

COLUMNS = "vec_id long, embedding array<float>, label int"


def exact(rows, anchors, k=5):
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows
              if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    out = []
    for a, vector, label in usable:
        if anchors(a):
            near = sorted((-int(vector @ v), i, other) for i, v, other in usable if len(v) == len(vector) and i != a)
            for score, positive, _ in [x for x in near if x[2] == label][:k]:
                fits = [x for x in near if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:k]
                out += [(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_lookups_give_exact_products():
    rng = np.random.default_rng(1)
    for size, limit in ((1, 1), (8, 2), (64, 150), (13, 2 ** 40)):
        rows, anchors = rng.integers(-limit, limit, (50, size)), rng.integers(-99, 99, (7, size))
        planes, packed = pack_planes(rows)
        assert (unpack_planes(packed, size) == rows).all() and planes.max() == packed.shape[1]
        assert (scores(packed, subset_sums(anchors)) == rows @ anchors.T).all()


def made_up_vectors(seed=3):
    """Clusters, one label with a third of all rows, copies, odd components and rows of another length."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20) * 0.7).astype(np.float32).tolist(), int(rng.integers(0, 4)) if i % 3 else 9)
            for i in range(900)]
    rows += [(1000 + i, rows[20][1], i % 2) for i in range(300)]
    rows += [(2000, None, 1), (2020, [0.0] * 20, 1), (2040, [None] + [1.0] * 19, 1), (2060, [float("nan")] * 20, 1),
             (2080, [float("inf")] * 20, 1), (None, rows[0][1], 1), (2100, rows[0][1], None), (2120, [], 1), (2140, [1.0, 2.0], 1),
             (2141, [1.0, 2.0], 1), (2142, [1.0, 1.9], 2), (2160, [9e5] * 20, 2), (2161, [8.9e5] * 20, 3), (2162, [9e5] * 20, 2)]
    return rows


@pytest.mark.parametrize("per_block", [20, 1 << 16])
def test_every_anchor_gets_its_negatives(spark, per_block):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS anchor", "2 AS rank", "3 AS packed").repartition(5)
    got = hard_negatives(table, "vec_id % 20 = 0", per_block=per_block)
    assert sorted(map(tuple, got.collect())) == exact(rows, lambda i: i % 20 == 0)


def test_empty_tables_and_repeated_rows(spark):
    assert hard_negatives(spark.createDataFrame([], COLUMNS), "vec_id = 1").collect() == []
    rows = [(1, [1.0], 1), (2, [1.0], 1), (3, [0.9], 2), (3, [0.9], 2)]
    got = hard_negatives(spark.createDataFrame(rows, COLUMNS), "vec_id = 1").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536, 58880), (1, 2, 2, 3, 65536, 58880)]
