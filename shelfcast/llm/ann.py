"""Approximate nearest neighbours by inner product over sharded graphs.

Each shard links its vectors in a directed graph. A vector's candidates come from
greedy searches of the graph so far; pruning then drops a candidate that is closer,
by a relaxed factor, to a neighbour already kept, so the kept edges point in diverse
directions. A query walks every shard's graph with a beam, and the shards' best are
merged. Inner products become distances by one added coordinate that gives all
vectors of a shard the same length. Shards hold vectors whose lengths differ at most by a
factor of two, so that short ones stay apart beside long ones. Scores are computed from the
original vectors.
"""

from __future__ import annotations

import io
import math
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from .batches import stored

BLOCK = 1024


class Graph:
    """The pruned graph of one shard's points (rows of equal length)."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.points, self.edges = points, edges
        self.norms = np.einsum("nd,nd->n", points, points)
        self.entry = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int, relax: float, seed: int = 7) -> Graph:
        rng = np.random.default_rng(seed)
        n = len(points)
        graph = cls(points, rng.integers(0, n, (n, min(degree, n))).astype(np.int32))
        order = rng.permutation(n)
        for start in range(0, n, 2 * BLOCK):
            graph._insert(order[start:start + 2 * BLOCK], beam, relax)
        return graph

    def _insert(self, nodes: np.ndarray, beam: int, relax: float) -> None:
        near, _ = self.search(self.points[nodes], beam)
        self._prune(nodes, np.concatenate([near, self.edges[nodes]], 1), relax)
        # Link back, then prune the nodes that were linked to.
        source = np.repeat(nodes, self.edges.shape[1])
        target = self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        # A node takes in its new links in rounds of three times its degree, until all have been considered.
        width = 3 * self.edges.shape[1]
        for first in range(0, int(place.max(initial=-1)) + 1, width):
            now = (place >= first) & (place < first + width)
            changed, row = np.unique(target[now], return_inverse=True)
            back = np.full((len(changed), int(place[now].max()) - first + 1), -1, np.int32)
            back[row, place[now] - first] = source[now]
            for start in range(0, len(changed), BLOCK):
                part = slice(start, start + BLOCK)
                self._prune(changed[part], np.concatenate([self.edges[changed[part]], back[part]], 1), relax)

    def _prune(self, nodes: np.ndarray, found: np.ndarray, relax: float) -> None:
        found = np.sort(found, 1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[found == nodes[:, None]] = -1
        others = self.points[found]
        far = ((others - self.points[nodes][:, None]) ** 2).sum(2)
        far[found < 0] = np.inf
        order = np.argsort(far, 1)
        found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
        others = np.take_along_axis(others, order[:, :, None], 1)
        norms = np.einsum("bkd,bkd->bk", others, others)
        rows = np.arange(len(nodes))
        edges = np.full((len(nodes), self.edges.shape[1]), -1, np.int32)
        for i in range(edges.shape[1]):
            best = np.argmin(far, 1)
            alive = np.isfinite(far[rows, best])
            if not alive.any():
                break
            edges[alive, i] = found[rows[alive], best[alive]]
            apart = norms + norms[rows, best][:, None] - 2 * np.matmul(others, others[rows, best][:, :, None])[:, :, 0]
            far[relax ** 2 * apart <= far] = np.inf
            far[rows, best] = np.inf
        self.edges[nodes] = edges

    def search(self, queries: np.ndarray, beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points met from the entry, nearest first; -1 fills up."""
        count = len(queries)
        ids = np.full((count, beam), -1, np.int32)
        far = np.full((count, beam), np.inf, np.float32)
        open_ = np.zeros((count, beam), bool)
        seen = np.zeros((count, len(self.points)), bool)
        ids[:, 0], open_[:, 0], seen[:, self.entry] = self.entry, True, True
        far[:, 0] = self.norms[self.entry] - 2 * queries @ self.points[self.entry]
        live = np.arange(count)
        while len(live):
            rank = np.cumsum(open_[live], 1)
            chosen = open_[live] & (rank <= at_once)
            nodes = np.full((len(live), at_once), -1, np.int32)
            row, place = np.nonzero(chosen)
            nodes[row, rank[row, place] - 1] = ids[live[row], place]
            open_[live] &= ~chosen
            new = np.where(nodes[:, :, None] >= 0, self.edges[nodes], -1).reshape(len(live), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[live[:, None], new]] = -1
            row, place = np.nonzero(new >= 0)
            seen[live[row], new[row, place]] = True
            apart = self.norms[new] - 2 * np.matmul(self.points[new], queries[live][:, :, None])[:, :, 0]
            apart[new < 0] = np.inf
            all_far = np.concatenate([far[live], apart], 1)
            best = np.argsort(all_far, 1, kind="stable")[:, :beam]
            far[live] = np.take_along_axis(all_far, best, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], new], 1), best, 1)
            fresh = np.concatenate([open_[live], new >= 0], 1)
            open_[live] = np.take_along_axis(fresh, best, 1)
            live = live[open_[live].any(1)]
        return ids, far


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector of doubles) of vectors that are finite and not zero."""
    values = F.transform(vector, lambda x: x.cast("double") + 0.0)  # minus zero becomes zero
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(vec_id).cast("long").alias("id"), values.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(finite & F.exists("vector", lambda x: x != 0)))


def build_index(vectors: DataFrame, per_shard: int = 8192, degree: int = 32, beam: int = 64, relax: float = 1.2,
                members: int = 21, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per shard: its number and its graph, vectors and ids in one binary.

    Null and zero vectors and those with a null or non-finite component are left out, as
    are rows without an id and vectors whose length is not the most common one. Equal
    vectors are one point that lists its ``members`` smallest ids: as ties go to smaller ids, no
    search for fewer neighbours can return another. Shards hold about ``per_shard``
    points of similar length, so building one is bounded however many there are.
    """
    rows = _usable(vectors, vec_id, vector)
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == F.lit(length))
    least = F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, members)
    # Copies of one vector are first thinned out in 64 parts.
    points = (rows.groupBy("vector", (F.xxhash64("id") % 64).alias("part"))
              .agg(F.slice(F.array_sort(F.collect_list("id")), 1, members).alias("ids"))
              .groupBy("vector").agg(least.alias("ids")))
    points = stored(points, "ann-points")
    # Lengths fall into at most about 2,100 powers of two.
    largest = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate(F.transform("vector", lambda x: x / largest), F.lit(0.0), lambda total, x: total + x * x)
    points = points.withColumn("power", F.floor(F.log2(largest) + F.log2(squares) / 2).cast("int"))
    sizes = {r.power: math.ceil(r.n / per_shard) for r in points.groupBy("power").agg(F.count("*").alias("n")).collect()}
    first = dict(zip(sizes, accumulate(sizes.values(), initial=0)))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda ids: ids.map(lambda x: x[0]))
        exact = np.stack(rows["vector"].to_numpy())
        scaled = exact / np.abs(exact).max()
        squares = (scaled ** 2).sum(1)
        points = np.column_stack([scaled, np.sqrt(np.maximum(squares.max() - squares, 0))])
        points = (points / np.sqrt(squares.max())).astype(np.float32)
        file = io.BytesIO()
        np.savez(file, exact=exact, points=points, edges=Graph.build(points, degree, beam, relax).edges,
                 ids=np.array(list(chain.from_iterable(rows["ids"])), np.int64), counts=rows["ids"].map(len).to_numpy())
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "graph": [file.getvalue()]})

    def of_power(numbers: dict[int, int]):
        return F.create_map(*[F.lit(x) for item in numbers.items() for x in item])[F.col("power")] if numbers else F.lit(1)
    sharded = points.withColumn("shard", (of_power(first) + F.pmod(F.xxhash64("vector"), of_power(sizes))).cast("long"))
    return stored(sharded.groupBy("shard").applyInPandas(build, "shard long, graph binary"), "ann-index")


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = 320, per_block: int = 2048,
                 vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest others found for each query.

    Queries meet every shard in blocks of about ``per_block``, so a task holds one
    shard and one block. Ties go to the smaller id. Unusable queries (see
    ``build_index``) return nothing; with fewer than ``k`` others, all are returned.
    """
    asked = stored(_usable(queries, vec_id, vector), "ann-queries")
    blocks = max(1, math.ceil(asked.count() / per_block))
    shards = [r.shard for r in index.select("shard").collect()]  # one number per shard
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                           T.StructField("score", T.DoubleType())])

    def search(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = []
        for blob in index["graph"]:
            with np.load(io.BytesIO(blob)) as parts:
                exact, ids, counts = parts["exact"], parts["ids"], parts["counts"]
                graph = Graph(parts["points"], parts["edges"])
            starts = np.cumsum(counts) - counts
            fit = asked[asked["vector"].map(len) == exact.shape[1]]
            for at in range(0, len(fit), BLOCK):
                part = fit.iloc[at:at + BLOCK]
                wanted = np.stack(part["vector"].to_numpy())
                scaled = wanted / np.abs(wanted).max(1, keepdims=True)
                scaled = np.column_stack([scaled / np.sqrt((scaled ** 2).sum(1, keepdims=True)), np.zeros(len(wanted))])
                near, _ = graph.search(scaled.astype(np.float32), max(beam, k + 1))
                for query, one, found in zip(part["id"], wanted, near, strict=True):
                    found = found[found >= 0]
                    scores = exact[found] @ one
                    many = counts[found]
                    owner = np.repeat(np.arange(len(found)), many)
                    member = ids[np.repeat(starts[found] - np.cumsum(many) + many, many) + np.arange(len(owner))]
                    best = np.lexsort((member, -scores[owner]))
                    best = best[member[best] != query][:k]
                    out.append((np.full(len(best), query), member[best], scores[owner][best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(schema.names, columns, strict=True)))

    left = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
            .withColumn("shard", F.explode(F.lit(shards or [0]).cast("array<long>"))))
    right = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, schema)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
