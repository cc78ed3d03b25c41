"""A Merkle manifest of a table: one digest for all rows, and a witness for each.

Rows are the leaves of one tree for each group, and the groups' roots are the leaves of
the last tree. A tree joins 16 neighbouring digests at a time. Digests are appended in
order; every append starts an empty witness, and whenever a run of 16 is complete, the
witnesses of all leaves below it gain the digests beside their own. Tasks append
aligned blocks of 4,096 leaves; the blocks' roots are then appended in the same way, and
their witnesses extend those of their leaves. So neither a large group nor a large table
is ever held by one task.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from ..functions.joins import join_null_safe
from .batches import stored

ARITY = 16
LEVELS = 3
BLOCK = ARITY ** LEVELS
STEP = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
WITNESS = T.ArrayType(STEP)
ARROW_WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


class OpenTree:
    """Appended digests, the runs still open at each level, and every leaf's witness so far."""

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(LEVELS + 1)]

    def append(self, digest: str) -> None:
        self._join(0, digest, len(self.witnesses))
        self.witnesses.append([])
        for level in range(LEVELS):
            if len(self.open[level]) < ARITY:
                break
            self._complete(level)

    def close(self, levels: int) -> str:
        """Complete the open runs of the lowest ``levels``; returns the root they lead to."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]

    def _join(self, level: int, digest: str, first_leaf: int) -> None:
        self.open[level].append((digest, first_leaf))

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        joined = "".join(digest for digest, _ in run)
        starts = [*(leaf for _, leaf in run), len(self.witnesses)]
        for place, (start, end) in enumerate(pairwise(starts)):
            step = joined[:64 * place], joined[64 * place + 64:]
            for leaf in range(start, end):
                self.witnesses[leaf].append(step)
        self._join(level + 1, hashlib.sha256(joined.encode()).hexdigest(), starts[0])


def _grown(rows: pa.Table) -> tuple[pa.Table, OpenTree, str]:
    """The rows of one block in order, their tree, and its root."""
    rows = rows.sort_by("place")
    tree = OpenTree()
    for digest in rows.column("digest").to_pylist():
        tree.append(digest)
    left, levels = rows.column("total")[0].as_py(), 0
    while left > 1 and levels < LEVELS:
        left, levels = -(-left // ARITY), levels + 1
    return rows, tree, tree.close(levels)


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place in its tree by ``order``, from 0, and the tree's total of nodes.

    Nodes are dealt to tasks by ranges of tree and order, so a large tree is sorted by many.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumns({"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()}), "manifest-order")
    runs = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (join_null_safe(ranged, runs, ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _roots(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes``, itself a leaf of the tree above."""
    schema = T.StructType([nodes.schema["tree"], *(T.StructField(c, T.LongType()) for c in ("place", "total")),
                           T.StructField("digest", T.StringType())])

    def grow(rows: pa.Table) -> pa.Table:
        _, _, root = _grown(rows)
        first = rows.slice(0, 1)
        return pa.table({"tree": first.column("tree"), "place": [first.column("place")[0].as_py() // BLOCK],
                         "total": [-(-first.column("total")[0].as_py() // BLOCK)], "digest": [root]})

    return nodes.select("tree", "place", "total", "digest").groupBy("tree", _block()).applyInArrow(grow, schema)


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the witness up to the root, from ``above``: the same for each node's block.

    The other columns of ``above`` are handed down to the nodes.
    """
    given = [c for c in above.columns if c not in ("tree", "place", "witness")]
    schema = T.StructType([*nodes.schema, *(above.schema[c] for c in given), T.StructField("witness", WITNESS)])

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree, _ = _grown(rows)
        rest = [(step["left"], step["right"]) for step in above.column("witness")[0].as_py()]
        for column in given:
            rows = rows.append_column(column, pa.array([above.column(column)[0].as_py()] * len(rows), pa.string()))
        return rows.append_column("witness", pa.array([own + rest for own in tree.witnesses], ARROW_WITNESS))

    return (nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", F.col("place").alias("block")))
            .applyInArrow(extend, schema))


def _to_the_root(nodes: DataFrame) -> DataFrame:
    """(tree, place, root, witness) for every block of ``nodes``."""
    blocks = stored(_roots(nodes), "manifest-blocks")
    if (blocks.agg(F.max("total")).first()[0] or 1) == 1:
        return blocks.select("tree", "place", F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))
    return _extended(blocks, _to_the_root(blocks)).select("tree", "place", "root", "witness")


def leaf_digest(*columns: str) -> Column:
    """SHA-256 in hex of a row: each value as its length in UTF-8 bytes, a colon and the value; null as ``-``."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: str, witness: str = "witness") -> Column:
    """The root that follows from a leaf's digest and its witness."""
    return F.aggregate(witness, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def witness_digest(witness: str = "witness") -> Column:
    """SHA-256 in hex of all digests of a witness, from the leaf's own run up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def build_manifest(rows: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, then ``leaf``, ``subroot``, ``root`` and ``witness`` of every row.

    ``leaf`` is the digest of ``columns``. Within each ``group`` (null is one), leaves stand by
    ``order``, nulls first and ties by digest; ``subroot`` is the root of the group's tree. Groups
    stand by their value, null first and texts by their bytes, in the tree of ``root``. A single
    node is its own root. ``witness`` holds, level by level, the digests to the left and right of the
    leaf's ancestor in its run of up to 16. Repeated rows are leaves of their own; an empty table
    gives no rows. A kept column named like a new one is replaced.
    """
    keep = [c for c in keep if c.lower() not in ("leaf", "subroot", "root", "witness")]
    kept = F.struct(*keep) if keep else F.lit(None).cast("string")
    # Only digests and kept columns are sorted, never the rows themselves.
    leaves = stored(rows.select(F.col(group).alias("tree"), F.col(order).alias("key"), leaf_digest(*columns).alias("digest"),
                                kept.alias("kept")), "manifest-leaves")
    leaves = stored(_numbered(leaves, ["key", "digest"]).drop("key"), "manifest-leaves")
    within = stored(_to_the_root(leaves).withColumnRenamed("root", "subroot"), "manifest-groups")
    groups = within.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    groups = _numbered(groups, ["group"])
    groups = _extended(groups, _to_the_root(groups)).select(F.col("group").alias("tree"), "root", F.col("witness").alias("last_steps"))
    above = join_null_safe(within, groups, ["tree"]).select(
        "tree", "place", "subroot", "root", F.concat("witness", "last_steps").alias("witness"))
    found = _extended(leaves, above)
    return found.select(*[F.col("kept")[c].alias(c) for c in keep], F.col("digest").alias("leaf"), "subroot", "root", "witness")
