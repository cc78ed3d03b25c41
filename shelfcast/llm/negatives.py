"""Hard negatives for contrastive training, from exact integer inner products.

Vectors become integers, and each is kept as bit planes: one byte holds one bit of
eight neighbouring components. For an anchor, the sums of all subsets of eight of its
components fill a table of 256 entries, so one lookup scores eight components of one
plane, and doubling the total before the next lower plane gives the exact product.

All vectors are scored against the anchors in blocks. Only a block of anchors travels
to the tasks, so the vectors are never shuffled by anchor.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .batches import stored

ANCHORS_AT_ONCE = 128
ROWS_AT_ONCE = 2048
PACKED = "id long, label long, anchor boolean, size int, planes int, packed binary"
FOUND = "anchor long, band int, id long, score long"
LOWEST, HIGHEST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def pack_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(planes, bytes) of integer rows: how many bits each needs, and its planes, lowest first.

    The highest plane holds the sign. Rows are padded with zeros to whole bytes.
    """
    size = np.max(np.where(values < 0, ~values, values), axis=1, initial=0)
    planes = np.searchsorted(1 << np.arange(63), size, "right") + 1
    return planes, np.stack([np.packbits((values >> plane & 1).astype(np.uint8), axis=1, bitorder="little")
                             for plane in range(planes.max(initial=1))], 1)


def unpack_planes(packed: np.ndarray, size: int) -> np.ndarray:
    """The integer rows of ``packed`` (rows, planes, bytes)."""
    weights = 1 << np.arange(packed.shape[1])
    weights[-1] *= -1
    return np.einsum("npd,p->nd", np.unpackbits(packed, axis=2, bitorder="little")[:, :, :size].astype(np.int64), weights)


def subset_sums(anchors: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """(groups, 256, anchors): for every byte, the sum of those of eight components whose bit is set."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype(dtype)
    groups = padded.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 1, len(anchors)), dtype)
    for bit in range(8):
        sums = np.concatenate([sums, sums + groups[:, bit:bit + 1]], 1)
    return sums


def scores(packed: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """(rows, anchors): inner products of packed rows with the anchors of ``sums``."""
    total = np.zeros((len(packed), sums.shape[2]), sums.dtype)
    looked_up = np.empty_like(total)
    for plane in reversed(range(packed.shape[1])):
        total *= -2 if plane == packed.shape[1] - 2 else 2  # the sign's plane counts negative
        for group, table in enumerate(sums):
            np.take(table, packed[:, plane, group], axis=0, out=looked_up, mode="clip")
            total += looked_up
    return total if packed.shape[1] > 1 else -total


class Best:
    """The first ``k`` rows of each slot by falling score, then rising id."""

    def __init__(self, low: np.ndarray, k: int):
        self.low, self.k = low.copy(), k  # no score below ``low`` can enter any more
        self.slots = self.ids = self.scores = np.empty(0, np.int64)

    def add(self, slots: np.ndarray, ids: np.ndarray, found: np.ndarray) -> None:
        slots, ids, found = (np.concatenate(both) for both in ((self.slots, slots), (self.ids, ids), (self.scores, found)))
        order = np.lexsort((ids, -found, slots))
        slots = slots[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        order, slots, place = (x[place < self.k] for x in (order, slots, place))
        self.slots, self.ids, self.scores = slots, ids[order], found[order]
        last = place == self.k - 1
        self.low[slots[last]] = self.scores[last]


class Anchors:
    """Up to ``ANCHORS_AT_ONCE`` anchors of one length, each with score bands to fill.

    ``low`` and ``high`` (anchors, bands) are the limits; a band with low > high is empty.
    """

    def __init__(self, numbers, ids, labels, values, low, high, k: int):
        self.numbers, self.ids, self.labels, self.values, self.high = numbers, ids, labels, values, high
        self.best = Best(low.ravel(), k)

    def meet(self, ids: np.ndarray, labels: np.ndarray, packed: np.ndarray, same_label: bool) -> None:
        """Score rows of the anchors' length and keep the best of each band."""
        largest = float(np.abs(self.values).sum(1).max()) * 2 ** packed.shape[1]
        sums = subset_sums(self.values, np.int32 if largest < 2 ** 31 else np.int64)
        bands = self.high.shape[1]
        for start in range(0, len(ids), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            found = scores(packed[part], sums)
            fits = (labels[part, None] == self.labels) == same_label
            fits &= ids[part, None] != self.ids
            limits = np.iinfo(found.dtype)
            low, high = (np.clip(x.reshape(-1, bands), limits.min, limits.max).astype(found.dtype) for x in (self.best.low, self.high))
            hits = [np.nonzero(fits & (found >= low[:, band]) & (found <= high[:, band])) for band in range(bands)]
            row, anchor = (np.concatenate(x) for x in zip(*hits, strict=True))
            if len(row):
                band = np.repeat(np.arange(bands), [len(r) for r, _ in hits])
                self.best.add(anchor * bands + band, ids[part][row], found[row, anchor].astype(np.int64))

    def rows(self) -> pa.RecordBatch:
        anchor, band = np.divmod(self.best.slots, self.high.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(self.numbers[anchor]), pa.array(band.astype(np.int32)),
                                           pa.array(self.best.ids), pa.array(self.best.scores)], ["anchor", "band", "id", "score"])


def _groups(rows: pa.RecordBatch | pa.Table, by: list[str]):
    """(key, rows, planes as one array) for the rows that agree on ``by``, which begins with size and planes."""
    keys = np.stack([rows.column(c).to_numpy() for c in by], 1)
    keys, group, counts = np.unique(keys, axis=0, return_inverse=True, return_counts=True)
    order = np.argsort(group, kind="stable")
    for key, places in zip(keys.tolist(), np.split(order, np.cumsum(counts)[:-1]), strict=True):
        some = rows.take(pa.array(places))
        packed = np.frombuffer(b"".join(some.column("packed").to_pylist()), np.uint8)
        yield key, some, packed.reshape(len(places), key[1], -(-key[0] // 8))


def _first(packed: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of every anchor and band, over all of ``packed``."""
    sent = packed.sparkSession.sparkContext.broadcast((anchors, low, high))

    by = ["size", "planes", "label"] if same_label else ["size", "planes"]

    def search(batches):
        anchors, low, high = sent.value
        met = defaultdict(list)  # by length, and by label where that must agree
        for key, rows, planes in _groups(anchors.append_column("row", pa.array(np.arange(len(anchors)))), by) if len(anchors) else ():
            number, ids, labels, row = (rows.column(c).to_numpy() for c in ("number", "id", "label", "row"))
            values = unpack_planes(planes, key[0])
            for start in range(0, len(values), ANCHORS_AT_ONCE):
                part = slice(start, start + ANCHORS_AT_ONCE)
                met[key[0], *key[2:]].append(
                    Anchors(number[part], ids[part], labels[part], values[part], low[row[part]], high[row[part]], k))
        for batch in batches:
            for key, rows, planes in _groups(batch, by) if batch.num_rows else ():
                for some in met.get((key[0], *key[2:]), ()):
                    some.meet(rows.column("id").to_numpy(), rows.column("label").to_numpy(), planes, same_label)
        for some in chain.from_iterable(met.values()):
            yield some.rows()

    order = W.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return (packed.select("id", "label", "size", "planes", "packed").mapInArrow(search, FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def packed_vectors(vectors: DataFrame, scale: float, anchors: str, vec_id: str, vector: str, label: str) -> DataFrame:
    """Usable vectors as bit planes of floor(scale * x), with their label and whether they are anchors."""
    source = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                            F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"),
                            F.col(vector).alias("vector")).dropna()

    def pack(batches):
        for batch in batches:
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy()
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                values = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                values = np.floor(values.reshape(rows.num_rows, size) * scale)
                usable = (np.abs(values) < 2.0 ** 62).all(1)  # false for NaN, as which null components read
                rows = rows.filter(pa.array(usable))
                planes, packed = pack_planes(values[usable].astype(np.int64))
                bytes_ = [p[:n].tobytes() for p, n in zip(packed, planes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array(np.full(len(planes), size, np.int32)), pa.array(planes.astype(np.int32)),
                     pa.array(bytes_, pa.binary())], ["id", "label", "anchor", "size", "planes", "packed"])

    return source.mapInArrow(pack, PACKED)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), scale: float = 256, per_block: int = 1 << 16,
                   per_task: int = 1 << 20, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    ``anchors`` is a condition on ``vectors``, such as ``"vec_id % 100 = 0"``. Positives are
    the first rows of the anchor's label; negatives are the first rows of other labels whose
    score lies between ``percent`` of the positive's. Scores are inner products of
    floor(scale * x) as 64-bit integers; higher ones come first, ties by smaller id.

    Rows with a null id, label or vector, or a component that is null, not finite or beyond 62
    bits once scaled, take no part. An
    anchor meets vectors of its own length only, and never a row with its own id. Repeated
    rows count as rows of their own. ``per_block`` bounds the anchors held by the driver
    and each task at a time.
    """
    spark = vectors.sparkSession
    packed = stored(packed_vectors(vectors, scale, anchors, vec_id, vector, label), "bit-planes")
    count, n_anchors = packed.agg(F.count("*"), F.count_if("anchor")).first()
    # Scoring is far more work than reading, so small tables are dealt to all cores too.
    packed = stored(packed.repartition(max(spark.sparkContext.defaultParallelism, math.ceil(count / per_task))), "bit-planes")
    blocks = max(1, math.ceil(n_anchors / per_block))
    numbered = packed.where("anchor").withColumn("number", F.monotonically_increasing_id())
    numbered = stored(numbered.withColumn("block", F.col("number") % blocks), "anchors")
    mined = None
    for block in range(blocks):
        some = (numbered.where(F.col("block") == block).select("number", "id", "label", "size", "planes", "packed")
                .toArrow().sort_by("number"))
        every = np.full((some.num_rows, 1), HIGHEST)
        near = stored(_first(packed, some, -every, every, positives, same_label=True), "positives")
        near = near.select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        low, high = np.full((2, some.num_rows, positives), HIGHEST)
        high[:] = LOWEST  # no band where positives are too few
        found = near.select("anchor", "rank", "positive_score").toArrow()  # at most ``positives`` for each anchor of the block
        number, rank, score = (c.to_numpy() for c in found.columns)
        place = np.searchsorted(some.column("number").to_numpy(), number), rank - 1
        hundreds, units = np.divmod(score, 100)  # in two parts, so that no product overflows
        low[place] = percent[0] * hundreds - (-percent[0] * units // 100)
        high[place] = percent[1] * hundreds + percent[1] * units // 100
        far = _first(packed, some, low, high, negatives, same_label=False)
        ids = numbered.select(F.col("number").alias("anchor"), F.col("id").alias("anchor_id"))
        part = (far.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
                .join(near.select("anchor", (F.col("rank") - 1).alias("band"), "positive_id", "positive_score"), ["anchor", "band"])
                .join(ids, "anchor")
                .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
        part = stored(part, "negatives")
        mined = part if mined is None else mined.unionAll(part)
    return mined
