"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Fingerprints are compared exactly. Cutting 64 bits into ``radius + 2`` blocks
leaves at least two blocks equal in any pair within the radius, so a tile holds the
fingerprints that share two blocks and lie in neighbouring bands of population
count; counts further apart than the radius are never compared. Inside a tile,
numpy exclusive-or and bit counts find the links, and only a spanning set of them
leaves the task.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import append_columns, stored, text_bytes
from .components import connected

BLOCK = 1024


def _fingerprints(texts: list[bytes | None], words: int, seed: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    hashes, ends = [], []
    for text in texts:
        tokens = text.lower().split() if text else []  # bytes: only A-Z and ASCII white space
        if len(tokens) > words:
            shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
        else:
            shingles = [b" ".join(tokens)] if tokens else []
        hashes.extend(map(xxh64_intdigest, shingles, repeat(seed)))
        ends.append(len(hashes))
    ends = np.array(ends, np.int64)
    values = np.array(hashes, np.uint64)
    shingled = np.diff(ends, prepend=0)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(shingled)
    if len(some):
        starts = (ends - shingled)[some]
        for bit in range(64):
            ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), starts)
            out[some] |= (2 * ones.astype(np.int64) > shingled[some]).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42, keep: list[str] | None = None,
                 text: str = "text") -> DataFrame:
    """Columns ``keep`` (default: all) and ``simhash``, a signed 64-bit fingerprint.

    A text of fewer than ``words`` words is one shingle; one without words, or
    null, has fingerprint zero.
    """
    return append_columns(docs, text, docs.columns if keep is None else keep, [T.StructField("simhash", T.LongType())],
                          lambda part: [_fingerprints(text_bytes(part, text), words, seed)])


def _roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a tile, the position of the first one in its group."""
    label = np.arange(len(values))
    for i in range(0, len(values), BLOCK):
        for j in range(i, len(values), BLOCK):
            a, b = np.nonzero(np.bitwise_count(values[i:i + BLOCK, None] ^ values[None, j:j + BLOCK]) <= radius)
            a, b = a + i, b + j
            while True:
                least = np.minimum(label[a], label[b])
                if (label[a] == least).all() and (label[b] == least).all():
                    break
                np.minimum.at(label, label[a], least)
                np.minimum.at(label, label[b], least)
                # Labels must be first positions before the next overwrite, which would lose a link that goes through another label.
                while (label != label[label]).any():
                    label = label[label]
    return label


def _tile_links(radius: int):
    """Spanning links of tiles; rows come sorted by tile, which may span batches."""
    def links(tiles: np.ndarray, values: np.ndarray):
        cuts = np.flatnonzero(np.any(tiles[1:] != tiles[:-1], axis=1)) + 1
        bounds = np.concatenate([[0], cuts, [len(values)]])
        for i in np.flatnonzero(np.diff(bounds) > 1):
            group = values[bounds[i]:bounds[i + 1]]
            label = _roots(group, radius)
            linked = label != np.arange(len(group))
            if linked.any():
                yield group[linked], group[label[linked]]

    def run(batches):
        tiles, values = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)

        def out(upto):
            pairs = list(links(tiles[:upto], values[:upto])) if upto else []
            sides = [np.concatenate(x) if pairs else np.zeros(0, np.uint64) for x in (zip(*pairs, strict=True) if pairs else [[], []])]
            return pa.RecordBatch.from_arrays([pa.array(s.view(np.int64)) for s in sides], ["a", "b"])

        for batch in batches:
            tiles = np.concatenate([tiles, np.stack([batch.column("tile").to_numpy(), batch.column("blocks").to_numpy()], 1)])
            values = np.concatenate([values, batch.column("simhash").to_numpy().view(np.uint64)])
            whole = np.flatnonzero(np.any(tiles != tiles[-1], axis=1))  # the last tile may go on
            upto = int(whole[-1]) + 1 if len(whole) else 0
            yield out(upto)
            tiles, values = tiles[upto:], values[upto:]
        yield out(len(values))
    return run


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``simhash`` within ``radius`` bits of another.

    Any two values within the radius are joined by a path of links; not every such
    pair is returned.
    """
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = list(zip(edges, edges[1:], strict=False))
    shared = []
    for n, pair in enumerate(combinations(blocks, 2)):
        mask = sum(((1 << (end - start)) - 1) << start for start, end in pair)
        shared.append(F.struct(F.lit(n).alias("n"), F.col("simhash").bitwiseAND(
            F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("blocks")))
    # A band of radius + 1 counts and the one above it hold every pair within the radius.
    band = F.floor(F.bit_count("simhash") / (radius + 1)).cast("long")
    rows = (prints.select("simhash")
            .withColumn("band", F.explode(F.array(band, band + 1)))
            .withColumn("shared", F.explode(F.array(*shared)))
            .select((F.col("shared.n") * 100 + F.col("band")).alias("tile"), "shared.blocks", "simhash"))
    tiles = rows.repartition("tile", "blocks").sortWithinPartitions("tile", "blocks")
    return tiles.mapInArrow(_tile_links(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, seed: int = 42,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``.

    Documents are in one component if a chain of fingerprints, each within
    ``radius`` bits of the next, joins them; its id is the smallest document id in
    it. Equal texts share a fingerprint, so copies are compared once. Null, empty
    and wordless texts have fingerprint zero and are linked like any other.
    """
    prints = stored(fingerprints(docs.select(doc_id, text), words, seed, [doc_id], text), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min(doc_id).alias("least"))
    roots = connected(link_fingerprints(distinct, radius))
    grouped = distinct.join(roots.select(F.col("node").alias("simhash"), "root"), "simhash", "left")
    grouped = stored(grouped.withColumn("root", F.coalesce("root", "simhash")), "simhash-groups")
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.select("simhash", "root").join(least, "root"), "simhash").select(doc_id, "simhash", "component_id")
