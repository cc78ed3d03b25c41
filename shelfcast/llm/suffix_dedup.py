"""Removing every stretch of bytes that also stands elsewhere in the corpus.

A string of ``length`` bytes is repeated if it starts at two places. Each start is
assigned to an anchor, the place of the least hash of ``GRAM`` bytes inside the string,
so equal strings have equal anchors, and starts that share one form a short segment.
Segments whose anchor hash is unique hold no repeated string. Equal segments repeat
throughout. The different segments of one anchor hash go into a suffix array, sorted in
two stages: suffixes smaller than their successor are sorted directly, all others are
induced by scanning the buckets of first bytes. Neighbours whose common prefix is long
enough are the repeated strings.

A frequent anchor is split into parts that share more bytes. A part that is still crowded,
as at the edges of a passage that a large share of the corpus holds, is split down to single
strings, which Spark counts before the shuffle. So no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import append_columns, stored, text_bytes, text_slices

GRAM = 32
SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20  # text sorted at once
STEP = 24  # starts in a part of a split segment
CROWDED = 4096  # segments of one part that are sorted together at most
HASHES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = np.uint64(0xFFFFFFFF)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place, from hashes of half the size."""
    hashes, size = HASHES[text], 1
    while size < GRAM:
        hashes = hashes[:-size] * HASHES[size] + (hashes[size:] ^ (hashes[size:] >> np.uint64(29)))
        size *= 2
    return (hashes ^ (hashes >> np.uint64(32))) * HASHES[0]


def _segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text number, first start, starts, anchor, anchor hash, content hash) of all segments."""
    from xxhash import xxh3_64_intdigest

    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    if len(joined) < length:
        return (np.zeros(0, np.int64),) * 6
    hashes = _gram_hashes(np.frombuffer(joined, np.uint8))
    # Least hash first, the last place among equals.
    least = (hashes & ~PLACE) | (PLACE - np.arange(len(hashes), dtype=np.uint64))
    window, size = length - GRAM + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if window > size:
        least = np.minimum(least[:size - window], least[window - size:])
    anchors = (PLACE - (least & PLACE)).astype(np.int64)
    # Starts whose string ends in the same text.
    marks = np.zeros(len(anchors) + 1, np.int8)
    sizes = np.diff(ends, prepend=0)
    long = sizes >= length
    marks[(ends - sizes)[long]] += 1
    marks[(ends - length + 1)[long]] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    moved = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    cuts = np.unique(np.concatenate([(ends - sizes)[long], moved[inside[moved]]]))
    stops = np.minimum(np.append(cuts[1:], len(anchors)), ends[np.searchsorted(ends, cuts, "right")] - length + 1)
    text = np.searchsorted(ends, cuts, "right")
    content = np.fromiter((xxh3_64_intdigest(joined[a:b + length - 1]) for a, b in zip(cuts.tolist(), stops.tolist(), strict=True)),
                          np.uint64, len(cuts)).view(np.int64)
    begin = (ends - sizes)[text]
    return text, cuts - begin, stops - cuts, anchors[cuts] - begin, hashes[anchors[cuts]].view(np.int64), content


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, in order of at least their first ``depth`` bytes."""
    codes = np.frombuffer(text, np.uint8)
    n = len(codes)
    # A run of equal bytes is smaller than what follows if the byte after it is larger.
    last = np.append(np.flatnonzero(codes[1:] != codes[:-1]), n - 1)
    after = np.append(codes[last[:-1] + 1].astype(np.int16), -1)
    smaller = np.repeat(after > codes[last], np.diff(last, prepend=-1))
    direct = sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i:i + depth])
    direct = np.array(direct, np.int64)
    bounds = np.searchsorted(codes[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[codes[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        queue = induced[byte]
        for part in queue:  # grows while runs of this byte are followed back
            before = part[part > 0] - 1
            before = before[codes[before] == byte]
            if len(before):
                queue.append(before)
        bucket = np.concatenate([*queue, direct[bounds[byte]:bounds[byte + 1]]])
        if not len(bucket):
            continue
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        first = codes[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first.astype(np.int16), prepend=-1))
        for start, stop in pairwise([*cuts.tolist(), len(before)]):
            induced[first[start]].append(before[start:stop])
    return np.concatenate(out).astype(np.int64)


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """For each place in the joined texts, whether a string that repeats starts there."""
    joined = b"".join(texts)
    repeated = np.zeros(len(joined), bool)
    if len(joined) < length:
        return repeated
    ends = np.cumsum([len(t) for t in texts])
    order = suffix_array(joined, length)
    order = order[order + length <= ends[np.searchsorted(ends, order, "right")]]
    # Adjacent common prefixes, eight bytes at a time; the last eight may overlap those before.
    words = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    left, right = order[:-1], order[1:]
    for at in [*range(0, length - 7, 8), length - 8]:
        same = words[left + at] == words[right + at]
        left, right = left[same], right[same]
    repeated[left] = repeated[right] = True
    return repeated


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2).tolist()


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
PARTS = "doc {id}, first long, single boolean, part long, text binary"


def _parts(length: int):
    """Texts of the wanted segments, keyed by anchor hash; those of frequent anchors are split.

    Parts of a split segment hold STEP starts counted from the anchor, and are keyed by the bytes
    that all their strings share, so a frequent anchor spreads over its contexts.
    """
    from xxhash import xxh3_64_intdigest

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches, "text", SLICE_BYTES):
            out = []
            for doc, text, wanted in zip(batch.column("doc").to_pylist(), text_bytes(batch, "text"), batch.column("wanted").to_pylist(), strict=True):
                for s in wanted:
                    first, stop, anchor = s["first"], s["first"] + s["starts"], s["anchor"]
                    if not s["frequent"]:
                        out.append((doc, first, s["single"], s["mark"], text[first:stop + length - 1]))
                        continue
                    while first < stop:
                        number = (anchor - first) // STEP
                        low, high = anchor - number * STEP - STEP + 1, anchor - number * STEP
                        shared = xxh3_64_intdigest(text[high:low + length], number) - (1 << 63)
                        end = min(stop, high + 1)
                        out.append((doc, first, s["single"], shared, text[first:end + length - 1]))
                        first = end
            columns = zip(*out, strict=True) if out else [[]] * 5
            types = [batch.schema.field("doc").type, pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc", "first", "single", "part", "text"])
    return run


def _sorted_blocks(length: int):
    """Repeated strings of the single segments; rows come sorted by part, which stays in one block."""
    def found(rows: pa.Table):
        texts = rows.column("text").to_pylist()
        repeated = repeated_starts(texts, length)
        docs, firsts, singles = (rows.column(c).to_pylist() for c in ("doc", "first", "single"))
        out, at = [], 0
        for doc, first, single, text in zip(docs, firsts, singles, texts, strict=True):
            if single:
                out += [(doc, first + a, first + b - 1 + length) for a, b in _runs(repeated[at:at + len(text)])]
            at += len(text)
        columns = zip(*out, strict=True) if out else [[]] * 3
        types = [rows.schema.field("doc").type, pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]):
        held, size = [], 0
        for batch in text_slices(batches, "text", BLOCK_BYTES // 4):
            if size >= BLOCK_BYTES:
                rows = pa.Table.from_batches(held)
                parts = rows.column("part").to_numpy()
                cut = int(np.searchsorted(parts, parts[-1]))  # the last part may go on
                if cut:
                    yield found(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
                    size = sum(b.nbytes for b in held)
            held.append(batch)
            size += batch.column("text").nbytes
        if held:
            yield found(pa.Table.from_batches(held))
    return run


def _crowded_spans(parts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the single segments of crowded parts, each string a row of its own."""
    at = F.explode(F.sequence(F.lit(0), F.length("text") - length))
    strings = parts.select("doc", "first", "single", "part", "text", at.alias("at")).select(
        "doc", (F.col("first") + F.col("at")).alias("start"), "single", "part",
        F.xxhash64(F.substring("text", F.col("at") + 1, F.lit(length))).alias("string"))
    repeated = strings.groupBy("part", "string").agg(F.count("*").alias("n")).where("n > 1").select("part", "string")
    found = strings.where("single").join(repeated, ["part", "string"], "left_semi")
    return found.select("doc", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text",
                   crowded: int = CROWDED) -> DataFrame:
    """(doc, start, end): bytes of each document covered by repeated strings; spans may overlap."""
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    id_type = docs.schema["doc"].dataType.simpleString()
    names = ["first", "starts", "anchor", "mark", "content"]

    def cut(batches):
        for part in text_slices(batches, "text", SLICE_BYTES):
            number, *columns = _segments([t or b"" for t in text_bytes(part, "text")], length)
            yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(number)), *map(pa.array, columns)], ["doc", *names])
    segments = stored(docs.mapInArrow(cut, f"doc {id_type}, " + ", ".join(f"{n} long" for n in names)), "segments")
    marks = (segments.groupBy("mark").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
             .where("n > 1").select("mark", "mixed", (F.col("n") > 1024).alias("frequent")))
    shared = stored(segments.join(marks, "mark"), "shared-segments")
    # Equal segments: all their strings repeat. One of them stands for all in the suffix array.
    kinds = stored(shared.groupBy("mark", "content").agg(
        F.count("*").alias("n"), F.first("mixed").alias("mixed"), F.first("frequent").alias("frequent"),
        F.min(F.struct("doc", "first", "starts", "anchor")).alias("one")), "segment-kinds")
    whole = (shared.join(kinds.where("n > 1").select("mark", "content"), ["mark", "content"], "left_semi")
             .select("doc", F.col("first").alias("start"), (F.col("first") + F.col("starts") - 1 + length).alias("end")))
    wanted = kinds.where("mixed").select("one.*", "mark", "frequent", (F.col("n") == 1).alias("single"))
    wanted = wanted.groupBy("doc").agg(F.collect_list(F.struct("first", "starts", "anchor", "mark", "frequent", "single")).alias("wanted"))
    parts = stored(docs.join(wanted, "doc").mapInArrow(_parts(length), PARTS.format(id=id_type)), "segment-parts")
    large = stored(parts.groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("part"), "crowded-parts")
    differing = (parts.join(large, "part", "left_anti").repartition("part").sortWithinPartitions("part")
                 .select("doc", "first", "single", "part", "text")
                 .mapInArrow(_sorted_blocks(length), f"doc {id_type}, start long, end long"))
    return whole.unionAll(differing).unionAll(_crowded_spans(parts.join(large, "part", "left_semi"), length))


def remove_repeated_bytes(docs: DataFrame, length: int = 200, keep: list[str] | None = None,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``keep`` (default: all) with ``removed_spans`` and ``kept_bytes``.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere, in the same
    document or another, is removed; strings are judged on the given texts. Spans are maximal,
    in bytes of the UTF-8 text, end exclusive. What is kept may begin or end inside a
    character and is therefore binary. Null texts count as empty. Rows with a null id are neither
    compared nor changed; of documents with one id and different texts, the findings are united.
    """
    spans = repeated_spans(docs, length, doc_id, text)
    spans = stored(spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("repeated_spans")), "repeated-spans")
    joined = docs.join(spans.withColumnRenamed("doc", "repeated_doc"), F.col(doc_id) == F.col("repeated_doc"), "left")
    fields = [T.StructField("removed_spans", SPANS), T.StructField("kept_bytes", T.BinaryType())]

    def work(part):
        removed, kept = [], []
        for data, found in zip(text_bytes(part, text), part.column("repeated_spans").to_pylist(), strict=True):
            data, merged, pieces, at = data or b"", [], [], 0
            for start, end in sorted((s["start"], min(s["end"], len(data))) for s in found or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                elif start < end:
                    merged.append({"start": start, "end": end})
            for s in merged:
                pieces.append(data[at:s["start"]])
                at = s["end"]
            removed.append(merged)
            kept.append(b"".join([*pieces, data[at:]]))
        return [removed, kept]
    return append_columns(joined, text, docs.columns if keep is None else keep, fields, work, ("repeated_spans",))
