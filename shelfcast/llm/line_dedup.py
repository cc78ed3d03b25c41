"""Removing passages of whole lines that repeat an earlier passage.

A window is the shortest run of consecutive lines with at least ``min_words``
words that starts, or that ends, at some line: every line of a longer passage lies in a
window that the passage holds whole. Winnowing picks the least line hash of each window as its fingerprint, so
any two equal passages of that length share one. Fingerprints seen only once rule
out their windows; where a fingerprint recurs, its match is extended over the
neighbouring lines window by window, and every line inside a window that occurred
earlier (by document id, then line) goes. The first occurrence always stays, also where
a passage repeats so closely that its occurrences overlap.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import append_columns, stored, text_bytes

WINDOW = T.ArrayType(T.StructType([
    T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
    T.StructField("mark", T.LongType()), T.StructField("content", T.LongType())]))


def _windows(text: bytes | None, min_words: int) -> list[dict]:
    """Each window's first and last line, fingerprint and content hash."""
    from xxhash import xxh3_64_intdigest

    lines = [b" ".join(line.split()) for line in text.split(b"\n")] if text else []
    # Blank lines belong to no passage.
    numbers = [i for i, line in enumerate(lines) if line]
    words = np.cumsum([0] + [lines[i].count(b" ") + 1 for i in numbers])
    ends = np.searchsorted(words, words[:-1] + min_words).tolist()
    starts = (np.searchsorted(words, words[1:] - min_words, "right") - 1).tolist()
    runs = {(a, b) for a, b in enumerate(ends) if b <= len(numbers)} | {(a, b) for b, a in enumerate(starts, 1) if a >= 0}
    hashes = [xxh3_64_intdigest(lines[i]) for i in numbers]
    out = []
    for a, b in sorted(runs):
        content = xxh3_64_intdigest(b"\n".join(lines[i] for i in numbers[a:b]))
        out.append({"first": numbers[a], "last": numbers[b - 1], "mark": min(hashes[a:b]) - (1 << 63), "content": content - (1 << 63)})
    return out


def _kept(text: str | None, spans: list[dict] | None) -> tuple[str | None, int]:
    if not spans:
        return text, 0
    lines = text.split("\n")
    gone = {i for s in spans for i in range(s["first"], s["last"] + 1)}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``n_lines_removed``.

    Lines are compared without regard to the amount of white space in them.
    Passages of fewer than ``min_words`` words stay wherever they occur. Null and
    empty texts are returned as they are. Document ids must be unique for "earlier" to
    be defined; rows with a null id are neither compared nor changed. Only hashes
    of windows are shuffled to find repeats, and each window is linked to its first
    occurrence alone, so a passage in many documents costs one row for each.
    """
    found = append_columns(docs.select(doc_id, text).where(F.col(doc_id).isNotNull()), text, [doc_id],
                           [T.StructField("windows", WINDOW)],
                           lambda part: [[_windows(t, min_words) for t in text_bytes(part, text)]])
    windows = stored(found.select(F.col(doc_id).alias("doc"), F.inline("windows")), "line-windows")
    # Counts are stored before they are joined, so that Spark can split a frequent line or passage between tasks.
    recurring = stored(windows.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), "line-marks")
    candidates = stored(windows.join(recurring.hint("merge"), "mark", "left_semi"), "line-candidates")
    place = F.struct("doc", "first", "last")
    earliest = candidates.groupBy("content").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = candidates.join(stored(earliest, "line-origins").hint("merge"), "content").where(
        (F.col("doc") > F.col("origin.doc")) | (F.col("doc") == F.col("origin.doc")) & (F.col("first") > F.col("origin.last")))
    spans = later.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("repeated_spans"))
    spans = stored(spans, "line-repeats").withColumnRenamed("doc", "repeated_doc")
    # Repeats grow with the corpus, so the plan is the one that holds at every size.
    joined = docs.join(spans.hint("merge"), F.col(doc_id) == F.col("repeated_doc"), "left")
    fields = [T.StructField("cut_text", T.StringType()), T.StructField("n_lines_removed", T.LongType())]

    def cut(part):
        pairs = [_kept(t, s) for t, s in zip(part.column(text).to_pylist(), part.column("repeated_spans").to_pylist(), strict=True)]
        return [list(x) for x in zip(*pairs, strict=True)]

    out = append_columns(joined, text, [c for c in docs.columns if c != text], fields, cut, ("repeated_spans",))
    return out.select(*[F.col("cut_text").alias(text) if c == text else c for c in docs.columns if c.lower() != "n_lines_removed"],
                      "n_lines_removed")
