"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent byte n-grams (one to three bytes of
lowered words with a space on either side), most frequent first. A document's own
ranking is compared with every profile: each n-gram costs the number of places it
lies apart, or the most there is where the profile lacks it. The least total wins.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from .batches import append_columns, text_slices

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
SLICE_BYTES = 1 << 20  # n-grams take about a hundred times the memory of their text


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram) for every n-gram; texts without a letter have none."""
    folded = [NOT_LETTERS.sub(" ", t.lower()).strip() if t else "" for t in texts]
    parts = [f" {t} ".encode() if any(map(str.isalpha, t)) else b"" for t in folded]
    codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    who, grams, code = [], [], codes
    for n in (1, 2, 3):
        if n > 1:
            code = code[:-1] * 256 + codes[n - 1:]
        if not len(code):
            break
        # Within one text, and with a space only at the ends.
        good = owner[:len(code)] == owner[n - 1:]
        good &= codes[:len(code)] != 32 if n == 1 else True
        if n == 3:
            good &= codes[1:-1] != 32
        who.append(owner[:len(code)][good])
        grams.append(code[good])
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(who), np.concatenate(grams)


def _counted(who: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(who << 24 | grams, return_counts=True)
    return keys >> 24, keys & 0xFFFFFF, counts


def learn_profiles(docs: DataFrame, size: int = 400, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, gram, place): the ``size`` most frequent n-grams of each language, from 0.

    Counts cover every row of ``docs``; rows with a null text or language teach
    nothing. Equal counts are ordered by n-gram.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(batches, text, SLICE_BYTES):
            names, texts = part.column("lang").to_pylist(), part.column(text).to_pylist()
            numbers = {name: i for i, name in enumerate(dict.fromkeys(names))}
            who, grams = _grams(texts)
            who = np.array([numbers[n] for n in names], np.int64)[who]
            languages, grams, counts = _counted(who, grams)
            for name, i in numbers.items():
                at = np.searchsorted(languages, [i, i + 1])
                kept = totals.setdefault(name, np.zeros((0, 2), np.int64))
                both = np.concatenate([kept, np.stack([grams[slice(*at)], counts[slice(*at)]], 1)])
                unique, place = np.unique(both[:, 0], return_inverse=True)
                totals[name] = np.stack([unique, np.bincount(place, both[:, 1], len(unique)).astype(np.int64)], 1)
        for name, rows in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(rows), pa.string()), pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["lang", "gram", "n"])

    counts = (docs.select(F.col(lang).cast("string").alias("lang"), text).where(F.col("lang").isNotNull() & F.col(text).isNotNull())
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # Compared with the plain row number, so that Spark drops rarer n-grams before it shuffles by language.
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= size)
            .select("lang", "gram", (F.col("rank") - 1).alias("place")))


class Profiles:
    """Places of n-grams in every profile, for looking up many at once."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.size = size
        self.names = sorted({r[0] for r in rows})
        self.grams = np.array(sorted({r[1] for r in rows}), np.int64)
        self.places = np.full((len(self.grams) + 1, len(self.names)), size, np.int64)
        for name, gram, place in rows:
            self.places[np.searchsorted(self.grams, gram), self.names.index(name)] = place

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text and one minus its share of the worst distance."""
        who, grams, counts = _counted(*_grams(texts))
        order = np.lexsort((grams, -counts, who))
        who, grams = who[order], grams[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        who, grams, place = (x[place < self.size] for x in (who, grams, place))
        if not len(who) or not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        at = np.where(self.grams[at] == grams, at, len(self.grams))
        known = self.places[at]
        apart = np.where(known < self.size, np.abs(known - place[:, None]), self.size)
        starts = np.flatnonzero(np.diff(who, prepend=-1))
        total = np.add.reduceat(apart, starts)
        best = total.argmin(1)
        names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for text, name in zip(who[starts].tolist(), best.tolist(), strict=True):
            names[text] = self.names[name]
        length = np.diff(starts, append=len(who))
        score[who[starts]] = 1 - total.min(1) / (length * self.size)
        return names, score


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = 400, keep: list[str] | None = None,
                      text: str = "text") -> DataFrame:
    """Columns ``keep`` (default: all) with ``lang_pred`` and ``score`` from 0 to 1.

    Texts that are null, empty or without a letter get ``und`` and 0, as do all
    texts when ``profiles`` is empty. Equal distances go to the first name. The
    profiles hold ``size`` rows a language, so they are sent to every task.
    """
    learned = Profiles([tuple(r) for r in profiles.select("lang", "gram", "place").collect()], size)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return append_columns(docs, text, docs.columns if keep is None else keep, fields,
                          lambda part: list(learned.predict(part.column(text).to_pylist())), limit=SLICE_BYTES)
