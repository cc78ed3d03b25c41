"""Finding credentials in text, with DataFrame functions only.

Three patterns give the base spans. Long runs of hexadecimal or base64 characters
are candidates for more: a fixed window slides over each, its Shannon entropy kept
up to date from the counts of the characters that enter and leave, and the stretch
of windows above the class's threshold is reported unless it matches an allow-list.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
BASE = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
WINDOW = 24
# Character class, its characters, and the entropy in bits that a window must exceed.
CLASSES = [("entropy_hex", digits + "ABCDEFabcdef", 3.0), ("entropy_base64", ascii_letters + digits + "+/_-", 4.0)]
# Placeholders, alphabets and digits in order, and UUID-like ids are no secrets.
ALLOWED = [r"(?i)example|sample|dummy|placeholder|change_?me|your_", r"(?i)abcdefgh|12345678|(.)\1{5}",
           r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"]
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _found(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all non-overlapping matches, placed by the lengths of the text between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def place(state, part):
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))
    none = F.array().cast(SPANS)
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda s: s["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def _high_entropy(value: Column, alphabet: str, threshold: float) -> Column:
    """(first, last): end positions of the first and last window above the threshold, or 0."""
    def slide(chars: Column) -> Column:
        def number(i: Column) -> Column:
            return F.call_function("locate", chars[i], F.lit(alphabet)) - 1

        def step(state, i):
            # Of n equal characters, n log2 n is part of the sum. One character enters, and one leaves a full window.
            enters, leaves = number(i), F.when(i >= WINDOW, number(i - WINDOW))
            n = state["counts"][enters]
            total = state["total"] + _weight(n + 1) - _weight(n)
            m = state["counts"][leaves] + F.when(enters == leaves, 1).otherwise(0)
            total = total + F.when(i >= WINDOW, _weight(m - 1) - _weight(m)).otherwise(0.0)
            counts = F.transform(state["counts"], lambda n, k: n + F.when(k == enters, 1).otherwise(0) - F.when(k == leaves, 1).otherwise(0))
            above = (i >= WINDOW - 1) & (F.lit(WINDOW).cast("double") * (F.log2(F.lit(float(WINDOW))) - threshold) > total)
            return F.struct(counts.alias("counts"), total.alias("total"),
                            F.when(above & (state["first"] == 0), i + 1).otherwise(state["first"]).alias("first"),
                            F.when(above, i + 1).otherwise(state["last"]).alias("last"))
        start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(0).alias("first"), F.lit(0).alias("last"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))
    # As a lambda's argument, the list of characters is made once for each value and not at every step.
    return F.transform(F.array(F.split(value, "")), slide)[0]


def _entropy_spans(text: Column, rank: int, kind: str, alphabet: str, threshold: float) -> Column:
    measured = F.transform(_found(text, rank, kind, f"[{alphabet}]{{{WINDOW},}}", 0, WINDOW),
                           lambda s: F.struct(s.alias("s"), _high_entropy(s["value"], alphabet, threshold).alias("high")))
    cut = F.transform(F.filter(measured, lambda m: m["high"]["first"] > 0), lambda m: F.struct(
        (m["s"]["start"] + m["high"]["first"] - WINDOW).alias("start"), m["s"]["rank"].alias("rank"),
        (m["s"]["start"] + m["high"]["last"]).alias("end"), m["s"]["kind"].alias("kind"),
        F.substring(m["s"]["value"], m["high"]["first"] - WINDOW + 1, m["high"]["last"] - m["high"]["first"] + WINDOW).alias("value")))
    return cut


def find_secrets(docs: DataFrame, keep: list[str] | None = None, text: str = "text",
                 allowed: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with ``base_spans`` and ``secret_spans``.

    Spans hold start and end in characters (end exclusive), kind and value, ordered
    by start and kind. ``secret_spans`` are the base spans and those found by
    entropy that neither overlap a base span nor match a pattern of ``allowed``. Null
    and empty texts have none. Kept columns named like the new ones are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("base_spans", "secret_spans")]
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.array_sort(F.concat(*[_found(whole, i, *kind) for i, kind in enumerate(BASE)]))
    more = F.concat(*[_entropy_spans(whole, len(BASE) + i, *kind) for i, kind in enumerate(CLASSES)])
    out = docs.select(*keep, base.alias("base_spans"), more.alias("secret_spans"))

    def suppressed(span):
        hit = F.exists("base_spans", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        for pattern in ALLOWED if allowed is None else allowed:
            hit = hit | span["value"].rlike(pattern)
        return hit
    added = F.filter("secret_spans", lambda s: ~suppressed(s))
    return out.withColumn("secret_spans", F.array_sort(F.concat("base_spans", added)))
