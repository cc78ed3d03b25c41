"""Strict parsing of raw extract text into typed values.

All parsers are built-in column expressions, so they run inside whole-stage
code generation. Invalid text gives NULL; callers decide whether that is a
rejection (constraints) or simply a missing value.

Rules:

- integer: trim spaces, then an optional sign and digits that fit the type
  (64-bit for ids, 32-bit otherwise). ``"1.0"``, ``"two"``, ``"3 units"`` fail.
- date: the whole untrimmed text is ``yyyy-MM-dd`` or month-first ``M/d/yyyy``
  (one or two digits for month and day) and names a real day.
- money: delete every ``$`` and space; the rest is an optional sign, digits and
  an optional point with digits (no thousands separators), rounded half up to
  two places and within ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^([+-]?)0*([0-9]+)(\.([0-9]+))?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters only."""
    return F.trim(_col(c))


def parse_int(c: str | Column, bits: int = 32) -> Column:
    """Text to ``int`` (``bits=32``) or ``bigint`` (``bits=64``); NULL when invalid."""
    t = trim_spaces(c)
    target = "bigint" if bits == 64 else "int"
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast(target))


def parse_date(c: str | Column) -> Column:
    """ISO or month-first text to ``date``; NULL unless the whole text is a real day."""
    c = _col(c)
    return (F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(MONTH_FIRST_DATE), F.try_to_date(c, "M/d/yyyy")))


def parse_money(c: str | Column) -> Column:
    """Decorated money text such as ``"$1 299.00 "`` to ``decimal(18,2)``; NULL when invalid.

    Rounding half up to two places depends only on the third fraction digit, so
    the fraction is cut to three digits before the exact decimal cast; very long
    fractions therefore never overflow the intermediate type.
    """
    bare = F.regexp_replace(_col(c), r"[$ ]", "")
    sign = F.regexp_extract(bare, DECIMAL_TEXT, 1)
    whole = F.regexp_extract(bare, DECIMAL_TEXT, 2)
    fraction = F.substring(F.regexp_extract(bare, DECIMAL_TEXT, 4), 1, 3)
    canonical = F.concat(sign, whole, F.lit("."), F.rpad(fraction, 3, "0"))
    exact = F.when(F.length(whole) <= 16, canonical.try_cast("decimal(19,3)"))
    return F.when(bare.rlike(DECIMAL_TEXT), F.round(exact, 2).try_cast(MONEY))


def is_blank(c: str | Column) -> Column:
    """True for non-NULL text that is empty or only spaces."""
    c = _col(c)
    return c.isNotNull() & (F.length(trim_spaces(c)) == 0)


def failed_parse(raw: str | Column, parsed: Column) -> Column:
    """True when text was present but did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()


def timestamp_ntz(value) -> Column:
    """A wall-clock timestamp literal without a zone, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
