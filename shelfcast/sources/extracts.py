"""Raw CSV extracts into all-text staging tables.

The read keeps every value as text, byte for byte: no type inference, no
trimming, and tokens such as ``NA`` or ``n/a`` stay as they are. Only an empty
field becomes NULL. Columns bind by header name, and a file whose header names
differ from the declared schema is rejected instead of loading shifted columns.
Staging is append-only: it is never cleared or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import STAGING


class HeaderMismatch(ValueError):
    """The extract's header does not name the declared columns."""


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may reach over the end of a line: then that line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool | None = None) -> DataFrame:
    """Read headered CSV with every declared column as text.

    Quoted fields may hold commas, doubled quotes and line breaks. Only extracts with line
    breaks inside fields are read one task per file; all others are split between tasks.
    ``multiline`` says which it is and spares the look at the files.
    """
    if multiline is None:
        multiline = has_line_breaks(spark, path)
    header = (spark.read.option("header", False).option("inferSchema", False)
              .option("multiLine", multiline).option("quote", '"').option("escape", '"')
              .csv(path).limit(1).collect())
    expected = [f.name for f in schema.fields]
    if header:
        found = [c.lstrip("﻿") if c is not None else None for c in header[0]]
        if sorted(map(str, found)) != sorted(expected):
            raise HeaderMismatch(f"{path}: header {found} does not match {expected}")
    else:
        found = expected
    if len(expected) == 1:
        return _read_single_column(spark, path, expected[0])
    return (spark.read.schema(T.StructType([schema[c] for c in found]))
            .option("header", True).option("enforceSchema", False)
            .option("multiLine", multiline).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", "")
            .option("mode", "FAILFAST")
            .csv(path).select(*expected))


def _read_single_column(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lines of a one-column extract; CSV readers would skip the empty ones.

    Quotes around a value are taken off. A line equal to the header is a header.
    """
    bare = F.regexp_replace(F.regexp_replace("value", "^\ufeff", ""), '^"(.*)"$', "$1")
    lines = spark.read.text(path).select(F.replace(bare, F.lit('""'), F.lit('"')).alias(name))
    return lines.where(F.col(name) != name).select(F.nullif(F.col(name), F.lit("")).alias(name))


def append_staging(df: DataFrame, path: str) -> None:
    """Append raw rows to a staging table folder by column name; never clears it."""
    df.write.mode("append").parquet(path)


def stage_extracts(spark: SparkSession, files: dict[str, str], staging_root: str) -> dict[str, str]:
    """Read each named extract (``{"stg_sales": "/in/sales.csv", ...}``) and append it.

    Returns the staging folder of each table.
    """
    out = {}
    for table, path in files.items():
        target = f"{staging_root.rstrip('/')}/{table}"
        append_staging(read_raw_csv(spark, path, STAGING[table]), target)
        out[table] = target
    return out
