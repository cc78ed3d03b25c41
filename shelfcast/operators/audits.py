"""Data-quality audits over raw staging text, before any cleaning.

Samples are always ordered (binary text order, NULLs last) and limited with a
top-k, so they are reproducible and never gather a whole table anywhere.
Counts are single aggregates over one scan per table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import is_blank, parse_date, parse_int


def broken_dates(df: DataFrame, col: str) -> DataFrame:
    """Rows whose date text is NULL or not a valid date (one row per offending row)."""
    return df.where(parse_date(col).isNull()).select(col)


def non_integer_values(df: DataFrame, col: str, bits: int = 32) -> DataFrame:
    """Rows whose text is NULL or not a valid integer (one row per offending row)."""
    return df.where(parse_int(col, bits).isNull()).select(col)


def currency_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL texts that still carry a ``$``."""
    return df.where(F.col(col).contains("$")).select(col).distinct()


def first_sorted(df: DataFrame, col: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``col`` in ascending binary order, NULLs last (a top-k)."""
    return df.orderBy(F.col(col).asc_nulls_last()).limit(n)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Raw key texts seen in two or more rows, with their counts; NULL is one value."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "row_count"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column, NULLs last, repeats kept."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and blanks per column of one table, from a single aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(is_blank(c)).alias(f"{c}__blank"))
    wide = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__blank").alias("n_blank")) for c in df.columns]))
    return wide.select(F.col("_n").alias("n_rows"), per_column.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "n_rows", "c.n_null", "c.n_blank")


@dataclass
class Check:
    """A named audit of the ``rows`` that ``offends`` holds for; their ``value_col`` is reported.

    With ``distinct``, values found in at least ``copies`` rows count once each.
    """

    name: str
    rows: DataFrame
    value_col: str
    offends: Column | None = None
    distinct: bool = False
    copies: int = 1
    sample: int = 5


REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("sample", T.ArrayType(T.StringType())),
])


def _offending_values(rows: DataFrame, checks: list[Check]) -> DataFrame:
    """``(check_name, value, copies, size)`` of every offending value, from one scan of ``rows``."""
    found = F.array(*[F.when(F.lit(True) if c.offends is None else c.offends,
                             F.struct(F.lit(c.name).alias("check_name"), F.col(c.value_col).alias("value"))) for c in checks])
    values = (rows.select(F.explode(found).alias("found")).where("found IS NOT NULL")
              .groupBy("found.check_name", "found.value").agg(F.count("*").alias("copies")))

    def of_check(setting: Callable[[Check], object]) -> Column:
        return F.create_map(*[F.lit(x) for c in checks for x in (c.name, setting(c))])[F.col("check_name")]
    return values.where(F.col("copies") >= of_check(lambda c: c.copies)).select(
        "check_name", "value", F.when(of_check(lambda c: c.distinct), 1).otherwise(F.col("copies")).alias("copies"),
        of_check(lambda c: c.sample).alias("size"))


def _report(checks: list[Check]) -> list[tuple]:
    """One report row per check; checks of the same rows share a scan."""
    tables = {id(c.rows): c.rows for c in checks}
    parts = [_offending_values(rows, [c for c in checks if c.rows is rows]) for rows in tables.values()]
    values = reduce(DataFrame.unionByName, parts)
    counts = values.groupBy("check_name").agg(F.sum("copies").alias("n_rows"))
    place = F.row_number().over(Window.partitionBy("check_name").orderBy(F.col("value").asc_nulls_last()))
    largest = max(c.sample for c in checks)
    first = values.withColumn("place", place).where(F.col("place") <= largest).where(F.col("place") <= F.col("size"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("place", "value", "copies", "size"))),
                        lambda v: F.array_repeat(v["value"], F.least(v["copies"], v["size"]).cast("int")))
    samples = first.groupBy("check_name").agg(F.slice(F.flatten(texts), 1, F.max("size")).alias("sample"))
    found = {r.check_name: ("issues", r.n_rows, r.sample) for r in counts.join(samples, "check_name").collect()}
    return [(c.name, *found.get(c.name, ("clean", 0, []))) for c in checks]


def audit_report(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """Run every check and report ``(check_name, status, n_rows, sample)``.

    All checks normally run together as one Spark job. If that fails, each
    check runs on its own, so one that fails (for example on a missing column)
    is reported as ``failed`` and the others still run.
    """
    try:
        return spark.createDataFrame(_report(checks), REPORT_SCHEMA)
    except Exception:
        pass
    rows = []
    for check in checks:
        try:
            rows += _report([check])
        except Exception as exc:  # report the failure and keep auditing
            rows.append((check.name, "failed", None, [type(exc).__name__]))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def staging_checks(stg_sales: DataFrame, stg_products: DataFrame) -> list[Check]:
    """The four standard staging checks."""
    return [
        Check("broken_sale_dates", stg_sales, "date", parse_date("date").isNull()),
        Check("currency_in_prices", stg_products, "product_price", F.col("product_price").contains("$"), distinct=True),
        Check("duplicate_product_ids", stg_products, "product_id", distinct=True, copies=2, sample=10),
        Check("non_integer_units", stg_sales, "units", parse_int("units", 32).isNull()),
    ]
