"""Jobs that audit and parse the raw staging tables.

The SQL constants restate each job's result in plain SQL (DuckDB dialect) over
the staging tables; the parsing rules appear there as the macros below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audits, cleaning
from ..sources.tables import Tables

# SQL forms of the parsing rules: an ISO or month-first real day; a trimmed
# signed integer within range; decorated money rounded half up to cents.
SQL_DATE = """(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
  THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)"""
SQL_INT = """(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END)"""
SQL_MONEY = """(CASE WHEN regexp_full_match(replace(replace({c}, '$', ''), ' ', ''), '[+-]?[0-9]+([.][0-9]+)?')
  THEN TRY_CAST(round(TRY_CAST(replace(replace({c}, '$', ''), ' ', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END)"""


def sql_date(c: str) -> str:
    return SQL_DATE.format(c=c)


def sql_int(c: str, bits: int = 32) -> str:
    return SQL_INT.format(c=c, t="BIGINT" if bits == 64 else "INTEGER")


def sql_money(c: str) -> str:
    return SQL_MONEY.format(c=c)


AUDIT_BROKEN_SALE_DATES_SQL = f"""
SELECT date FROM stg_sales WHERE {sql_date('date')} IS NULL
ORDER BY date ASC NULLS LAST LIMIT 5
"""


def audit_broken_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """The first five staged sale dates that are missing or not real dates."""
    stg = Tables(spark, root).stg_sales
    return audits.first_sorted(audits.broken_dates(stg, "date"), "date", 5)


AUDIT_CURRENCY_VALUES_SQL = """
SELECT DISTINCT product_price FROM stg_products WHERE contains(product_price, '$')
ORDER BY product_price LIMIT 5
"""


def audit_currency_values(spark: SparkSession, root: str) -> DataFrame:
    """The first five distinct staged prices still carrying a currency symbol."""
    stg = Tables(spark, root).stg_products
    return audits.first_sorted(audits.currency_values(stg, "product_price"), "product_price", 5)


AUDIT_DUPLICATE_KEYS_SQL = """
SELECT 'stg_products' AS table_name, product_id AS key_value, COUNT(*) AS row_count
FROM stg_products GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_stores', store_id, COUNT(*) FROM stg_stores GROUP BY store_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_sales', sale_id, COUNT(*) FROM stg_sales GROUP BY sale_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_calendar', date, COUNT(*) FROM stg_calendar GROUP BY date HAVING COUNT(*) > 1
"""


def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw staging keys seen more than once, with counts, for four staging tables."""
    t = Tables(spark, root)
    parts = [audits.duplicate_keys(t.stg_products, "product_id", "stg_products"),
             audits.duplicate_keys(t.stg_stores, "store_id", "stg_stores"),
             audits.duplicate_keys(t.stg_sales, "sale_id", "stg_sales"),
             audits.duplicate_keys(t.stg_calendar, "date", "stg_calendar")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDIT_NON_INTEGER_UNITS_SQL = f"""
SELECT units FROM stg_sales WHERE {sql_int('units')} IS NULL
ORDER BY units ASC NULLS LAST LIMIT 5
"""


def audit_non_integer_units(spark: SparkSession, root: str) -> DataFrame:
    """The first five staged unit values that are missing or not integers."""
    stg = Tables(spark, root).stg_sales
    return audits.first_sorted(audits.non_integer_values(stg, "units"), "units", 5)


PREVIEW_STAGING_SQL = """
SELECT * FROM stg_sales
ORDER BY sale_id NULLS LAST, date NULLS LAST, store_id NULLS LAST, product_id NULLS LAST, units NULLS LAST
LIMIT 5
"""


def staging_previews(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Ordered five-row previews of staged sales and staged products."""
    t = Tables(spark, root)
    return {"stg_sales": audits.preview(t.stg_sales), "stg_products": audits.preview(t.stg_products)}


def preview_staging(spark: SparkSession, root: str) -> DataFrame:
    """The first five staged sales rows in full sort order, repeats kept."""
    return staging_previews(spark, root)["stg_sales"]


def _missing_sql(table: str, columns: list[str]) -> str:
    parts = [f"""SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND length(trim({c})) = 0) AS n_blank FROM {table}"""
             for c in columns]
    return "\nUNION ALL\n".join(parts)


AUDIT_MISSING_VALUES_SQL = "\nUNION ALL\n".join([
    _missing_sql("stg_products", ["product_id", "product_name", "product_category", "product_cost",
                                  "product_price"]),
    _missing_sql("stg_stores", ["store_id", "store_name", "store_city", "store_location", "store_open_date"]),
    _missing_sql("stg_inventory", ["store_id", "product_id", "stock_on_hand"]),
    _missing_sql("stg_sales", ["sale_id", "date", "store_id", "product_id", "units"]),
    _missing_sql("stg_calendar", ["date"]),
])


def audit_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank counts for every column of every staging table."""
    t = Tables(spark, root)
    names = ["stg_products", "stg_stores", "stg_inventory", "stg_sales", "stg_calendar"]
    out = None
    for name in names:
        part = audits.missing_values(t[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def audit_staging(spark: SparkSession, root: str) -> DataFrame:
    """The four standard staging checks, each clean or with its count and sample."""
    t = Tables(spark, root)
    return audits.audit_report(spark, audits.staging_checks(t.stg_sales, t.stg_products))


CLEAN_MONEY_VALUES_SQL = f"""
WITH t AS (SELECT product_cost AS raw_text FROM stg_products UNION SELECT product_price FROM stg_products)
SELECT raw_text, {sql_money('raw_text')} AS amount FROM t WHERE raw_text IS NOT NULL
"""


def clean_money_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct staged money text of products with its exact amount, or NULL."""
    return cleaning.clean_money_values(Tables(spark, root).stg_products)


PARSE_STAGING_DATES_SQL = f"""
WITH t AS (SELECT date AS raw_text FROM stg_sales UNION SELECT store_open_date FROM stg_stores
           UNION SELECT date FROM stg_calendar)
SELECT raw_text, {sql_date('raw_text')} AS parsed FROM t WHERE raw_text IS NOT NULL
"""


def parse_staging_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct staged date text (sales, store openings, calendar), parsed or NULL."""
    t = Tables(spark, root)
    return cleaning.parse_staging_dates(t.stg_sales.select("date"), t.stg_stores.select("store_open_date"),
                                        t.stg_calendar.select("date"))
