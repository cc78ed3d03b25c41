"""Jobs that clean the staging batch into the star.

``load_star_batch`` is the all-or-nothing load: it materialises the five deltas
once in the shared work folder (cutting their lineage), validates all of them,
and only then publishes them. The rows of all five tables become visible in one step (see
``sources.loads``). Because loads insert only keys that are new, re-running a batch
after success inserts nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import timestamp_ntz
from ..operators import cleaning
from ..operators.validation import Deltas, batch_summary, constraint_violations, orphan_keys
from ..schemas import ALL_TABLES
from ..session import run_dir
from ..sources import catalog, clustered, key_index, loads
from ..sources.tables import Tables, catalog_namespace
from .staging import sql_date, sql_int, sql_money

# Load time stamped on rows of the nightly batch when the caller gives none.
BATCH_RUN_TS = dt.datetime(2024, 4, 1, 6, 0, 0)

LOAD_PRODUCTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {sql_int('product_id', 64)} AS product_id, product_name, product_category,
         {sql_money('product_cost')} AS product_cost, {sql_money('product_price')} AS product_price
  FROM stg_products) c
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)
"""


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned staged products whose id is new to the product dimension."""
    t = Tables(spark, root)
    return cleaning.load_products(t.stg_products, t.dim_products)


LOAD_STORES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {sql_int('store_id', 64)} AS store_id, store_name, store_city, store_location,
         {sql_date('store_open_date')} AS store_open_date
  FROM stg_stores) c
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_stores)
"""


def load_stores(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned staged stores whose id is new to the store dimension."""
    t = Tables(spark, root)
    return cleaning.load_stores(t.stg_stores, t.dim_stores)


def load_inventory(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Cleaned stock rows for store-product pairs new to the inventory fact, with fresh ids."""
    t = Tables(spark, root)
    return cleaning.load_inventory(t.stg_inventory, t.fact_inventory, run_ts)


LOAD_SALES_SQL = f"""
SELECT * FROM (
  SELECT {sql_int('sale_id', 64)} AS sale_id, {sql_date('date')} AS sale_date,
         {sql_int('store_id', 64)} AS store_id, {sql_int('product_id', 64)} AS product_id,
         {sql_int('units')} AS units
  FROM stg_sales) c
WHERE sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = c.sale_id)
"""


def load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned staged sales whose sale id is new to the sales fact."""
    t = Tables(spark, root)
    return cleaning.load_sales(t.stg_sales, t.fact_sales)


LOAD_CALENDAR_SQL = f"""
WITH d AS (SELECT DISTINCT {sql_date('date')} AS date FROM stg_calendar)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%B') AS month_name, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, strftime(date, '%A') AS day_name
FROM d WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM dim_calendar)
"""


def load_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows with attributes for valid staged dates new to the calendar."""
    t = Tables(spark, root)
    return cleaning.load_calendar(t.stg_calendar, t.dim_calendar)


LATE_ARRIVING_SALES_SQL = f"""
WITH d AS ({LOAD_SALES_SQL})
SELECT d.*, CAST(date_diff('day', d.sale_date, (SELECT MAX(sale_date) FROM fact_sales)) AS INTEGER) AS days_late
FROM d WHERE d.sale_date IS NOT NULL AND d.sale_date <= (SELECT MAX(sale_date) FROM fact_sales)
"""


def late_arriving_sales(spark: SparkSession, root: str) -> DataFrame:
    """New staged sales dated on or before the last loaded sale date."""
    t = Tables(spark, root)
    return cleaning.late_arriving_sales(t.stg_sales, t.fact_sales)


IGNORED_SALE_CHANGES_SQL = f"""
WITH s AS (
  SELECT {sql_int('sale_id', 64)} AS sale_id, {sql_date('date')} AS sale_date,
         {sql_int('store_id', 64)} AS store_id, {sql_int('product_id', 64)} AS product_id,
         {sql_int('units')} AS units
  FROM stg_sales)
SELECT s.sale_id, COUNT(*) AS n_rows, f.units AS loaded_units
FROM s JOIN fact_sales f ON s.sale_id = f.sale_id
WHERE s.sale_date IS DISTINCT FROM f.sale_date OR s.store_id IS DISTINCT FROM f.store_id
   OR s.product_id IS DISTINCT FROM f.product_id OR s.units IS DISTINCT FROM f.units
GROUP BY s.sale_id, f.units
"""


def ignored_sale_changes(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivered staged sales whose values differ from the loaded row."""
    t = Tables(spark, root)
    return cleaning.ignored_sale_changes(t.stg_sales, t.fact_sales)


CORRECT_LOADED_SALES_SQL = f"""
WITH s AS (
  SELECT {sql_int('sale_id', 64)} AS sale_id, {sql_date('date')} AS sale_date,
         {sql_int('store_id', 64)} AS store_id, {sql_int('product_id', 64)} AS product_id,
         {sql_int('units')} AS units
  FROM stg_sales),
agreed AS (
  SELECT sale_id, min(sale_date) AS sale_date, min(store_id) AS store_id, min(product_id) AS product_id, min(units) AS units
  FROM s
  WHERE sale_date IS NOT NULL AND units IS NOT NULL
    AND store_id IN (SELECT store_id FROM dim_stores) AND product_id IN (SELECT product_id FROM dim_products)
  GROUP BY sale_id
  HAVING min(sale_date) = max(sale_date) AND min(store_id) = max(store_id)
     AND min(product_id) = max(product_id) AND min(units) = max(units))
SELECT a.*, f.sale_date AS old_sale_date, f.store_id AS old_store_id, f.product_id AS old_product_id, f.units AS old_units
FROM agreed a JOIN fact_sales f ON a.sale_id = f.sale_id
WHERE (a.sale_date, a.store_id, a.product_id, a.units) IS DISTINCT FROM (f.sale_date, f.store_id, f.product_id, f.units)
"""


def correct_loaded_sales(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Take over corrected values of loaded sales, which the load ignores; returns the sales changed by this run.

    The corrected fact is published as ``fact_sales`` in one step, then the changes are
    appended to ``sale_corrections``. The fact is always made anew from the loaded rows and that log, so it holds
    sales loaded since, and a run stopped between the two steps can simply be started again.
    """
    t = Tables(spark, root)
    namespace, location = catalog.star_namespace(spark, root)
    log_table = f"{namespace}.sale_corrections"
    current = t.fact_sales
    logged = catalog.table_exists(spark, log_table)
    if logged:
        values = F.struct(*cleaning.SALE_VALUES)
        latest = spark.table(log_table).groupBy("sale_id").agg(F.max_by(values, "run").alias("sale")).select("sale_id", "sale.*")
        current = cleaning.corrected_sales(current, latest)
    path = f"{run_dir(spark, 'sale-corrections')}/changes"
    cleaning.sale_corrections(t.stg_sales, current, t.dim_stores, t.dim_products).write.parquet(path)
    changes = spark.read.parquet(path)
    catalog.publish_version(cleaning.corrected_sales(current, changes), f"{namespace}.fact_sales", f"{location}/fact_sales")
    # Runs are numbered, as two may have the same time.
    run = (spark.table(log_table).agg(F.max("run")).first()[0] or 0) + 1 if logged else 1
    entries = changes.withColumn("run", F.lit(run).cast("long")).withColumn("corrected_at", timestamp_ntz(run_ts))
    if logged:
        entries.write.insertInto(log_table)
    else:
        catalog.publish_version(entries, log_table, f"{location}/sale_corrections")
    return changes


_INVENTORY_DELTA_SQL = f"""
SELECT * FROM (
  SELECT {sql_int('store_id', 64)} AS store_id, {sql_int('product_id', 64)} AS product_id,
         {sql_int('stock_on_hand')} AS stock_on_hand, stock_on_hand AS raw_stock,
         coalesce(store_id, '') || '|' || coalesce(product_id, '') AS key_text
  FROM stg_inventory) c
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_inventory f WHERE f.store_id = c.store_id AND f.product_id = c.product_id)
"""

_PRODUCT_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {sql_int('product_id', 64)} AS product_id, product_name, product_category,
         {sql_money('product_cost')} AS product_cost, {sql_money('product_price')} AS product_price,
         product_id AS key_text,
         (product_cost IS NOT NULL AND {sql_money('product_cost')} IS NULL)
         OR (product_price IS NOT NULL AND {sql_money('product_price')} IS NULL) AS bad
  FROM stg_products) c
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)
"""

_STORE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {sql_int('store_id', 64)} AS store_id, store_name, store_city, store_location,
         {sql_date('store_open_date')} AS store_open_date, store_id AS key_text,
         store_open_date IS NOT NULL AND {sql_date('store_open_date')} IS NULL AS bad
  FROM stg_stores) c
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_stores)
"""

_SALES_DELTA_SQL = f"""
SELECT * FROM (
  SELECT {sql_int('sale_id', 64)} AS sale_id, sale_id AS raw_id,
         (date IS NOT NULL AND {sql_date('date')} IS NULL)
         OR (store_id IS NOT NULL AND {sql_int('store_id', 64)} IS NULL)
         OR (product_id IS NOT NULL AND {sql_int('product_id', 64)} IS NULL)
         OR (units IS NOT NULL AND {sql_int('units')} IS NULL) AS bad,
         {sql_int('store_id', 64)} AS store_id, {sql_int('product_id', 64)} AS product_id
  FROM stg_sales) c
WHERE sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = c.sale_id)
"""

FIND_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH pd AS ({_PRODUCT_ROWS_SQL}), sd AS ({_STORE_ROWS_SQL}), id AS ({_INVENTORY_DELTA_SQL}),
sa AS ({_SALES_DELTA_SQL})
SELECT 'products' AS target, 'null_key' AS rule, product_id AS key_text FROM stg_products
WHERE {sql_int('product_id', 64)} IS NULL
UNION ALL SELECT 'stores', 'null_key', store_id FROM stg_stores WHERE {sql_int('store_id', 64)} IS NULL
UNION ALL SELECT 'inventory', 'null_key', coalesce(store_id, '') || '|' || coalesce(product_id, '')
FROM stg_inventory WHERE {sql_int('store_id', 64)} IS NULL OR {sql_int('product_id', 64)} IS NULL
UNION ALL SELECT 'sales', 'null_key', sale_id FROM stg_sales WHERE {sql_int('sale_id', 64)} IS NULL
UNION ALL SELECT 'calendar', 'null_key', date FROM stg_calendar WHERE {sql_date('date')} IS NULL
UNION ALL SELECT 'products', 'duplicate_key', key_text FROM pd
WHERE product_id IN (SELECT product_id FROM ({LOAD_PRODUCTS_SQL}) GROUP BY product_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'stores', 'duplicate_key', key_text FROM sd
WHERE store_id IN (SELECT store_id FROM ({LOAD_STORES_SQL}) GROUP BY store_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'sales', 'duplicate_key', raw_id FROM sa
WHERE sale_id IN (SELECT sale_id FROM sa GROUP BY sale_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'products', 'null_name', key_text FROM pd WHERE product_name IS NULL
UNION ALL SELECT 'stores', 'null_name', key_text FROM sd WHERE store_name IS NULL
UNION ALL SELECT 'products', 'too_long', key_text FROM pd
WHERE length(product_name) > 255 OR length(product_category) > 100
UNION ALL SELECT 'stores', 'too_long', key_text FROM sd
WHERE length(store_name) > 255 OR length(store_city) > 100 OR length(store_location) > 100
UNION ALL SELECT 'products', 'bad_cast', key_text FROM pd WHERE bad
UNION ALL SELECT 'stores', 'bad_cast', key_text FROM sd WHERE bad
UNION ALL SELECT 'inventory', 'bad_cast', key_text FROM id WHERE raw_stock IS NOT NULL AND stock_on_hand IS NULL
UNION ALL SELECT 'sales', 'bad_cast', raw_id FROM sa WHERE bad
"""

FIND_ORPHAN_KEYS_SQL = f"""
WITH pd AS ({_PRODUCT_ROWS_SQL}), sd AS ({_STORE_ROWS_SQL}), id AS ({_INVENTORY_DELTA_SQL}),
sa AS ({_SALES_DELTA_SQL}),
stores AS (SELECT store_id FROM dim_stores UNION SELECT store_id FROM sd),
products AS (SELECT product_id FROM dim_products UNION SELECT product_id FROM pd),
children AS (
  SELECT 'stg_sales' AS source, store_id, product_id FROM sa
  UNION ALL SELECT 'stg_inventory', store_id, product_id FROM id
  UNION ALL SELECT 'fact_sales', store_id, product_id FROM fact_sales
  UNION ALL SELECT 'fact_inventory', store_id, product_id FROM fact_inventory
  UNION ALL SELECT 'reorder_requests', store_id, product_id FROM reorder_requests)
SELECT source, 'store_id' AS column_name, store_id AS key_value, COUNT(*) AS n_rows FROM children
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores) GROUP BY 1, 2, 3
UNION ALL
SELECT source, 'product_id', product_id, COUNT(*) FROM children
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY 1, 2, 3
"""


def find_constraint_violations(spark: SparkSession, root: str,
                               run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Staged rows that would break a key, not-null, length or type rule of the star."""
    return constraint_violations(Deltas(Tables(spark, root), run_ts))


def find_orphan_keys(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Store and product ids without a parent, counting the batch's own new dimension rows."""
    return orphan_keys(Deltas(Tables(spark, root), run_ts))


# --- the all-or-nothing batch -----------------------------------------------

TARGET_TABLES = {"products": "dim_products", "stores": "dim_stores", "inventory": "fact_inventory",
                 "sales": "fact_sales", "calendar": "dim_calendar"}


class BatchRejected(RuntimeError):
    """The staging batch broke constraints; no table was changed."""

    def __init__(self, summary: list, offending: list, path: str):
        self.summary = summary
        self.offending = offending
        self.path = path  # the table of all offending rows
        lines = [f"{r['target']}: {r['violations']} violation(s)" for r in summary if r["violations"]]
        sample = [f"{r['target']}/{r['rule']}: {r['key_text']!r}" for r in offending]
        super().__init__("batch rejected; " + "; ".join(lines) + "; e.g. " + ", ".join(sample) + f"; all of them: {path}")


@dataclass
class BatchResult:
    summary: DataFrame
    loaded: bool


def _materialise(spark: SparkSession, d: Deltas, folder: str) -> Deltas:
    """Write each delta (with its validation helpers) once and read it back."""
    for name in ("products", "stores", "inventory", "sales", "calendar"):
        getattr(d, name).write.mode("errorifexists").parquet(f"{folder}/{name}")
        setattr(d, name, spark.read.parquet(f"{folder}/{name}"))
    return d


def run_star_batch(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS,
                   strict: bool = True, sample: int = 20, sale_index: str | None = None) -> BatchResult:
    """Clean, validate and (only if everything is valid) append the batch to the star.

    Readers of a table folder see all new rows or none, wherever a run stops. The tables of a
    catalog namespace are appended to one by one; the next run completes what a stopped one began. With
    ``strict`` a rejected batch raises ``BatchRejected``, which names some offending rows
    (orphaned keys included) and the table that holds them all.
    ``sale_index`` names a bucketed index of loaded sale ids (see
    ``sources.key_index``); new sales are then checked against it without
    shuffling the fact's ids, and their ids are added to it after the load.
    """
    t = Tables(spark, root)
    work = run_dir(spark, "star-batch")
    index = spark.table(sale_index) if sale_index else None
    d = _materialise(spark, Deltas(t, run_ts, index), f"{work}/deltas")
    violations = constraint_violations(d)
    orphans = orphan_keys(d)
    summary_rows = batch_summary(d, violations, orphans).collect()
    counts = None
    for target, table in TARGET_TABLES.items():
        part = t[table].agg(F.count(F.lit(1)).alias("n")).select(F.lit(target).alias("target"), "n")
        counts = part if counts is None else counts.unionByName(part)
    before = {r["target"]: r["n"] for r in counts.collect()}
    loaded = all(r["violations"] == 0 for r in summary_rows)
    if loaded:
        deltas = d.rows()
        namespace = catalog_namespace(root)
        if namespace is None:
            loads.publish_load(spark, root, {table: deltas[target] for target, table in TARGET_TABLES.items()})
        else:
            for target, table in TARGET_TABLES.items():
                deltas[target].write.insertInto(f"{namespace}.{table}")
        if sale_index:
            key_index.append_keys(spark, deltas["sales"].select("sale_id"), sale_index)
    out = [(r["target"], r["rows_new"], r["violations"], loaded,
            before[r["target"]] + (r["rows_new"] if loaded else 0)) for r in summary_rows]
    order = list(TARGET_TABLES)
    out.sort(key=lambda r: order.index(r[0]))
    summary = spark.createDataFrame(
        out, "target string, rows_new bigint, violations bigint, loaded boolean, rows_after bigint")
    if not loaded and strict:
        missing = orphans.select(F.col("source").alias("target"), F.concat(F.lit("unknown_"), "column_name").alias("rule"),
                                 F.col("key_value").cast("string").alias("key_text"))
        violations.select("target", "rule", "key_text").unionByName(missing).write.parquet(f"{work}/offending")
        offending = spark.read.parquet(f"{work}/offending")
        named = offending.orderBy("target", "rule", F.col("key_text").asc_nulls_last()).limit(sample).collect()
        raise BatchRejected([r.asDict() for r in summary_rows], [r.asDict() for r in named], f"{work}/offending")
    return BatchResult(summary, loaded)


def load_star_batch(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Per target: new rows, violations, whether the batch loaded, and rows afterwards."""
    return run_star_batch(spark, root, run_ts, strict=False).summary


# --- table setup and clustered writes ---------------------------------------


def create_star_tables(spark: SparkSession, root: str, namespace: str | None = None,
                       reset: bool = False) -> DataFrame:
    """Declare the eleven tables with the schemas found under ``root``; report the catalog.

    Creating again without ``reset`` keeps existing tables and rows.
    """
    t = Tables(spark, root)
    names = list(ALL_TABLES)
    schemas = {name: t[name].schema for name in names}
    location = run_dir(spark, "catalog")
    namespace = namespace or "shelfcast_" + location.rsplit("-", 1)[-1]
    catalog.create_star_tables(spark, namespace, location, schemas, reset=reset)
    catalog.create_star_tables(spark, namespace, location, schemas, reset=False)
    return catalog.describe_tables(spark, namespace, names)


MARCH_2024 = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))

WRITE_SALES_BY_DATE_SQL = """
SELECT * FROM fact_sales WHERE sale_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def write_sales_by_date(spark: SparkSession, root: str, start: dt.date = MARCH_2024[0],
                        end: dt.date = MARCH_2024[1]) -> DataFrame:
    """Rewrite the sales fact clustered by date, then read one date range back."""
    sales = Tables(spark, root).fact_sales
    path = run_dir(spark, "sales-by-date")
    clustered.write_date_clustered(sales, path)
    return clustered.read_date_range(spark, path, start, end, sales.columns)
