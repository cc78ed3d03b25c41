"""Streaming jobs over the staged sales, run to completion on what is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory as inv
from ..operators import sales as sl
from ..session import run_dir
from ..sources import catalog
from ..sources.tables import Tables, catalog_namespace, is_folder, table_path
from ..streaming import sales_stream as ss
from ..streaming import stock_alerts
from .staging import sql_date, sql_int


def _files_of(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """The folder that a table of ``root`` is streamed from and, if it is a single file there, its name."""
    namespace = catalog_namespace(root)
    if namespace is not None:
        # A catalog table is streamed from the files behind it.
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.{table}").where("col_name = 'Location'")
        return location.first()["data_type"], None
    path = table_path(spark, root, table)
    if is_folder(spark, path):
        return path, None
    folder, name = path.rsplit("/", 1)
    return folder, name


def _staged_stream(spark: SparkSession, root: str) -> DataFrame:
    return ss.read_staged_sales(spark, *_files_of(spark, root, "stg_sales"))


def sales_stream_results(spark: SparkSession, root: str, out: str | None = None) -> ss.StreamHandles:
    """Run the continuous sales load over ``root``'s staging into ``out`` (resumable)."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "sales-stream")
    return ss.load_stream(_staged_stream(spark, root), t.fact_sales, t.dim_stores, t.dim_products, out)


def stream_sales_into_star(spark: SparkSession, root: str, append: bool = False, out: str | None = None) -> DataFrame:
    """Rows the streaming load appends to the sales fact: one per cleanly loaded new sale id.

    Rows that cannot load are written to a quarantine table. A run with the ``out`` folder
    of an earlier one resumes where that stopped.

    With ``append`` (for a star whose ``fact_sales`` is a folder) the rows are
    also added to the fact, once: rerunning adds only ids still missing.
    """
    handles = sales_stream_results(spark, root, out)
    ss.write_quarantine(spark, handles)
    if append:
        ss.append_accepted(spark, handles, table_path(spark, root, "fact_sales"))
    return ss.accepted_sales(spark, handles)


def stream_sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows the streaming load could not load, with their reason, as a quarantine table."""
    handles = sales_stream_results(spark, root)
    return ss.write_quarantine(spark, handles)


def stream_store_daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Running units and distinct sales per store and day over the staged sales stream."""
    handles = ss.store_totals_stream(_staged_stream(spark, root), run_dir(spark, "store-daily-stream"))
    return ss.store_daily_units(spark, handles)


def refresh_sales_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Renew the published daily totals on the days that the newest staged sales touch; returns all of them.

    The table ``sales_totals`` is built once from the whole fact. From then on only the touched days
    are read from the fact, which must hold all earlier batches, and summed anew together with the
    batch; the other days keep their stored rows. So the same batch can be given again.
    """
    t = Tables(spark, root)
    namespace, location = catalog.star_namespace(spark, root)
    table = f"{namespace}.sales_totals"
    batch = stream_sales_into_star(spark, root, out=out)
    counted = batch.where("sale_date IS NOT NULL").join(t.dim_products.select("product_id"), "product_id", "left_semi")
    touched = F.col("sale_date").isin([r.sale_date for r in counted.select("sale_date").distinct().collect()])
    if not catalog.table_exists(spark, table):
        catalog.publish_version(sl.daily_totals(t.fact_sales, t.dim_products, t.dim_stores), table, f"{location}/sales_totals")
    sales = t.fact_sales.where(touched).unionByName(batch.where(touched))
    renewed = sl.daily_totals(sales, t.dim_products, t.dim_stores)
    totals = spark.table(table).where(~touched).unionByName(renewed)
    catalog.publish_version(totals, table, f"{location}/sales_totals")
    return spark.table(table).withColumn("renewed", touched)


def stream_reorder_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One alert for each shortage in the log of stock levels, read as a stream.

    A run with the ``out`` folder of an earlier one goes on where that stopped.
    """
    out = out or run_dir(spark, "reorder-alerts")
    rates = f"{run_dir(spark, 'reorder-rates')}/weekly"
    inv.weekly_velocity(Tables(spark, root).fact_sales).write.parquet(rates)
    return stock_alerts.run_alerts(_stream_of(spark, root, "stock_history"), spark.read.parquet(rates), out)


def _stream_of(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of ``root`` as a stream of the files behind it."""
    folder, name = _files_of(spark, root, table)
    stream = spark.readStream.schema(Tables(spark, root)[table].schema)
    return (stream.option("pathGlobFilter", name) if name else stream).parquet(folder)


# SQL statements of the streams' final results, over the staged and star tables.

_PARSED_STAGED_SQL = f"""
SELECT sale_id AS raw_sale_id, date AS raw_date, store_id AS raw_store_id, product_id AS raw_product_id,
       units AS raw_units, {sql_int('sale_id', 64)} AS sale_id, {sql_date('date')} AS sale_date,
       {sql_int('store_id', 64)} AS store_id, {sql_int('product_id', 64)} AS product_id,
       {sql_int('units')} AS units
FROM stg_sales
"""

_CLASSIFIED_SQL = f"""
p AS ({_PARSED_STAGED_SQL}),
c AS (
  SELECT p.*, coalesce((raw_date IS NULL OR sale_date IS NOT NULL) AND (raw_units IS NULL OR units IS NOT NULL)
         AND (raw_store_id IS NULL OR store_id IN (SELECT store_id FROM dim_stores))
         AND (raw_product_id IS NULL OR product_id IN (SELECT product_id FROM dim_products)), false) AS clean
  FROM p WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM fact_sales)),
g AS (
  SELECT sale_id, bool_and(clean) AND COUNT(DISTINCT concat_ws('|', coalesce(CAST(sale_date AS VARCHAR), '~'),
         coalesce(CAST(store_id AS VARCHAR), '~'), coalesce(CAST(product_id AS VARCHAR), '~'),
         coalesce(CAST(units AS VARCHAR), '~'))) = 1 AS accepted
  FROM c WHERE sale_id IS NOT NULL GROUP BY sale_id)
"""

STREAM_SALES_INTO_STAR_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT DISTINCT c.sale_id, c.sale_date, c.store_id, c.product_id, c.units
FROM c JOIN g ON c.sale_id = g.sale_id WHERE g.accepted
"""

STREAM_SALES_QUARANTINE_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT raw_sale_id AS sale_id, raw_date AS date, raw_store_id AS store_id, raw_product_id AS product_id,
       raw_units AS units, 'bad_sale_id' AS reason
FROM c WHERE sale_id IS NULL
UNION ALL
SELECT raw_sale_id, raw_date, raw_store_id, raw_product_id, raw_units,
       CASE WHEN clean THEN 'conflict' ELSE 'bad_value' END
FROM c JOIN g ON c.sale_id = g.sale_id WHERE NOT g.accepted
"""

STREAM_STORE_DAILY_UNITS_SQL = f"""
WITH p AS ({_PARSED_STAGED_SQL}),
v AS (SELECT DISTINCT sale_id, sale_date, store_id, units FROM p
      WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL AND store_id IS NOT NULL AND units IS NOT NULL),
ok AS (SELECT sale_id FROM v GROUP BY sale_id HAVING COUNT(*) = 1)
SELECT store_id, sale_date, CAST(SUM(units) AS BIGINT) AS units, COUNT(*) AS n_sales
FROM v JOIN ok USING (sale_id) GROUP BY store_id, sale_date
"""

REFRESH_SALES_TOTALS_SQL = f"""
WITH b AS ({STREAM_SALES_INTO_STAR_SQL}),
a AS (SELECT sale_date, store_id, product_id, units, false AS new FROM fact_sales
      UNION ALL SELECT sale_date, store_id, product_id, units, true FROM b)
SELECT sale_date, product_category, store_location, COUNT(*) AS n_sales, CAST(coalesce(SUM(units), 0) AS BIGINT) AS units,
       CAST(coalesce(SUM(units * product_price), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(SUM(units * (product_price - product_cost)), 0) AS DECIMAL(38,2)) AS profit,
       bool_or(bool_or(new)) OVER (PARTITION BY sale_date) AS renewed
FROM a JOIN dim_products USING (product_id) LEFT JOIN dim_stores USING (store_id)
WHERE sale_date IS NOT NULL GROUP BY sale_date, product_category, store_location
"""

STREAM_REORDER_ALERTS_SQL = """
WITH v AS (SELECT store_id, product_id, SUM(units) AS u FROM fact_sales
           WHERE sale_date >= (SELECT CAST(MAX(sale_date) - INTERVAL 28 DAY AS DATE) FROM fact_sales) GROUP BY ALL),
h AS (SELECT *, MAX(recorded_at) OVER (PARTITION BY store_id, product_id ORDER BY record_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM stock_history WHERE record_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
                           AND stock_on_hand IS NOT NULL AND recorded_at IS NOT NULL),
l AS (SELECT h.*, coalesce(2 * stock_on_hand < u, false) AS low FROM h LEFT JOIN v USING (store_id, product_id)
      WHERE latest IS NULL OR recorded_at >= latest)
SELECT record_id, store_id, product_id, stock_on_hand, recorded_at FROM l
QUALIFY low AND NOT coalesce(lag(low) OVER (PARTITION BY store_id, product_id ORDER BY record_id), false)
"""
