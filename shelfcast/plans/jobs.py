"""Scheduled jobs: reorder queue, stock levels, price history and the nightly star refresh."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids
from ..functions.parsing import timestamp_ntz
from ..operators import inventory as inv
from ..operators import prices
from ..session import run_dir
from ..sources import catalog
from ..sources.tables import Tables
from .forecasting import run_company_forecast
from .loading import BATCH_RUN_TS, run_star_batch

log = logging.getLogger(__name__)

HIGH_WATER_PROPERTY = "shelfcast.max_issued_request_id"
RUN_PROPERTY = "shelfcast.refreshed_for_run"


def publish_reorder_queue(spark: SparkSession, root: str, full_name: str, location: str,
                          run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Rebuild the reorder queue and publish it as the table ``full_name``.

    The current queue is the catalog table when it exists, otherwise the
    ``reorder_requests`` table under ``root``. The new version is written in
    full, then the table is switched to it in one catalog step; the highest id
    ever issued is kept as a table property so no id is handed out twice. A
    queue already refreshed for the same ``run_ts`` and suggestions is left as it
    is, so a rerun changes nothing unless stock or sales have changed.
    """
    t = Tables(spark, root)
    suggestions = inv.reorder_suggestions(t.fact_inventory, t.fact_sales)
    exists = catalog.table_exists(spark, full_name)
    if exists and catalog.table_property(spark, full_name, RUN_PROPERTY) == run_ts.isoformat():
        pending = spark.table(full_name).where("status = 'Pending'").select(*suggestions.columns)
        if pending.exceptAll(suggestions).isEmpty() and suggestions.exceptAll(pending).isEmpty():
            return spark.table(full_name)
    current = spark.table(full_name) if exists else t.reorder_requests
    # Pending requests leave the queue, so their ids count before they go.
    high_water = max(int(catalog.table_property(spark, full_name, HIGH_WATER_PROPERTY) or 0),
                     int(current.agg(F.max("request_id")).first()[0] or 0))
    new_queue = inv.refresh_reorder_queue(current, suggestions, run_ts, issued_high_water=high_water)
    path = catalog.publish_version(new_queue, full_name, location)
    issued = spark.read.parquet(path).agg(F.max("request_id")).first()[0]
    mark = max(high_water, int(issued or 0))
    spark.sql(f"ALTER TABLE {full_name} SET TBLPROPERTIES "
              f"('{HIGH_WATER_PROPERTY}'='{mark}', '{RUN_PROPERTY}'='{run_ts.isoformat()}')")
    return spark.table(full_name)


def refresh_reorder_queue(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """The whole new reorder queue: non-pending requests kept, pending ones replaced."""
    namespace, location = catalog.star_namespace(spark, root)
    return publish_reorder_queue(spark, root, f"{namespace}.reorder_requests", f"{location}/reorder_requests",
                                 run_ts)


def refresh_stock_levels(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Bring the inventory up to date with the staged stock extract; returns all of it.

    New levels of pairs in the inventory are first appended to the published
    ``stock_history``, then the inventory is published in one step. A repeated run with the
    same ``run_ts`` logs no level twice, so an interrupted one can simply be started again.
    """
    t = Tables(spark, root)
    namespace, location = catalog.star_namespace(spark, root)
    inventory_table, log_table = f"{namespace}.fact_inventory", f"{namespace}.stock_history"
    inventory = spark.table(inventory_table) if catalog.table_exists(spark, inventory_table) else t.fact_inventory
    if not catalog.table_exists(spark, log_table):
        catalog.publish_version(t.stock_history, log_table, f"{location}/stock_history")
    history = spark.table(log_table)
    levels = inv.new_stock_levels(t.stg_inventory)
    refreshed = f"{run_dir(spark, 'stock-levels')}/inventory"
    inv.refresh_stock(inventory, levels, t.dim_stores, t.dim_products, run_ts).write.parquet(refreshed)
    refreshed = spark.read.parquet(refreshed)

    now = timestamp_ntz(run_ts)
    logged = history.where(F.col("recorded_at") == now).select(*inv.PAIR)
    fresh = (levels.join(refreshed.select(*inv.PAIR), inv.PAIR, "left_semi").join(logged, inv.PAIR, "left_anti")
             .select(*inv.PAIR, F.col("level").alias("stock_on_hand")))
    records = assign_ids(fresh, "record_id", history.select(F.max("record_id")).scalar())
    records.withColumn("recorded_at", now).select(*history.columns).write.insertInto(log_table)
    catalog.publish_version(refreshed, inventory_table, f"{location}/fact_inventory")
    return spark.table(inventory_table)


def version_product_prices(spark: SparkSession, root: str, change_date: dt.date = BATCH_RUN_TS.date()) -> DataFrame:
    """Old and new cost and price of every product, published as the table ``price_history``.

    Later runs continue the published table; products loaded since then join it.
    """
    t = Tables(spark, root)
    namespace, location = catalog.star_namespace(spark, root)
    table = f"{namespace}.price_history"
    versions = prices.first_versions(t.dim_products)
    if catalog.table_exists(spark, table):
        published = spark.table(table)
        versions = published.unionByName(versions.join(published.select("product_id"), "product_id", "left_anti"))
    catalog.publish_version(prices.next_versions(versions, prices.price_offers(t.stg_products), change_date),
                            table, f"{location}/price_history")
    return spark.table(table)


@dataclass
class NightlyResult:
    load_summary: DataFrame
    loaded: bool
    queue: DataFrame
    forecast_published: bool


def run_nightly(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                namespace: str | None = None, location: str | None = None) -> NightlyResult:
    """Load the staging batch, then rebuild the reorder queue and the forecast.

    A rejected load is reported (and leaves the star unchanged) but does not
    stop the queue and forecast, which then run on the star as it stands. ``run_ts``
    is the current time by default.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    if namespace is None or location is None:
        namespace, location = catalog.star_namespace(spark, root)
    batch = run_star_batch(spark, root, run_ts, strict=False)
    if not batch.loaded:
        log.warning("staging batch rejected; star left unchanged:\n%s",
                    "\n".join(str(r) for r in batch.summary.collect()))
    queue = publish_reorder_queue(spark, root, f"{namespace}.reorder_requests",
                                  f"{location}/reorder_requests", run_ts)
    fc = run_company_forecast(spark, root, run_ts=run_ts, namespace=namespace,
                              gold_location=f"{location}/gold")
    return NightlyResult(batch.summary, batch.loaded, queue, fc.published)


def nightly_star_refresh(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """The nightly run; returns the new reorder queue."""
    return run_nightly(spark, root, run_ts).queue
