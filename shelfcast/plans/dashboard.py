"""The dashboard refresh: every table behind both pages, published together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory as inv
from ..operators import sales as sl
from ..session import run_dir
from ..sources import catalog
from ..sources.tables import Tables
from .forecasting import company_model, expected_revenue, fitted_against_actual, timeline


def publish_dashboard(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Publish the tables of both dashboard pages; returns the rows published in each.

    Each star table is opened once, so all results rest on the same files, and one fitted
    model serves every company-wide forecast. The tables are views of the star's namespace
    and change in one step.
    """
    t = Tables(spark, root)
    sales, products = t.fact_sales, t.dim_products
    work = run_dir(spark, "dashboard")
    gold, metrics = company_model(sales, work, run_ts or dt.datetime.now().replace(microsecond=0))
    inv.stockout_risk(t.fact_inventory, sales).write.parquet(f"{work}/risk")
    risk = spark.read.parquet(f"{work}/risk")
    pages = {
        1: {
            "headline_kpis": sl.headline_kpis(sales, products),
            "kpis_year_over_year": sl.kpis_year_over_year(sales, products),
            "monthly_revenue_yoy": sl.monthly_revenue_yoy(sales, products),
            "revenue_by_category": sl.revenue_by_category(sales, products),
            "sales_by_location": sl.sales_by_location(sales, products, t.dim_stores),
            "top_products_by_revenue": sl.top_products(sales, products, 10),
        },
        2: {
            "forecast_revenue": expected_revenue(gold, sales, products),
            "model_metrics": metrics,
            "earliest_stockout": inv.earliest_stockout(risk),
            "inventory_health": inv.inventory_health(risk),
            "forecast_timeline": timeline(gold, sales),
            "stockout_risk": risk,
            "forecast_vs_actual_by_category": fitted_against_actual(sl.daily_series_by_category(sales, products)),
        },
    }
    namespace, location = catalog.star_namespace(spark, root)
    catalog.publish_together(pages[1] | pages[2], f"{namespace}.dashboard", f"{location}/dashboard")
    names = spark.createDataFrame([(page, name) for page, tables in pages.items() for name in tables],
                                  "page int, table_name string")
    counts = spark.table(f"{namespace}.dashboard").groupBy("table_name").agg(F.count("*").alias("n_rows"))
    return names.join(counts, "table_name", "left").select("page", "table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
