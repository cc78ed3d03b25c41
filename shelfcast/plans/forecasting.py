"""Forecast jobs: the company forecast, per-series forecasts, errors and metrics.

Fitted parameters are written once to the shared work folder and read back, so
the Python fit runs exactly once per job however often its output is used, and
a lost executor never forces a refit of finished series.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import join_null_safe
from ..operators import demand
from ..operators import forecast as fc
from ..operators import sales as sl
from ..session import run_dir
from ..sources import catalog
from ..sources.tables import Tables
from .loading import BATCH_RUN_TS

SALES_PROPERTY = "shelfcast.fitted_to_sales"


def _saved(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` in the shared work area and read it back (cuts lineage)."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def fitted(series: DataFrame, keys: tuple[str, ...], job: str) -> DataFrame:
    """Fit one model per series and keep the parameter table in the shared folder."""
    return _saved(fc.fit_models(series, keys), run_dir(series.sparkSession, job) + "/params")


def _store_series(sales: DataFrame) -> DataFrame:
    return sl.daily_series(sales.where(F.col("store_id").isNotNull()), ("store_id",))


def _pair_series(sales: DataFrame) -> DataFrame:
    both = sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    return sl.daily_series(both, ("store_id", "product_id"))


# --- fitting and scoring ------------------------------------------------------


def fit_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Fitted parameters of one demand model per (store, product) series, as a stored table."""
    sales = Tables(spark, root).fact_sales
    return fitted(_pair_series(sales), ("store_id", "product_id"), "demand-model")


FUTURE_DATE_FRAME_SQL = """
WITH d AS (SELECT DISTINCT sale_date AS ds FROM fact_sales WHERE sale_date IS NOT NULL)
SELECT ds, false AS is_future FROM d
UNION ALL
SELECT CAST((SELECT MAX(ds) FROM d) + CAST(i AS INTEGER) AS DATE), true FROM range(1, 91) r(i)
"""


def future_date_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every observed sale date plus the 90 days after the last one."""
    series = sl.daily_series(Tables(spark, root).fact_sales)
    return fc.future_frame(series).select("ds", "is_future")


@dataclass
class CompanyForecast:
    forecast: DataFrame
    metrics: DataFrame | None
    published: bool


def company_model(sales: DataFrame, work: str, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Forecast and metrics row of one model of company-wide daily units.

    Both are empty with sales on fewer than two days.
    """
    series = _saved(sl.daily_series(sales), f"{work}/series")
    pred = _saved(fc.forecast(series), f"{work}/prediction")
    metrics = fc.forecast_metrics(fc.forecast_errors(pred.where(~F.col("is_future")), series), run_ts=run_ts)
    return fc.as_gold(pred), metrics.where("n_days > 0").select("mae", "mape", "rmse", "accuracy", "last_run")


def run_company_forecast(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                         gold_location: str | None = None, reports: str | None = None,
                         namespace: str | None = None) -> CompanyForecast:
    """Forecast company-wide daily units 90 days ahead and publish forecast and metrics.

    Replaces the gold tables ``<namespace>.gold_forecast`` and
    ``<namespace>.gold_model_metrics`` (new versions, switched atomically; by default in the
    star's own namespace) and writes both as headered CSV reports. With sales on fewer than two days there is no
    model, and what was published before stays.
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    work = run_dir(spark, "company-forecast")
    sales = Tables(spark, root).fact_sales
    gold, metrics = company_model(sales, work, run_ts)
    if metrics.isEmpty():
        return CompanyForecast(gold, None, False)
    star, location = catalog.star_namespace(spark, root)
    namespace, gold_location = namespace or star, gold_location or f"{location}/gold"
    reports = reports or f"{work}/reports"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    catalog.replace_table(gold, f"{namespace}.gold_forecast", f"{gold_location}/gold_forecast")
    catalog.replace_table(metrics, f"{namespace}.gold_model_metrics", f"{gold_location}/gold_model_metrics")
    spark.sql(f"ALTER TABLE `{namespace}`.gold_forecast SET TBLPROPERTIES ('{SALES_PROPERTY}'='{_fingerprint(sales)}')")
    # One row per forecast day and a single metrics row: both reports are small, single files.
    catalog.write_csv_report(spark.table(f"{namespace}.gold_forecast").orderBy("forecast_date"),
                             f"{reports}/sales_forecast", single_file=True)
    catalog.write_csv_report(spark.table(f"{namespace}.gold_model_metrics"), f"{reports}/model_metrics",
                             single_file=True)
    return CompanyForecast(spark.table(f"{namespace}.gold_forecast"),
                           spark.table(f"{namespace}.gold_model_metrics"), True)


def _fingerprint(sales: DataFrame) -> str:
    """A number that changes with the daily units a company forecast is fitted to."""
    days = sl.daily_series(sales).agg(F.count("*"), F.sum(F.xxhash64("ds", "y").cast("decimal(38,0)")))
    return ":".join(map(str, days.first()))


def current_company_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The star's published company forecast, renewed first if its sales have changed since."""
    table = f"{catalog.star_namespace(spark, root)[0]}.gold_forecast"
    if catalog.table_property(spark, table, SALES_PROPERTY) == _fingerprint(Tables(spark, root).fact_sales):
        return spark.table(table)
    return run_company_forecast(spark, root).forecast


def company_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The published company forecast: fitted history plus 90 future days with an 80% band."""
    return run_company_forecast(spark, root).forecast


def _per_series(spark: SparkSession, series: DataFrame, keys: tuple[str, ...], job: str) -> DataFrame:
    """Fit and score every series in one pass; the predictions are stored once."""
    pred = _saved(fc.forecast(series, keys), run_dir(spark, job) + "/prediction")
    return fc.as_gold(pred, keys)


def forecast_per_category(spark: SparkSession, root: str) -> DataFrame:
    """90-day forecasts with bands for every product category, fitted in parallel."""
    t = Tables(spark, root)
    series = sl.daily_series_by_category(t.fact_sales, t.dim_products)
    return _per_series(spark, series, ("product_category",), "forecast-category")


def forecast_per_store(spark: SparkSession, root: str) -> DataFrame:
    """90-day forecasts with bands for every store, fitted in parallel."""
    return _per_series(spark, _store_series(Tables(spark, root).fact_sales), ("store_id",), "forecast-store")


def forecast_per_store_product(spark: SparkSession, root: str) -> DataFrame:
    """90-day forecasts with bands for every (store, product) series, fitted in parallel."""
    return _per_series(spark, _pair_series(Tables(spark, root).fact_sales),
                       ("store_id", "product_id"), "forecast-store-product")


def forecast_run_metrics(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Publish the category, store and store-product forecasts with the fit metrics of every series.

    Each level becomes a table ``forecast_per_<level>`` of the star's namespace, and the
    metrics of the same fitted models the table ``forecast_run_metrics``, which is returned.
    """
    t = Tables(spark, root)
    namespace, location = catalog.star_namespace(spark, root)
    work = run_dir(spark, "forecast-levels")
    levels = {
        "category": (("product_category",), sl.daily_series_by_category(t.fact_sales, t.dim_products)),
        "store": (("store_id",), _store_series(t.fact_sales)),
        "store_product": (("store_id", "product_id"), _pair_series(t.fact_sales)),
    }
    metrics = None
    for level, (keys, series) in levels.items():
        pred = _saved(fc.forecast(series, keys, actual=True), f"{work}/{level}/prediction")
        table = f"forecast_per_{level}"
        catalog.replace_table(fc.as_gold(pred, keys), f"{namespace}.{table}", f"{location}/{table}")
        part = fc.forecast_metrics(fc.fitted_errors(pred, keys), keys, run_ts).withColumn("level", F.lit(level))
        metrics = part if metrics is None else metrics.unionByName(part, allowMissingColumns=True)
    metrics = metrics.select("level", "product_category", "store_id", "product_id", "n_days", "mae", "mape", "rmse",
                             "accuracy", "last_run")
    catalog.replace_table(metrics, f"{namespace}.forecast_run_metrics", f"{location}/forecast_run_metrics")
    return spark.table(f"{namespace}.forecast_run_metrics")


def forecast_vs_actual_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Fitted against actual daily units per category over the history."""
    t = Tables(spark, root)
    return fitted_against_actual(sl.daily_series_by_category(t.fact_sales, t.dim_products))


def fitted_against_actual(series: DataFrame) -> DataFrame:
    """Fitted and actual units of each category and day of ``series``."""
    keys = ("product_category",)
    work = run_dir(series.sparkSession, "fit-vs-actual")
    series = _saved(series, f"{work}/series")
    fitted_days = _saved(fc.forecast(series, keys).where(~F.col("is_future")), f"{work}/fitted")
    joined = join_null_safe(series, fitted_days.select(*keys, "ds", "yhat"), [*keys, "ds"], "left")
    return joined.select("product_category", "ds", F.col("y").alias("actual_units"),
                         F.col("yhat").alias("fitted_units"))


def forecast_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Chart data: actuals, prediction and band per date, flagging future dates."""
    return timeline(current_company_forecast(spark, root), Tables(spark, root).fact_sales)


def timeline(gold: DataFrame, sales: DataFrame) -> DataFrame:
    """A company forecast next to the actual units, flagging dates after the last sale."""
    series = sl.daily_series(sales)
    last = sales.select(F.max("sale_date")).scalar()
    return (gold.join(series.withColumnRenamed("ds", "forecast_date"), "forecast_date", "left")
            .select("forecast_date", F.col("y").alias("actual_units"), "predicted_units", "min_expected",
                    "max_expected", (F.col("forecast_date") > last).alias("is_future")))


def forecast_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Expected revenue of the next 90 days: future forecast units x historical revenue per unit."""
    t = Tables(spark, root)
    return expected_revenue(current_company_forecast(spark, root), t.fact_sales, t.dim_products)


def expected_revenue(gold: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Value the future units of a company forecast at the historical revenue per unit.

    Both inputs reduce to sums, so they are stacked and aggregated together in
    one pass instead of joining two one-row frames.
    """
    last = sales.select(F.max("sale_date")).scalar()
    none = F.lit(None).cast("double")
    future = gold.where(F.col("forecast_date") > last).select(
        F.col("predicted_units").alias("fu"), none.alias("rev"), none.alias("units"))
    valued = sl.value_units(sl.units_by(sales, "product_id"), products).select(
        none.alias("fu"), F.col("revenue").cast("double").alias("rev"), F.col("units").cast("double").alias("units"))
    sums = future.unionByName(valued).agg(F.sum("fu").alias("forecast_units"),
                                          F.try_divide(F.sum("rev"), F.sum("units")).alias("revenue_per_unit"))
    return sums.select("forecast_units", "revenue_per_unit",
                       (F.col("forecast_units") * F.col("revenue_per_unit")).alias("forecast_revenue"))


# --- error metrics with stand-in predictions ----------------------------------

FORECAST_ERRORS_SQL = """
WITH s AS (SELECT sale_date AS ds, SUM(units) AS y FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT a.ds, CAST(a.y AS DOUBLE) AS y, CAST(p.y AS DOUBLE) AS yhat, CAST(abs(a.y - p.y) AS DOUBLE) AS abs_error,
       CASE WHEN a.y <> 0 THEN CAST(abs(a.y - p.y) AS DOUBLE) / a.y END AS pct_error
FROM s a JOIN s p ON p.ds = CAST(a.ds - INTERVAL 7 DAY AS DATE)
WHERE a.y IS NOT NULL AND p.y IS NOT NULL
"""


def _stand_in_errors(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return fc.forecast_errors(fc.seasonal_naive(series, keys), series, keys)


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per-day errors of week-ago stand-in predictions against actual daily units."""
    series = sl.daily_series(Tables(spark, root).fact_sales)
    return _stand_in_errors(series)


FORECAST_METRICS_SQL = f"""
WITH e AS ({FORECAST_ERRORS_SQL})
SELECT COUNT(*) AS n_days, AVG(abs_error) AS mae, AVG(pct_error) AS mape,
       sqrt(AVG(abs_error * abs_error)) AS rmse, 1 - AVG(pct_error) AS accuracy,
       TIMESTAMP '2024-04-01 06:00:00' AS last_run
FROM e
"""


def forecast_metrics(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """One row of MAE, MAPE, RMSE, accuracy and run time for the stand-in predictions."""
    series = sl.daily_series(Tables(spark, root).fact_sales)
    return fc.forecast_metrics(_stand_in_errors(series), run_ts=run_ts)


FORECAST_METRICS_BY_CATEGORY_SQL = """
WITH s AS (SELECT p.product_category, f.sale_date AS ds, SUM(f.units) AS y
           FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
           WHERE f.sale_date IS NOT NULL GROUP BY p.product_category, f.sale_date),
e AS (SELECT a.product_category, CAST(abs(a.y - p.y) AS DOUBLE) AS ae,
             CASE WHEN a.y <> 0 THEN CAST(abs(a.y - p.y) AS DOUBLE) / a.y END AS pe
      FROM s a JOIN s p ON p.product_category IS NOT DISTINCT FROM a.product_category
                       AND p.ds = CAST(a.ds - INTERVAL 7 DAY AS DATE)
      WHERE a.y IS NOT NULL AND p.y IS NOT NULL)
SELECT product_category, COUNT(*) AS n_days, AVG(ae) AS mae, AVG(pe) AS mape, sqrt(AVG(ae * ae)) AS rmse,
       1 - AVG(pe) AS accuracy
FROM e GROUP BY product_category
"""


def forecast_metrics_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The same fit metrics for each product category's daily series."""
    t = Tables(spark, root)
    series = sl.daily_series_by_category(t.fact_sales, t.dim_products)
    return fc.forecast_metrics(_stand_in_errors(series, ("product_category",)), ("product_category",))


def forecast_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per category: accuracy on the last 90 days when fitted without them, against a weekday-mean baseline."""
    t = Tables(spark, root)
    series = _saved(sl.daily_series_by_category(t.fact_sales, t.dim_products),
                    run_dir(spark, "holdout") + "/series")
    return fc.holdout_accuracy(series, ("product_category",))


WATCH_FORECAST_ERRORS_SQL = """
WITH RECURSIVE s AS (
  SELECT store_id, sale_date AS ds, SUM(units) AS y FROM fact_sales
  WHERE sale_date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL HAVING SUM(units) IS NOT NULL),
e AS (SELECT a.store_id, a.ds, a.y - AVG(b.y) AS e FROM s a JOIN s b
      ON b.store_id = a.store_id AND date_diff('day', b.ds, a.ds) IN (7, 14, 21, 28) GROUP BY a.store_id, a.ds, a.y),
n AS (SELECT store_id, ds, e / nullif(sqrt(AVG(e * e) OVER (PARTITION BY store_id)), 0) AS e,
             row_number() OVER (PARTITION BY store_id ORDER BY ds) AS i FROM e),
c AS (SELECT store_id, CAST(NULL AS DATE) AS ds, CAST(0 AS BIGINT) AS i, CAST(0 AS DOUBLE) AS high, CAST(0 AS DOUBLE) AS low
      FROM n WHERE i = 1 AND e IS NOT NULL
      UNION ALL
      SELECT n.store_id, n.ds, n.i, greatest(0, CASE WHEN greatest(high, low) > 5 THEN 0 ELSE high END + e - 0.5),
             greatest(0, CASE WHEN greatest(high, low) > 5 THEN 0 ELSE low END - e - 0.5)
      FROM c JOIN n ON n.store_id = c.store_id AND n.i = c.i + 1)
SELECT store_id, ds AS alert_date, CASE WHEN high > 5 THEN 'too_low' ELSE 'too_high' END AS direction
FROM c WHERE greatest(high, low) > 5
"""


def watch_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a store's stand-in forecast had kept missing in one direction."""
    return fc.drifting_forecasts(_store_series(Tables(spark, root).fact_sales), "store_id")


# --- sparse pairs and forecasts that add up -------------------------------------


def forecast_slow_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Expected units a day, over the next 90 days, of store-product pairs that rarely sell."""
    return demand.slow_seller_demand(Tables(spark, root).fact_sales)


def forecast_all_levels(sales: DataFrame, products: DataFrame, work: str) -> DataFrame:
    """The next 90 days of every pair, store and category and of the company, adding up on each day.

    The company's trend and seasons come from one fitted model. With sales on a single day there
    is none, and every day gets the pairs' present demand.
    """
    series = _saved(demand.daily_units_with_gaps(sales), f"{work}/series")
    rates = _saved(demand.demand_rates(sales), f"{work}/rates")
    future = fc.future_frame(series).where("is_future").select(F.col("ds").alias("forecast_date"))
    fitted_days = fc.forecast(series).where("is_future").select(F.col("ds").alias("forecast_date"), "yhat")
    company = future.join(fitted_days, "forecast_date", "left").select(
        "forecast_date", F.coalesce("yhat", rates.select(F.sum("rate")).scalar()).alias("units"))
    return demand.shared_forecast(_saved(company, f"{work}/company"), rates, products)


def reconcile_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Publish store-product, store, category and company forecasts that add up, as one table."""
    t = Tables(spark, root)
    namespace, location = catalog.star_namespace(spark, root)
    forecasts = forecast_all_levels(t.fact_sales, t.dim_products, run_dir(spark, "all-levels"))
    catalog.replace_table(forecasts, f"{namespace}.forecast_all_levels", f"{location}/forecast_all_levels")
    return spark.table(f"{namespace}.forecast_all_levels")
