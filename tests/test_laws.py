"""Jobs whose exact output is partly open (fresh ids, fitted values), checked by their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duck, spark_rows, duck_rows
from shelfcast.operators import sales as sl
from shelfcast.plans import analytics, forecasting, jobs, loading
from shelfcast.sources.tables import Tables

RUN_TS = dt.datetime(2024, 4, 1, 6, 0)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


def test_load_inventory_rows_and_fresh_ids(spark, root):
    got = loading.load_inventory(spark, root, RUN_TS)
    top = Tables(spark, root).fact_inventory.agg(F.max("inventory_id")).first()[0]
    ids = [r.inventory_id for r in got.collect()]
    assert len(ids) == len(set(ids)) and all(i > top for i in ids)
    assert got.where(F.col("last_updated") != F.lit(RUN_TS)).count() == 0
    expected = duck(root, "SELECT store_id, product_id, stock_on_hand FROM (" + loading._INVENTORY_DELTA_SQL + ")")
    assert spark_rows(got.select("store_id", "product_id", "stock_on_hand")) == duck_rows(expected)


def test_reorder_queue_keeps_non_pending_rows_and_adds_suggestions(spark, root):
    queue = jobs.refresh_reorder_queue(spark, root, RUN_TS)
    old = Tables(spark, root).reorder_requests
    top = old.agg(F.max("request_id")).first()[0]
    kept = queue.where(F.col("request_id") <= top)
    fresh = queue.where(F.col("request_id") > top)
    expected_kept = duck(root, "SELECT request_id, store_id, product_id, current_stock, "
                               "CAST(suggested_order_qty AS BIGINT), request_date, status FROM reorder_requests "
                               "WHERE status IS DISTINCT FROM 'Pending'")
    assert spark_rows(kept) == duck_rows(expected_kept)
    assert fresh.where((F.col("status") != "Pending") | (F.col("request_date") != F.lit(RUN_TS))).count() == 0
    ids = [r.request_id for r in fresh.collect()]
    assert len(ids) == len(set(ids))
    assert spark_rows(fresh.select("store_id", "product_id", "current_stock", "suggested_order_qty")) == \
        duck_rows(duck(root, analytics.REORDER_SUGGESTIONS_SQL))


def _quality(pred, series, keys):
    """In-sample RMSE of the model and of the weekday mean, and band coverage, per series."""
    hist = pred.where(~F.col("is_future")).join(series, [*keys, "ds"])
    dow = F.dayofweek("ds")
    means = series.groupBy(*keys, dow.alias("dow")).agg(F.avg("y").alias("wm"))
    scored = hist.withColumn("dow", dow).join(means, [*keys, "dow"])
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("y") - F.col("yhat")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("y") - F.col("wm")) ** 2)).alias("rmse_weekday"),
        F.avg(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double"))
        .alias("coverage")).collect()


def test_company_forecast_meets_the_quality_bar(spark, sf001):
    gold = forecasting.company_demand_forecast(spark, sf001)
    series = sl.daily_series(Tables(spark, sf001).fact_sales)
    assert gold.count() == series.count() + 90
    assert gold.where("min_expected > predicted_units OR predicted_units > max_expected").count() == 0
    pred = gold.select(F.col("forecast_date").alias("ds"), F.col("predicted_units").alias("yhat"),
                       F.col("min_expected").alias("yhat_lower"), F.col("max_expected").alias("yhat_upper"),
                       (F.col("forecast_date") > series.agg(F.max("ds")).first()[0]).alias("is_future"))
    (q,) = _quality(pred.withColumn("_k", F.lit(0)), series.withColumn("_k", F.lit(0)), ["_k"])
    assert q.rmse <= 1.05 * q.rmse_weekday
    assert 0.7 <= q.coverage <= 0.9


def test_per_store_forecasts_meet_the_quality_bar(spark, sf001):
    from shelfcast.operators import forecast as fc
    sales = Tables(spark, sf001).fact_sales.where("store_id IS NOT NULL")
    series = sl.daily_series(sales, ("store_id",)).where("y IS NOT NULL").cache()
    pred = fc.forecast(series, ("store_id",))
    for q in _quality(pred, series, ["store_id"]):
        if q.n >= 365:
            assert q.rmse <= 1.05 * q.rmse_weekday
    series.unpersist()


def test_fitted_vs_actual_keeps_the_category_series(spark, sf001):
    got = forecasting.forecast_vs_actual_by_category(spark, sf001)
    assert spark_rows(got.select("product_category", "ds", "actual_units")) == \
        duck_rows(duck(sf001, analytics.DAILY_SERIES_BY_CATEGORY_SQL))
    days = duck(sf001, "SELECT p.product_category, COUNT(DISTINCT f.sale_date) FROM fact_sales f "
                       "JOIN dim_products p USING (product_id) WHERE f.sale_date IS NOT NULL "
                       "AND f.units IS NOT NULL GROUP BY 1").rows
    counts = dict(days)
    missing = got.where(F.col("fitted_units").isNull()).select("product_category").distinct().collect()
    assert all(counts.get(r.product_category, 0) < 2 for r in missing)


def test_timeline_and_forecast_revenue_follow_the_company_forecast(spark, sf001):
    timeline = forecasting.forecast_timeline(spark, sf001)
    assert timeline.where("is_future").count() == 90
    assert timeline.where("is_future AND actual_units IS NOT NULL").count() == 0
    hist = timeline.where("NOT is_future").select(F.col("forecast_date").alias("ds"), F.col("actual_units").alias("y"))
    assert spark_rows(hist) == duck_rows(duck(sf001, analytics.DAILY_UNIT_SERIES_SQL))
    rev = forecasting.forecast_revenue(spark, sf001).first()
    future_units = timeline.where("is_future").agg(F.sum("predicted_units")).first()[0]
    (per_unit,) = duck(sf001, "SELECT CAST(SUM(f.units * p.product_price) AS DOUBLE) / SUM(f.units) "
                              "FROM fact_sales f JOIN dim_products p USING (product_id)").rows[0]
    assert rev.forecast_units == pytest.approx(future_units, rel=1e-9)
    assert rev.revenue_per_unit == pytest.approx(per_unit, rel=1e-9)
    assert rev.forecast_revenue == pytest.approx(future_units * per_unit, rel=1e-9)
