"""Stock log, stock refresh, price history and dashboard on rows worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfcast.operators import inventory as inv
from shelfcast.operators import prices, stock_log
from shelfcast.operators.sales import daily_series
from shelfcast.plans import dashboard, forecasting, jobs
from shelfcast.sources import catalog
from shelfcast.sources.tables import read_table

LOG = "record_id long, store_id long, product_id long, stock_on_hand int, recorded_at timestamp_ntz"
SALES = "sale_date date, store_id long, product_id long, units int"
RUN = dt.datetime(2024, 4, 1, 6)


def march(day: int, hour: int = 8) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def test_levels_hold_until_the_next_record(spark):
    log = spark.createDataFrame([
        (1, 1, 1, 4, march(1)), (2, 1, 1, 0, march(3)), (3, 1, 1, 9, march(6)), (4, 1, 1, None, march(9)),
        (5, 2, 1, 7, march(5)), (6, 2, 1, 0, march(5)), (7, 3, 1, -1, march(7))], LOG)
    got = {r.store_id: (r.days_observed, r.stockout_days) for r in stock_log.stockout_days(log).collect()}
    assert got == {1: (7, 3), 2: (3, 3), 3: (1, 0)}


def test_notice_counts_the_unbroken_days_before_a_stockout(spark):
    log = spark.createDataFrame([(1, 1, 1, 9, march(1)), (2, 1, 1, 4, march(4)), (3, 1, 1, 0, march(9)),
                                 (4, 1, 1, 5, march(12)), (5, 1, 1, 0, march(14)), (6, 2, 1, 0, march(2))], LOG)
    # Ten units on 20 February count through 19 March; the return on 11 March takes the sum to eight.
    sales = spark.createDataFrame([(dt.date(2024, 2, 20), 1, 1, 10), (dt.date(2024, 3, 11), 1, 1, -2)], SALES)
    got = {(r.store_id, r.stockout_date.day): r.notice_days for r in stock_log.reorder_notice(log, sales).collect()}
    assert got == {(1, 9): 5, (1, 14): 0}


def test_stock_refresh_updates_known_pairs_and_adds_new_ones(spark):
    old = dt.datetime(2024, 3, 1)
    stock = spark.createDataFrame([(1, 1, 1, 5, old), (2, 1, 1, 6, old), (7, 1, 2, 3, old), (4, None, 1, 8, old)],
                                  "inventory_id long, store_id long, product_id long, stock_on_hand int, last_updated timestamp_ntz")
    staged = spark.createDataFrame([("1", "1", "9"), (" 1", "1", "9"), ("1", "2", "4"), ("1", "2", "5"), ("2", "1", "0"),
                                    ("2", "2", "n/a"), ("2", "99", "1")], "store_id string, product_id string, stock_on_hand string")
    stores, products = spark.createDataFrame([(1,), (2,)], "store_id long"), spark.createDataFrame([(1,), (2,)], "product_id long")
    out = inv.refresh_stock(stock, inv.new_stock_levels(staged), stores, products, RUN)
    assert {tuple(r) for r in out.collect()} == {
        (1, 1, 1, 9, RUN), (2, 1, 1, 9, RUN), (7, 1, 2, 3, old), (4, None, 1, 8, old), (8, 2, 1, 0, RUN)}


def test_a_changed_price_closes_the_old_version_once(spark):
    money = "product_id long, product_cost decimal(18,2), product_price decimal(18,2)"
    two, three = Decimal("2.00"), Decimal("3.00")
    first = prices.first_versions(spark.createDataFrame([(1, two, three), (2, two, None), (3, two, two)], money))
    offers = spark.createDataFrame([(1, two, three), (2, two, three), (4, three, three)], money)
    day = dt.date(2024, 4, 1)
    once = prices.next_versions(first, offers, day)
    expected = {(1, None, None, two, three), (2, None, dt.date(2024, 3, 31), two, None), (2, day, None, two, three),
                (3, None, None, two, two), (4, day, None, three, three)}
    assert {tuple(r) for r in once.collect()} == expected
    again = prices.next_versions(once, offers, day + dt.timedelta(days=1))
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
    outdated = prices.next_versions(once, first.selectExpr("product_id", "product_cost", "product_cost AS product_price"),
                                    day - dt.timedelta(days=9))
    assert outdated.where("product_id = 4").count() == 1


def test_ids_of_removed_requests_are_never_reused(spark, tmp_path):
    columns = "request_id long, store_id long, product_id long, current_stock int, suggested_order_qty int, request_date timestamp_ntz, status string"
    root = str(tmp_path / "star")
    spark.createDataFrame([(1, 1, 1, 0, 5, RUN, "Ordered"), (90, 1, 1, 0, 5, RUN, "Pending")], columns).write.parquet(f"{root}/reorder_requests")
    sales = "sale_id long, sale_date date, store_id long, product_id long, units int"
    spark.createDataFrame([(1, RUN.date(), 1, 1, 8)], sales).write.parquet(f"{root}/fact_sales")
    stock = "inventory_id long, store_id long, product_id long, stock_on_hand int, last_updated timestamp_ntz"
    spark.createDataFrame([(1, 1, 1, 50, RUN)], stock).write.parquet(f"{root}/fact_inventory")
    queue = jobs.refresh_reorder_queue(spark, root, RUN)
    assert [r.request_id for r in queue.collect()] == [1]  # nothing to order, so the pending request goes
    spark.createDataFrame([(2, 1, 1, 0, RUN)], stock).write.mode("append").parquet(f"{root}/fact_inventory")
    queue = jobs.refresh_reorder_queue(spark, root, RUN + dt.timedelta(days=1))
    assert sorted(r.request_id for r in queue.collect()) == [1, 91]


def test_a_repeated_stock_refresh_changes_nothing(spark, sf001):
    first = jobs.refresh_stock_levels(spark, sf001).collect()
    log = f"{catalog.star_namespace(spark, sf001)[0]}.stock_history"
    logged = spark.table(log).count()
    assert logged > read_table(spark, sf001, "stock_history").count()
    again = jobs.refresh_stock_levels(spark, sf001)
    assert sorted(map(str, again.collect())) == sorted(map(str, first)) and spark.table(log).count() == logged


def test_published_forecasts_reproduce_their_metrics(spark, sf001):
    metrics = forecasting.forecast_run_metrics(spark, sf001)
    assert metrics.where("rmse < mae - 1e-9 OR n_days < 2").isEmpty()
    namespace, _ = catalog.star_namespace(spark, sf001)
    fitted = spark.table(f"{namespace}.forecast_per_store")
    actual = daily_series(read_table(spark, sf001, "fact_sales"), ("store_id",)).withColumnRenamed("ds", "forecast_date")
    again = (fitted.join(actual, ["store_id", "forecast_date"]).where("y IS NOT NULL").groupBy("store_id")
             .agg(F.count("*").alias("n"), F.avg(F.abs(F.col("y") - F.col("predicted_units"))).alias("error")))
    scored = again.join(metrics.where("level = 'store'"), "store_id")
    assert scored.count() == metrics.where("level = 'store'").count() > 0
    assert scored.where("n <> n_days OR abs(error - mae) > 1e-9").isEmpty()


def test_dashboard_tables_agree(spark, sf001):
    rows = {r.table_name: r.n_rows for r in dashboard.publish_dashboard(spark, sf001).collect()}
    assert len(rows) == 13
    namespace, _ = catalog.star_namespace(spark, sf001)
    assert all(spark.table(f"{namespace}.{name}").count() == n for name, n in rows.items())
    total = spark.table(f"{namespace}.headline_kpis").first().total_revenue
    assert spark.table(f"{namespace}.revenue_by_category").groupBy().sum("revenue").first()[0] == total
    assert spark.table(f"{namespace}.inventory_health").groupBy().sum("n_rows").first()[0] == rows["stockout_risk"]


def test_a_longer_stock_log_is_dealt_to_more_tasks(spark, monkeypatch):
    log = spark.createDataFrame([(i, i % 7, 1, 0 if i // 7 % 2 else 3, march(1 + i // 7)) for i in range(70)], LOG)
    sales = spark.createDataFrame([(march(1).date(), store, 1, 20) for store in range(7)], SALES)
    few = stock_log.reorder_notice(log, sales)
    monkeypatch.setattr(stock_log, "ROWS_PER_TASK", 4)
    many = stock_log.reorder_notice(log, sales)
    # 70 levels and the start and end of 7 sales, at most 4 to a task.
    assert many.rdd.getNumPartitions() == 21
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect())) != []
