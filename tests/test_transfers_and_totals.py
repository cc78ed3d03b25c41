"""Prices of the day, stock transfers, kept-up totals and stock alerts on rows worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfcast.operators import inventory, prices, stock_log
from shelfcast.plans import streams
from shelfcast.sources import catalog
from shelfcast.sources.tables import read_table
from shelfcast.streaming.stock_alerts import run_alerts

SALES = "sale_date date, store_id long, product_id long, units int"
CHANGES = "change_id long, product_id long, product_cost decimal(18,2), product_price decimal(18,2), valid_from date"
LOG = "record_id long, store_id long, product_id long, stock_on_hand int, recorded_at timestamp_ntz"
STOCK = "inventory_id long, store_id long, product_id long, stock_on_hand int, last_updated timestamp_ntz"


def march(day: int, hour: int | None = None):
    return dt.date(2024, 3, day) if hour is None else dt.datetime(2024, 3, day, hour)


def test_a_price_change_leaves_older_sales_alone(spark):
    one, five, six, nine = map(Decimal, ("1.00", "5.00", "6.00", "9.00"))
    sales = spark.createDataFrame([(march(9), 1, 1, 1), (march(10), 1, 1, 1), (march(1), 1, 2, 4), (march(2), 1, 2, None)], SALES)
    changes = [(1, 1, one, five, march(1)), (3, 1, one, six, march(10)), (2, 1, one, nine, march(10)), (4, 1, None, nine, march(5))]
    got = {r.product_id: tuple(r)[2:] for r in prices.turnover_at_sale_prices(sales, spark.createDataFrame(changes, CHANGES)).collect()}
    assert got == {1: (2, 0, Decimal("11.00"), Decimal("9.00")), 2: (4, 4, 0, 0)}
    later = spark.createDataFrame([*changes, (9, 1, one, nine, march(11))], CHANGES)
    assert {r.product_id: tuple(r)[2:] for r in prices.turnover_at_sale_prices(sales, later).collect()} == got


def test_surplus_covers_need_before_anything_is_ordered(spark):
    # Weekly sales of 10 mean a need of 40 below a stock of 20, and a surplus above 40.
    now = march(31, 6)
    stock = [(1, 1, 7, 90, now), (2, 2, 7, 60, now), (3, 3, 7, 5, now), (4, 4, 7, 0, now), (5, 5, 7, 30, now),
             (6, 5, 7, 999, None), (7, 1, 8, 3, now), (8, None, 7, 500, now)]
    sales = [(march(20), store, 7, 40) for store in range(1, 6)] + [(march(31), 1, 8, 8)]
    got = inventory.plan_transfers(spark.createDataFrame(stock, STOCK), spark.createDataFrame(sales, SALES))
    assert {tuple(r) for r in got.collect()} == {(7, 1, 3, 40), (7, 1, 4, 10), (7, 2, 4, 20), (7, None, 4, 10), (8, None, 1, 8)}


def test_lost_sales_follow_the_rate_of_days_in_stock(spark):
    log = spark.createDataFrame([(1, 1, 1, 9, march(1, 8)), (2, 1, 1, 0, march(11, 8)), (3, 2, 1, 0, march(12, 8)), (4, 3, 1, 1, march(13, 8))], LOG)
    sales = spark.createDataFrame([(march(2), 1, 1, 20), (march(12), 1, 1, 1), (dt.date(2024, 2, 1), 1, 1, 50)], SALES)
    products = spark.createDataFrame([(1, Decimal("2.00"))], "product_id long, product_price decimal(18,2)")
    assert {tuple(r) for r in stock_log.lost_sales(log, sales, products).collect()} == {(1, 1, 3, 5.0, 10.0), (2, 1, 2, None, None)}


def test_only_touched_days_are_renewed(spark, sf001):
    first = streams.refresh_sales_totals(spark, sf001)
    renewed = {r.sale_date for r in first.where("renewed").collect()}
    before = sorted(map(str, first.collect()))
    namespace, location = catalog.star_namespace(spark, sf001)
    marked = spark.table(f"{namespace}.sales_totals").selectExpr("* EXCEPT (n_sales)", "n_sales + 1000000 AS n_sales")
    columns = spark.table(f"{namespace}.sales_totals").columns
    catalog.publish_version(marked.select(*columns), f"{namespace}.sales_totals", f"{location}/sales_totals")
    again = streams.refresh_sales_totals(spark, sf001)
    stored = again.where("n_sales > 1000000")
    assert renewed and {r.sale_date for r in again.where("n_sales < 1000000").collect()} == renewed
    assert stored.where("renewed").isEmpty() and again.count() == len(before)
    catalog.publish_version(first.limit(0).drop("renewed"), f"{namespace}.sales_totals", f"{location}/sales_totals")
    spark.sql(f"DROP TABLE {namespace}.sales_totals")
    assert sorted(map(str, streams.refresh_sales_totals(spark, sf001).collect())) == before


def test_a_stopped_alert_stream_goes_on_where_it_was(spark, tmp_path):
    rates = spark.createDataFrame([(1, 1, 5.0)], "store_id long, product_id long, avg_weekly_sales double")
    levels = [(1, 1, 1, 20, march(1, 8)), (2, 1, 1, 9, march(2, 8)), (3, 1, 1, 4, march(3, 8)),  # one shortage
              (4, 1, 1, 50, march(2, 9)), (5, 1, 1, 3, march(4, 8)),  # the first is outdated
              (6, 1, 1, 12, march(4, 8)), (7, 1, 1, 1, march(5, 8)),  # a correction ends the shortage
              (8, 2, 1, 0, march(5, 8)), (9, None, 1, 0, march(5, 8))]  # no rate, no store
    found = []
    for part in (levels[:2], levels[2:5], levels[5:]):
        spark.createDataFrame(part, LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = spark.readStream.schema(LOG).parquet(str(tmp_path / "log"))
        found.append(sorted(r.record_id for r in run_alerts(stream, rates, str(tmp_path / "out")).collect()))
    assert found == [[2], [2], [2, 7]]


def test_alerts_carry_their_log_rows(spark, sf001):
    alerts = streams.stream_reorder_alerts(spark, sf001)
    assert 0 < alerts.count() == alerts.join(read_table(spark, sf001, "stock_history"), alerts.columns).count()
