"""A hand-checkable star: window edges, the no-sales sentinel, the strict reorder
threshold, NULL stock and products sharing a name and category.

The latest sale is 2023-09-30, so the month window opens on 08-30 and the
four-week window on 09-02. Expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfcast.operators import forecast as fc
from shelfcast.operators import inventory as inv
from shelfcast.operators import sales as sl

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    products = spark.createDataFrame([
        (1, "Kite", "Outdoor", Decimal("2.00"), Decimal("5.00")),
        (2, "Puzzle", "Games", Decimal("4.50"), Decimal("10.00")),
        (3, "Puzzle", "Games", Decimal("1.00"), Decimal("3.00")),
        (4, "Robot", "Electronics", Decimal("20.00"), Decimal("30.00")),
    ], "product_id bigint, product_name string, product_category string, "
       "product_cost decimal(18,2), product_price decimal(18,2)")
    stores = spark.createDataFrame([
        (1, "North", "Alpha", "Downtown", D(2010, 1, 1)), (2, "South", "Beta", "Airport", D(2015, 6, 1)),
    ], "store_id bigint, store_name string, store_city string, store_location string, store_open_date date")
    inventory = spark.createDataFrame([
        (1, 1, 1, 4), (2, 1, 2, 5), (3, 1, 3, 0), (4, 1, 4, 0), (5, 2, 1, 0), (6, 2, 3, None),
    ], "inventory_id bigint, store_id bigint, product_id bigint, stock_on_hand int")
    sales = spark.createDataFrame([
        (1, D(2022, 9, 15), 1, 1, 10), (2, D(2023, 8, 29), 1, 1, 100), (3, D(2023, 8, 30), 1, 1, 7),
        (4, D(2023, 9, 1), 1, 3, 6), (5, D(2023, 9, 2), 1, 1, 4), (6, D(2023, 9, 30), 1, 1, 5),
        (7, D(2023, 9, 10), 1, 2, 10), (8, D(2023, 9, 20), 2, 1, 1), (9, D(2023, 9, 21), 2, 2, 8),
        (10, D(2023, 9, 22), 2, 3, 2),
    ], "sale_id bigint, sale_date date, store_id bigint, product_id bigint, units int")
    return {"products": products, "stores": stores, "inventory": inventory, "sales": sales}


def test_inventory_performance_pins_windows_and_sentinel(star):
    rows = inv.inventory_performance(star["inventory"], star["products"], star["stores"], star["sales"]).collect()
    got = {(r.store_id, r.product_id): (r.last_month_sales, r.stock_to_sales_ratio) for r in rows}
    assert got == {(1, 1): (16, 0.25), (1, 2): (10, 0.5), (1, 3): (6, 0.0), (1, 4): (0, 99.0),
                   (2, 1): (1, 0.0), (2, 3): (2, None)}


def test_reorders_use_a_strict_threshold_and_truncate(star):
    rows = inv.reorder_suggestions(star["inventory"], star["sales"]).collect()
    got = sorted((r.store_id, r.product_id, r.current_stock, r.suggested_order_qty) for r in rows)
    assert got == [(1, 1, 4, 9), (2, 1, 0, 1)]


def test_turnover_merges_shared_names_and_values_at_current_price(star):
    rows = sl.sales_turnover(star["sales"], star["products"]).collect()
    got = sorted((r.product_name, r.product_category, r.total_units, r.total_revenue, r.total_profit) for r in rows)
    assert got == [("Kite", "Outdoor", 127, Decimal("635.00"), Decimal("381.00")),
                   ("Puzzle", "Games", 26, Decimal("204.00"), Decimal("115.00"))]


def test_headline_kpis_reconcile_with_turnover(star):
    k = sl.headline_kpis(star["sales"], star["products"]).first()
    assert (k.total_revenue, k.total_profit) == (Decimal("839.00"), Decimal("496.00"))
    assert k.margin == pytest.approx(0.591180, abs=1e-6)


def test_monthly_growth_compares_the_same_month_a_year_earlier(star):
    rows = {r.month: r for r in sl.monthly_revenue_yoy(star["sales"], star["products"]).collect()}
    sept = rows[D(2023, 9, 1)]
    assert (sept.revenue, sept.revenue_prior_year) == (Decimal("254.00"), Decimal("50.00"))
    assert sept.growth == pytest.approx(4.08)
    assert rows[D(2023, 8, 1)].revenue_prior_year is None


def test_queue_refresh_replaces_only_exact_pending(spark, star):
    ts = dt.datetime(2024, 4, 1, 6, 0)
    queue = spark.createDataFrame([
        (1, 1, 1, 3, 5, ts, "Approved"), (2, 1, 4, 0, 2, ts, None), (3, 1, 2, 1, 4, ts, "Pending"),
        (7, 2, 2, 0, 1, ts, "Pending "),
    ], "request_id bigint, store_id bigint, product_id bigint, current_stock int, suggested_order_qty int, "
       "request_date timestamp_ntz, status string")
    new = inv.refresh_reorder_queue(queue, inv.reorder_suggestions(star["inventory"], star["sales"]), ts).collect()
    kept = sorted(r.request_id for r in new if r.status != "Pending")
    fresh = sorted((r.store_id, r.product_id, r.suggested_order_qty) for r in new if r.status == "Pending")
    assert kept == [1, 2, 7]
    assert fresh == [(1, 1, 9), (2, 1, 1)]
    assert min(r.request_id for r in new if r.status == "Pending") > 7
    assert len({r.request_id for r in new}) == len(new)


def test_stockout_risk_and_health_classes(star):
    risk = inv.stockout_risk(star["inventory"], star["sales"])
    rows = {(r.store_id, r.product_id): r for r in risk.collect()}
    # (1,1): 9 units in four weeks -> 2.25 a week; 4 in stock -> 12.44 days.
    assert rows[(1, 1)].days_of_cover == pytest.approx(7 * 4 / 2.25)
    assert rows[(1, 1)].stockout_date == D(2023, 10, 12)
    assert rows[(1, 4)].risk_score == 0.0 and rows[(1, 4)].days_of_cover is None
    assert rows[(2, 3)].risk_score is None
    health = {r.health: r.n_rows for r in inv.inventory_health(risk).collect()}
    assert health == {"red": 2, "amber": 1, "no_demand": 2, "unknown": 1}
    first = inv.earliest_stockout(risk).first()
    assert (first.earliest_date, first.store_id, first.product_id, first.out_of_stock_rows) == \
        (D(2023, 10, 12), 1, 1, 3)


def test_metric_example(spark):
    errors = spark.createDataFrame([(D(2024, 1, d), float(y), float(p)) for d, y, p in
                                    [(1, 100, 110), (2, 200, 180), (3, 400, 400)]], "ds date, y double, yhat double")
    m = fc.forecast_metrics(fc.forecast_errors(errors.select("ds", "yhat"), errors.select("ds", "y"))).first()
    assert (m.mae, round(m.mape, 6), round(m.rmse, 6), round(m.accuracy, 6)) == (10.0, 0.066667, 12.909944, 0.933333)
    assert m.rmse >= m.mae


def test_run_stamps_do_not_depend_on_the_session_time_zone(spark, star):
    ts = dt.datetime(2024, 4, 1, 6, 0)
    queue = spark.createDataFrame([], "request_id bigint, store_id bigint, product_id bigint, current_stock int, "
                                      "suggested_order_qty int, request_date timestamp_ntz, status string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = inv.refresh_reorder_queue(queue, inv.reorder_suggestions(star["inventory"], star["sales"]),
                                         ts).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows and all(r.request_date == ts for r in rows)
