"""Results worked out by hand on a few rows each. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_int, parse_money
from shelfcast.operators import inventory as inv
from shelfcast.operators.forecast import forecast, holdout_accuracy
from shelfcast.sources.catalog import replace_table
from shelfcast.sources.clustered import append_sales, read_date_range, write_date_clustered

SALES = "sale_id long, sale_date date, store_id long, product_id long, units int"
STOCK = "store_id long, product_id long, stock_on_hand int"
DAY = dt.date(2024, 3, 31)


def test_inventory_performance(spark):
    sales = spark.createDataFrame([(1, DAY, 1, 1, 4), (2, dt.date(2024, 2, 29), 1, 1, 6), (3, dt.date(2024, 2, 28), 1, 1, 50)], SALES)
    stock = spark.createDataFrame([(1, 1, 25), (1, 2, 7), (2, 1, None), (1, 9, 3)], STOCK)
    products = spark.createDataFrame([(1, "Tea", "Drinks"), (2, "Pen", None)], "product_id long, product_name string, product_category string")
    stores = spark.createDataFrame([(1, "North"), (2, "South")], "store_id long, store_name string")
    rows = inv.inventory_performance(stock, products, stores, sales).collect()
    got = {(r.store_id, r.product_id): (r.product_name, r.store_name, r.last_month_sales, r.stock_to_sales_ratio) for r in rows}
    assert got == {(1, 1): ("Tea", "North", 10, 2.5), (1, 2): ("Pen", "North", 0, 99.0), (2, 1): ("Tea", "South", 0, 99.0)}


def test_large_stock_still_has_a_stockout_date(spark):
    sales = spark.createDataFrame([(1, DAY, 1, 1, 1)], SALES)
    risk = inv.stockout_risk(spark.createDataFrame([(1, 1, 100_000), (1, 1, 2_000_000_000)], STOCK), sales)
    dates = [r.date for r in risk.orderBy("stock_on_hand").select(F.col("stockout_date").cast("string").alias("date")).collect()]
    assert dates == [(DAY + dt.timedelta(days=2_800_000)).isoformat(), None]  # the second lies after the year 9999


def test_dead_stock_keeps_unknown_products(spark):
    products = spark.createDataFrame([(1, "Tea", 2.0)], "product_id long, product_name string, product_cost double")
    sales = spark.createDataFrame([(1, DAY, 1, 1, 1)], SALES)
    rows = inv.dead_stock(spark.createDataFrame([(1, 1, 5), (2, 1, 5), (2, 7, 3)], STOCK), sales, products).collect()
    assert {(r.store_id, r.product_id, r.product_name) for r in rows} == {(2, 1, "Tea"), (2, 7, None)}


def test_numbers_end_with_the_text(spark):
    row = spark.createDataFrame([("12\n", "1.50\n", "12", "$1.50 ")], "a string, b string, c string, d string")
    assert [str(v) for v in row.select(parse_int("a"), parse_money("b"), parse_int("c"), parse_money("d")).first()] == ["None", "None", "12", "1.50"]


def test_appended_sales_can_be_read_from_month_folders(spark, tmp_path):
    day = spark.range(1, 4001).select(F.col("id").alias("sale_id"), F.lit(DAY).alias("sale_date"), F.lit(1).alias("units"))
    write_date_clustered(day.where("sale_id <= 2000"), f"{tmp_path}/sales", partitions=4)
    append_sales(day.where("sale_id > 2000"), f"{tmp_path}/sales")
    back = read_date_range(spark, f"{tmp_path}/sales", DAY, DAY, day.columns)
    assert back.count() == 4000
    assert back.select(F.input_file_name()).distinct().count() > 4  # one busy day is spread over tasks


def test_replaced_tables_take_the_new_columns(spark, tmp_path):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS replace_test")
    replace_table(spark.range(2).toDF("a"), "replace_test.t", str(tmp_path))
    replace_table(spark.range(3).selectExpr("id AS b", "'x' AS c"), "replace_test.t", str(tmp_path))
    assert spark.table("replace_test.t").columns == ["b", "c"] and spark.table("replace_test.t").where("b IS NOT NULL").count() == 3


def test_short_series_have_wide_enough_bands_and_tame_forecasts(spark):
    rows = spark.range(200).selectExpr("id AS k", "explode(sequence(date'2024-01-01', date'2024-05-09')) AS ds")
    rows = rows.withColumn("y", 10 + 3 * F.randn(5)).withColumn("new", F.col("ds") > "2024-02-19")
    pred = forecast(rows.where("NOT new").select("k", "ds", "y"), ("k",)).where("is_future")
    held = pred.join(rows.where("new"), ["k", "ds"]).agg(F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("int")), F.count("*")).first()
    assert held[1] == 200 * 80 and 0.7 <= held[0] <= 0.97


def test_holdout_scores_every_held_out_day(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(500) if not 380 <= i < 420]
    series = spark.createDataFrame([(d, 5.0 + d.weekday()) for d in days], "ds date, y double")
    row = holdout_accuracy(series).first()
    assert row.mae < 0.5 and row.baseline_mae < 0.01
