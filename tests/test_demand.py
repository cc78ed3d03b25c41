"""Demand of sparse pairs, forecasts that add up, and alerts on errors: quality on held-out days, and laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import demand
from shelfcast.operators.forecast import drifting_forecasts
from shelfcast.plans import forecasting
from shelfcast.session import run_dir
from shelfcast.sources.tables import read_table

SALES = "sale_date date, store_id long, product_id long, units int"
DAY = dt.date(2024, 1, 1)


def split(sales, days: int = 90):
    """Sales before the last ``days`` days, and in them."""
    last = sales.agg(F.max("sale_date")).first()[0]
    cut = F.lit(last - dt.timedelta(days=days))
    return sales.where(F.col("sale_date") <= cut), sales.where(F.col("sale_date") > cut)


def rmse(rows, column: str) -> float:
    return math.sqrt(rows.agg(F.avg((F.col(column) - F.col("actual")) ** 2)).first()[0])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_slow_sellers_beat_last_years_average(spark, data_dir, folder):
    past, held_out = split(demand.counted_sales(read_table(spark, f"{data_dir}/{folder}", "fact_sales")))
    last = past.agg(F.max("sale_date")).first()[0]
    pair = ["store_id", "product_id"]
    year = past.where(F.col("sale_date") > F.lit(last - dt.timedelta(days=365))).groupBy(*pair).agg((F.sum("units") * 90 / 365).alias("year"))
    rows = (demand.slow_seller_demand(past).join(held_out.groupBy(*pair).agg(F.sum("units").alias("actual")), pair, "left")
            .join(year, pair, "left").na.fill(0).withColumn("expected", 90 * F.col("daily_units")))
    assert rows.count() > 100 and rows.where("daily_units < 0").isEmpty()
    assert rmse(rows, "expected") < rmse(rows, "year")


def test_a_rate_counts_days_without_sales(spark):
    rows = [(DAY, 1, 1, 4), (DAY + dt.timedelta(days=9), 1, 1, 6), (DAY, 1, 2, -3), (DAY + dt.timedelta(days=8), 2, 1, 1),
            (DAY + dt.timedelta(days=9), 2, 1, 1), (None, 1, 1, 99), (DAY, 1, 1, None)]
    got = {(r.store_id, r.product_id): r.daily_units for r in demand.slow_seller_demand(spark.createDataFrame(rows, SALES)).collect()}
    assert got.keys() == {(1, 1), (1, 2)} and got[1, 1] == pytest.approx(1, rel=0.01) and got[1, 2] == 0
    assert demand.slow_seller_demand(spark.createDataFrame([], SALES)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_add_up_and_hold_their_quality(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    past, held_out = split(demand.counted_sales(read_table(spark, root, "fact_sales")))
    path = run_dir(spark, "levels-test")
    forecasting.forecast_all_levels(past, read_table(spark, root, "dim_products"), path).write.parquet(f"{path}/out")
    got = spark.read.parquet(f"{path}/out")
    days = got.groupBy("forecast_date", "level").agg(F.sum("predicted_units").alias("units"), F.count("*").alias("n"))
    spread = days.groupBy("forecast_date").agg(F.max("units").alias("most"), F.min("units").alias("least"), F.count("*").alias("levels"))
    assert spread.count() == 90 and spread.where("levels <> 4 OR most - least > 1e-6 * most").isEmpty()
    in_store = got.where("level = 'store_product'").groupBy("store_id", "forecast_date").agg(F.sum("predicted_units").alias("sum"))
    assert in_store.join(got.where("level = 'store'"), ["store_id", "forecast_date"]).where("abs(sum - predicted_units) > 1e-6 * sum").isEmpty()

    first, last = past.agg(F.min("sale_date"), F.max("sale_date")).first()
    for level, keys in (("company", []), ("store", ["store_id"])):
        every_day = past.select(*keys, F.lit(0).alias("i")).distinct().select(*keys, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sale_date"))
        units = past.groupBy(*keys, "sale_date").agg(F.sum("units").alias("units"))
        weekday = (every_day.join(units, [*keys, "sale_date"], "left").na.fill(0)
                   .groupBy(*keys, F.dayofweek("sale_date").alias("weekday")).agg(F.avg("units").alias("usual")))
        actual = held_out.groupBy(*keys, F.col("sale_date").alias("forecast_date")).agg(F.sum("units").alias("actual"))
        rows = (got.where(F.col("level") == level).select(*keys, "forecast_date", "predicted_units")
                .join(actual, [*keys, "forecast_date"], "left").na.fill(0).withColumn("weekday", F.dayofweek("forecast_date"))
                .join(weekday, [*keys, "weekday"]))
        assert rmse(rows, "predicted_units") <= 1.05 * rmse(rows, "usual")


def test_a_shift_is_found_and_a_steady_series_stays_quiet(spark):
    # Made-up stores: 1 is steady, 2 doubles after day 200, 3 halves, 4 always sells the same.
    def units(store, day):
        usual = 100 + 20 * (day % 7) + (day * 37 % 11 - 5 if store < 4 else 0)
        return usual * {2: 2, 3: 0.5}.get(store, 1) if day > 200 else usual
    rows = [(store, DAY + dt.timedelta(days=d), int(units(store, d))) for store in (1, 2, 3, 4) for d in range(260)]
    series = spark.createDataFrame([*rows, (None, DAY, 5), (1, DAY + dt.timedelta(days=300), None)], "store_id long, ds date, y long")
    got = sorted(map(tuple, drifting_forecasts(series, "store_id").collect()))
    assert {(s, d) for s, _, d in got} == {(2, "too_low"), (3, "too_high")}
    assert all(DAY + dt.timedelta(days=200) < day < DAY + dt.timedelta(days=215) for _, day, _ in got[:1])
    assert sorted(map(tuple, drifting_forecasts(series.withColumn("y", F.col("y") * 2), "store_id").collect())) == got
