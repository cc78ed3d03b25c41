"""Demand of single store-product pairs, days without sales included.

Most pairs sell on few days, too few for a trend and seasons of their own. Their demand is
an exponentially weighted mean over all days since the first sale, which reduces to two sums
per pair. Seasons come from the company as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ["store_id", "product_id"]
YEAR = 365


def counted_sales(sales: DataFrame) -> DataFrame:
    return sales.dropna(subset=[*PAIR, "sale_date", "units"])


def demand_rates(sales: DataFrame, half_life: float = YEAR) -> DataFrame:
    """Units a day of every pair that ever sold: ``(*pair, rate, days_sold, days)``.

    A day counts half as much as one ``half_life`` days later. ``days`` run from the pair's
    first sale to the last sale of all; rates are never negative.
    """
    counted = counted_sales(sales)
    last = counted.select(F.max("sale_date")).scalar()
    decay = math.log(2) / half_life
    by_day = counted.groupBy(*PAIR, "sale_date").agg(F.sum("units").alias("units"))
    pairs = by_day.groupBy(*PAIR).agg(
        F.sum(F.col("units") * F.exp(-decay * F.datediff(last, "sale_date"))).alias("units"),
        F.count("*").alias("days_sold"), (F.datediff(last, F.min("sale_date")) + 1).alias("days"))
    all_days = (1 - F.exp(-decay * F.col("days"))) / (1 - math.exp(-decay))
    return pairs.select(*PAIR, F.greatest(F.lit(0.0), F.col("units") / all_days).alias("rate"), "days_sold", "days")


def season_ahead(sales: DataFrame, horizon: int) -> Column:
    """How the next ``horizon`` days compare with the whole year, judged by last year; 1 without a year of sales."""
    counted = counted_sales(sales)
    last = counted.select(F.max("sale_date")).scalar()
    age = F.datediff(last, "sale_date")
    year = F.sum(F.when(age < YEAR, F.col("units")))
    ahead = F.sum(F.when((age < YEAR) & (age >= YEAR - horizon), F.col("units")))
    known = (F.max(age) >= YEAR - 1) & (year > 0) & (ahead >= 0)
    factor = F.when(known, (ahead / horizon) / (year / YEAR)).otherwise(1.0)
    return counted.groupBy().agg(factor.alias("factor")).select("factor").scalar()


def slow_seller_demand(sales: DataFrame, horizon: int = 90) -> DataFrame:
    """Expected units a day over the next ``horizon`` days of pairs that sold on fewer than half of their days."""
    return (demand_rates(sales).where(F.col("days_sold") * 2 < F.col("days"))
            .select(*PAIR, (F.col("rate") * season_ahead(sales, horizon)).alias("daily_units")))


def daily_units_with_gaps(sales: DataFrame) -> DataFrame:
    """Company-wide units of every day from the first sale to the last, 0 where nothing sold."""
    by_day = counted_sales(sales).groupBy(F.col("sale_date").alias("ds")).agg(F.sum("units").alias("units"))
    days = by_day.agg(F.explode(F.sequence(F.min("ds"), F.max("ds"))).alias("ds"))
    return days.join(by_day, "ds", "left").select("ds", F.coalesce("units", F.lit(0)).cast("bigint").alias("y"))


def shared_forecast(company: DataFrame, rates: DataFrame, products: DataFrame) -> DataFrame:
    """Split a company forecast ``(forecast_date, units)`` between pairs, and add the pairs up again.

    Every pair gets its part of all demand, so store-product, store, category and company
    forecasts agree on each day. Negative forecasts count as 0. Parts are added up before days
    are laid out, so no level costs more than its own rows.
    """
    total = rates.select(F.sum("rate")).scalar()
    parts = (rates.join(products.select("product_id", "product_category"), "product_id", "left")
             .withColumn("part", F.when(total > 0, F.col("rate") / total).otherwise(0.0)))
    ids = [*PAIR, "product_category"]
    level = (F.when(F.grouping("product_id") == 0, "store_product").when(F.grouping("store_id") == 0, "store")
             .when(F.grouping("product_category") == 0, "category").otherwise("company"))
    levels = parts.groupingSets([PAIR, ["store_id"], ["product_category"], []], *ids).agg(
        level.alias("level"), F.sum("part").alias("part"))
    days = company.select(F.array_sort(F.collect_list(F.struct("forecast_date", "units")))).scalar()
    return (levels.where("part IS NOT NULL").select("level", *ids, "part", F.explode(days).alias("day"))
            .select("level", *ids, F.col("day.forecast_date").alias("forecast_date"),
                    (F.col("part") * F.greatest(F.col("day.units"), F.lit(0.0))).alias("predicted_units")))
