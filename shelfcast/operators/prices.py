"""Price history: product versions with the days on which their cost and price are valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TOTAL_MONEY
from .cleaning import clean_products

VERSION_COLS = ["product_id", "valid_from", "valid_to", "product_cost", "product_price"]


def price_offers(stg_products: DataFrame) -> DataFrame:
    """Cost and price of each staged product whose usable rows all agree on both."""
    usable = clean_products(stg_products).dropna(subset=["product_id", "product_cost", "product_price"])
    amounts = F.struct("product_cost", "product_price")
    return (usable.groupBy("product_id").agg(F.min(amounts).alias("low"), F.max(amounts).alias("high"))
            .where("low = high").select("product_id", "low.*"))


def first_versions(dim_products: DataFrame) -> DataFrame:
    """Every product's own cost and price, valid always."""
    never = F.lit(None).cast("date")
    return dim_products.select("product_id", never.alias("valid_from"), never.alias("valid_to"),
                               "product_cost", "product_price")


def next_versions(versions: DataFrame, offers: DataFrame, change_date: dt.date) -> DataFrame:
    """All versions once ``offers`` hold from ``change_date``.

    An offer that differs from the product's open version closes it the day before and
    opens a new one; an equal offer changes nothing, so a rerun adds no version. An open
    version from the same day is replaced. One from a later day stays: the offer is outdated.
    """
    start = F.lit(change_date)
    new = offers.select("product_id", F.struct(
        start.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        "product_cost", "product_price").alias("new"))
    still_open = versions.where("valid_to IS NULL").select("product_id", F.struct(*VERSION_COLS[1:]).alias("old"))
    old, offer = F.col("old"), F.col("new")
    same = (old.product_cost.eqNullSafe(offer.product_cost) & old.product_price.eqNullSafe(offer.product_price))
    kept = (F.when(offer.isNull() | same | (old.valid_from > start), F.array(old))
            .when(old.isNull() | (old.valid_from == start), F.array(offer))
            .otherwise(F.array(old.withField("valid_to", F.date_sub(start, 1)), offer)))
    changed = still_open.join(new, "product_id", "full").select("product_id", F.explode(kept).alias("v"))
    return versions.where("valid_to IS NOT NULL").select(*VERSION_COLS).unionByName(
        changed.select("product_id", "v.*"))


def turnover_at_sale_prices(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Units, revenue and profit per product and month, at the cost and price of each sale's day.

    The price of a day is the latest change up to it (same day: the highest ``change_id``);
    changes with a missing value don't count. Units sold before any price are reported as
    ``unpriced_units``. Sales and changes are first reduced to one row per product and day,
    so the window that carries prices forward holds at most a product's days.
    """
    price = F.struct("change_id", "product_cost", "product_price")
    changed = changes.dropna().select("product_id", F.col("valid_from").alias("day"), price.alias("price"))
    sold = sales.dropna(subset=["product_id", "sale_date"]).select("product_id", F.col("sale_date").alias("day"), "units",
                                                                   F.lit(True).alias("sale"))
    days = sold.unionByName(changed, allowMissingColumns=True).groupBy("product_id", "day").agg(
        F.sum("units").alias("units"), F.max("price").alias("price"), F.count("sale").alias("n_sales"))
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = days.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("n_sales > 0")
    cost, paid, units = F.col("price.product_cost"), F.col("price.product_price"), F.col("units")

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0))
    return valued.groupBy("product_id", F.trunc("day", "month").alias("month")).agg(
        total(units).cast("bigint").alias("units"),
        total(F.when(F.col("price").isNull(), units)).cast("bigint").alias("unpriced_units"),
        total(units * paid).cast(TOTAL_MONEY).alias("revenue"),
        total(units * (paid - cost)).cast(TOTAL_MONEY).alias("profit"))
