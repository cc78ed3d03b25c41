"""Sales measures: turnover, KPIs, rankings and daily series.

Revenue and profit value every sale at the product's current price and cost
(the dimension holds one price per product). Because the price is constant per
product, ``sum(units * price)`` equals ``price * sum(units)`` exactly, NULLs
included, so every measure first reduces the fact table to units per product
(or per product and store, day, month) with a map-side partial aggregate. Only
that small aggregate meets the dimensions, which are broadcast after a size
check. Hot stores or products never concentrate in one task: partial sums
absorb them before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TOTAL_MONEY


def latest_sale_date(sales: DataFrame) -> Column:
    """The latest non-NULL sale date, as a lazy scalar subquery."""
    return sales.select(F.max("sale_date")).scalar()


def units_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum of units and count of sale rows per key; the first step of every measure."""
    return sales.groupBy(*keys).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("sale_rows"))


def value_units(units: DataFrame, products: DataFrame) -> DataFrame:
    """Attach revenue and profit to pre-aggregated units (inner join on product_id).

    ``units`` needs ``product_id`` and ``units``; rows with a NULL or unknown
    product drop out, as sales do when joined to the product dimension.
    """
    dim = products.select(
        "product_id", "product_name", "product_category", "product_cost", "product_price")
    joined = units.join(dim, "product_id")
    return joined.select(
        *[c for c in joined.columns if c not in ("product_cost", "product_price")],
        (F.col("units") * F.col("product_price")).alias("revenue"),
        (F.col("units") * (F.col("product_price") - F.col("product_cost"))).alias("profit"))


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(TOTAL_MONEY).alias(c)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def sales_turnover(sales: DataFrame, products: DataFrame) -> DataFrame:
    """All-time units, revenue and profit per (product name, category).

    Products sharing both name and category merge; unsold products are absent.
    """
    valued = value_units(units_by(sales, "product_id"), products)
    return valued.groupBy("product_name", "product_category").agg(
        F.sum("units").cast("bigint").alias("total_units"),
        F.sum("revenue").cast(TOTAL_MONEY).alias("total_revenue"),
        F.sum("profit").cast(TOTAL_MONEY).alias("total_profit"))


def headline_kpis(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Total revenue, total profit and net margin over all history (one row)."""
    valued = value_units(units_by(sales, "product_id"), products)
    totals = valued.agg(_money_sum("revenue").alias("total_revenue"),
                        _money_sum("profit").alias("total_profit"))
    return totals.select("total_revenue", "total_profit",
                         _ratio(F.col("total_profit"), F.col("total_revenue")).alias("margin"))


def kpis_year_over_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit and margin per year against the previous year.

    The latest year is partial; its prior year is limited to dates on or before
    the anchor's month and day so both spans match. The fact is first reduced
    to one row per sale date (valued with a left join, so days whose sales are
    all of unknown products still fix the anchor); everything after that works
    on a frame bounded by the number of calendar days.
    """
    per_day_product = units_by(sales.where(F.col("sale_date").isNotNull()), "product_id", "sale_date")
    prices = products.select("product_id", "product_cost", "product_price",
                                                F.lit(True).alias("_known"))
    priced = per_day_product.join(prices, "product_id", "left")
    daily = priced.groupBy("sale_date").agg(
        F.sum(F.col("units") * F.col("product_price")).alias("revenue"),
        F.sum(F.col("units") * (F.col("product_price") - F.col("product_cost"))).alias("profit"),
        F.count_if(F.col("_known")).alias("valued"))
    anchor = F.max("sale_date").over(Window.partitionBy())
    marked = daily.select("*", F.year(anchor).alias("_anchor_year"),
                          (F.month(anchor) * 100 + F.dayofmonth(anchor)).alias("_anchor_md"))
    in_span = F.month("sale_date") * 100 + F.dayofmonth("sale_date") <= F.col("_anchor_md")
    yearly = marked.groupBy(F.year("sale_date").alias("year")).agg(
        _money_sum("revenue"), _money_sum("profit"),
        F.sum(F.when(in_span, F.col("revenue"))).cast(TOTAL_MONEY).alias("span_revenue"),
        F.sum(F.when(in_span, F.col("profit"))).cast(TOTAL_MONEY).alias("span_profit"),
        F.sum("valued").alias("valued"), F.max("_anchor_year").alias("anchor_year"))
    valued_years = yearly.where(F.col("valued") > 0)
    prior = valued_years.select(
        (F.col("year") + 1).alias("year"),
        F.col("revenue").alias("full_prior_revenue"), F.col("profit").alias("full_prior_profit"),
        F.col("span_revenue").alias("span_prior_revenue"), F.col("span_profit").alias("span_prior_profit"))
    is_anchor_year = F.col("year") == F.col("anchor_year")
    out = valued_years.join(prior, "year", "left")
    return out.select(
        F.col("year").cast("int").alias("year"), "revenue", "profit",
        _ratio(F.col("profit"), F.col("revenue")).alias("margin"),
        F.when(is_anchor_year, F.col("span_prior_revenue")).otherwise(F.col("full_prior_revenue"))
        .alias("prior_revenue"),
        F.when(is_anchor_year, F.col("span_prior_profit")).otherwise(F.col("full_prior_profit"))
        .alias("prior_profit"),
    ).withColumn("revenue_growth", _ratio(F.col("revenue"), F.col("prior_revenue")) - 1)


def monthly_revenue_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue with growth over the same calendar month a year earlier.

    Months are matched by date, so gaps in the history never shift the pairing.
    """
    monthly_units = units_by(sales.where(F.col("sale_date").isNotNull())
                             .withColumn("month", F.trunc("sale_date", "month")), "product_id", "month")
    monthly = value_units(monthly_units, products).groupBy("month").agg(_money_sum("revenue"))
    prior = monthly.select(F.add_months("month", 12).alias("month"),
                           F.col("revenue").alias("revenue_prior_year"))
    return (monthly.join(prior, "month", "left")
            .select("month", "revenue", "revenue_prior_year",
                    (_ratio(F.col("revenue"), F.col("revenue_prior_year")) - 1).alias("growth")))


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and share of total revenue per product category."""
    valued = value_units(units_by(sales, "product_id"), products)
    by_cat = valued.groupBy("product_category").agg(_money_sum("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return by_cat.select("product_category", "revenue", _ratio(F.col("revenue"), total).alias("share"))


def _rank_by_revenue() -> Column:
    return F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).cast("int")


def sales_by_location(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Units, revenue, profit and revenue rank per store location type."""
    valued = value_units(units_by(sales, "store_id", "product_id"), products)
    dim = stores.select("store_id", "store_location")
    by_loc = valued.join(dim, "store_id").groupBy("store_location").agg(
        F.sum("units").cast("bigint").alias("units"), _money_sum("revenue"), _money_sum("profit"))
    return by_loc.withColumn("revenue_rank", _rank_by_revenue())


def store_performance_ranking(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Units, revenue, profit and revenue rank for every store with valued sales."""
    valued = value_units(units_by(sales, "store_id", "product_id"), products)
    by_store = valued.groupBy("store_id").agg(
        F.sum("units").cast("bigint").alias("units"), _money_sum("revenue"), _money_sum("profit"))
    dim = stores.select("store_id", "store_name", "store_location")
    return (by_store.join(dim, "store_id")
            .select("store_id", "store_name", "store_location", "units", "revenue", "profit")
            .withColumn("revenue_rank", _rank_by_revenue()))


def top_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best (name, category) groups by all-time revenue, with their position."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc(),
             F.col("product_category").asc_nulls_last()]
    top = sales_turnover(sales, products).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("revenue_rank"),
                      "product_name", "product_category", "total_units", "total_revenue", "total_profit")


def monthly_units_by_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units and sale rows per calendar year and month, through the calendar dimension."""
    daily = units_by(sales.where(F.col("sale_date").isNotNull()), "sale_date")
    cal = calendar.select(F.col("date").alias("sale_date"), "year", "month", "month_name")
    return daily.join(cal, "sale_date").groupBy("year", "month").agg(
        F.min("month_name").alias("month_name"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sale_rows").cast("bigint").alias("sale_rows"))


def daily_series(sales: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Units per (keys, sale date) as ``(*keys, ds, y)``; days without sales are absent."""
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy(*keys, F.col("sale_date").alias("ds"))
            .agg(F.sum("units").cast("bigint").alias("y")))


def daily_series_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (product category, day); sales of unknown products drop out."""
    per_product = daily_series(sales, ("product_id",))
    dim = products.select("product_id", "product_category")
    return (per_product.join(dim, "product_id")
            .groupBy("product_category", "ds").agg(F.sum("y").cast("bigint").alias("y")))


def approx_distinct_products(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products sold per store (HyperLogLog++, relative error ``rsd``)."""
    return (sales.where(F.col("store_id").isNotNull()).groupBy("store_id")
            .agg(F.approx_count_distinct("product_id", rsd).cast("bigint").alias("distinct_products")))


def approx_daily_quantiles(series_by_store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily units per store.

    Each group is one store's days, so its size is bounded by the history length,
    not by sales volume; the sketch needs constant memory per group anyway.
    """
    days = series_by_store.where(F.col("store_id").isNotNull() & F.col("y").isNotNull())
    return days.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("y", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("y", 0.9, accuracy).cast("bigint").alias("p90"))


def sales_by_weekday(sales: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Units, revenue and unit share per weekday of valued sales, through the calendar dimension."""
    daily = value_units(units_by(sales.where(F.col("sale_date").isNotNull()), "product_id", "sale_date"), products)
    per_day = daily.groupBy("sale_date").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    cal = calendar.select(F.col("date").alias("sale_date"), "day_of_week", "day_name")
    by_day = per_day.join(cal, "sale_date").groupBy("day_of_week").agg(
        F.min("day_name").alias("day_name"), F.sum("units").cast("bigint").alias("units"), _money_sum("revenue"))
    total = F.sum("units").over(Window.partitionBy())
    return by_day.select("day_of_week", "day_name", "units", "revenue",
                         _ratio(F.col("units"), total).alias("unit_share"))


def sales_subtotals(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Units, revenue and profit by month, category and location, with every subtotal and the grand total.

    ``grouped_by`` names the columns a row is broken down by. The fact is read once: all
    groupings are formed from its sums per month, category and location.
    """
    months = sales.where(F.col("sale_date").isNotNull()).withColumn("month", F.trunc("sale_date", "month"))
    valued = (value_units(units_by(months, "store_id", "product_id", "month"), products)
              .join(stores.select("store_id", "store_location"), "store_id"))
    by = ["month", "product_category", "store_location"]
    measures = [F.sum(c).cast(t).alias(c) for c, t in (("units", "bigint"), ("revenue", TOTAL_MONEY), ("profit", TOTAL_MONEY))]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    cube = valued.groupBy(*by).agg(*measures).cube(*by).agg(names.alias("names"), *measures)
    return cube.select(F.when(F.col("names") == "", "total").otherwise(F.col("names")).alias("grouped_by"),
                       *by, "units", "revenue", "profit")


def sales_by_city(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores, units and revenue per city; names that differ in case or trailing spaces are one city.

    ``spellings`` lists the names as they stand in the store dimension. Stores without a
    city form a group of their own; cities without sales have no units or revenue.
    """
    by_store = (value_units(units_by(sales, "store_id", "product_id"), products)
                .groupBy("store_id").agg(F.sum("units").alias("units"), _money_sum("revenue")))
    city = F.lower(F.rtrim("store_city")).alias("city")
    return stores.join(by_store, "store_id", "left").groupBy(city).agg(
        F.array_sort(F.collect_set("store_city")).alias("spellings"), F.count("*").alias("n_stores"),
        F.sum("units").cast("bigint").alias("units"), _money_sum("revenue"))


def daily_totals(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales, units, revenue and profit per day, category and location, at current prices.

    Sales of unknown products don't count; a missing or unknown store has no location. A sum
    without terms is 0.
    """
    known = (sales.where(F.col("sale_date").isNotNull())
             .join(products.select("product_id", "product_category", "product_cost", "product_price"), "product_id")
             .join(stores.select("store_id", "store_location"), "store_id", "left"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))
    units, price = F.col("units"), F.col("product_price")
    return known.groupBy("sale_date", "product_category", "store_location").agg(
        F.count("*").alias("n_sales"), total(units).cast("bigint").alias("units"),
        total(units * price).cast(TOTAL_MONEY).alias("revenue"),
        total(units * (price - F.col("product_cost"))).cast(TOTAL_MONEY).alias("profit"))
