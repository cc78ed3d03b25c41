"""Inventory analytics: recent demand, stock-to-sales, reorders and stockout risk.

Demand windows anchor on the latest sale date in the data (not on today) and
include both ends: "one month" runs from the same day a calendar month earlier
(clamped to the month's end), "four weeks" from 28 days earlier (29 dates,
still divided by four weeks).

Plan shape: the window filter is pushed to the fact scan, units are summed per
(store, product) with a partial aggregate, and only that pair-level aggregate
is joined to the inventory snapshot. Pairs are near-unique on both sides, so
the join has no hot key even when one store dominates the sales.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import assign_ids
from ..functions.parsing import timestamp_ntz
from .cleaning import clean_inventory
from .sales import latest_sale_date

PAIR = ["store_id", "product_id"]
NO_SALES_RATIO = 99.0


def _anchor(sales: DataFrame, as_of) -> Column:
    if as_of is None:
        return latest_sale_date(sales)
    return F.lit(as_of).cast("date")


def window_units(sales: DataFrame, start: Column, end: Column | None = None) -> DataFrame:
    """Units per (store, product) for sale dates in ``[start, end]`` (no upper bound when ``end`` is None)."""
    cond = F.col("sale_date") >= start
    if end is not None:
        cond = cond & (F.col("sale_date") <= end)
    return sales.where(cond).groupBy(*PAIR).agg(F.sum("units").cast("bigint").alias("units"))


def _upper(anchor: Column, as_of) -> Column | None:
    # Anchored on the latest sale date, every sale is on or before it already.
    return None if as_of is None else anchor


def trailing_units(sales: DataFrame, months: int = 1, as_of=None) -> DataFrame:
    """Units per (product, store) from ``months`` calendar months before the anchor."""
    anchor = _anchor(sales, as_of)
    units = window_units(sales, F.add_months(anchor, -months), _upper(anchor, as_of))
    return units.select("product_id", "store_id", F.col("units").alias("units_sold"))


def weekly_velocity(sales: DataFrame, weeks: int = 4, as_of=None, with_units: bool = False) -> DataFrame:
    """Average weekly units per (store, product) over the last ``weeks`` weeks."""
    anchor = _anchor(sales, as_of)
    units = window_units(sales, F.date_sub(anchor, 7 * weeks), _upper(anchor, as_of))
    cols = ["store_id", "product_id", (F.col("units") / F.lit(float(weeks))).alias("avg_weekly_sales")]
    if with_units:
        cols.append(F.col("units").alias("window_units"))
    return units.select(*cols)


def inventory_performance(inventory: DataFrame, products: DataFrame, stores: DataFrame,
                          sales: DataFrame, months: int = 1, as_of=None) -> DataFrame:
    """Per inventory row: names, stock, last month's units and the stock-to-sales ratio.

    The ratio is the sentinel 99.0 when nothing sold (even at zero stock), and
    NULL when the stock is unknown. Repeated inventory pairs give repeated rows.
    """
    recent = trailing_units(sales, months, as_of)
    prod = products.select("product_id", "product_name", "product_category")
    store = stores.select("store_id", "store_name")
    rows = (inventory.select("product_id", "store_id", "stock_on_hand")
            .join(prod, "product_id").join(store, "store_id")
            .join(recent, ["product_id", "store_id"], "left"))
    last_month = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    ratio = (F.when(last_month == 0, F.lit(NO_SALES_RATIO))
             .otherwise(F.col("stock_on_hand").cast("double") / last_month.cast("double")))
    return rows.select("product_id", "store_id", "product_name", "product_category", "store_name",
                       "stock_on_hand", last_month.alias("last_month_sales"),
                       ratio.alias("stock_to_sales_ratio"))


def reorder_suggestions(inventory: DataFrame, sales: DataFrame, weeks: int = 4,
                        safety_weeks: int = 2, cover_weeks: int = 4, as_of=None) -> DataFrame:
    """Suggest ``cover_weeks`` of demand where stock is below ``safety_weeks`` of it.

    With U units in the window, a row qualifies when ``stock * weeks < U *
    safety_weeks`` and orders ``trunc(U * cover_weeks / weeks)``; the integer
    form keeps the threshold exact. Stock equal to the threshold, NULL stock and
    pairs without recent sales never reorder.
    """
    velocity = weekly_velocity(sales, weeks, as_of, with_units=True)
    joined = inventory.select(*PAIR, "stock_on_hand").join(velocity, PAIR)
    units = F.col("window_units")
    qualifies = F.col("stock_on_hand").cast("bigint") * weeks < units * safety_weeks
    qty = F.floor(F.abs(units * cover_weeks) / weeks) * F.signum(units)
    return joined.where(qualifies).select(
        "store_id", "product_id", F.col("stock_on_hand").alias("current_stock"),
        qty.cast("bigint").alias("suggested_order_qty"))


def refresh_reorder_queue(queue: DataFrame, suggestions: DataFrame, run_ts: datetime,
                          issued_high_water: int | None = None) -> DataFrame:
    """The whole new queue: every non-pending request kept, pending ones replaced.

    Only the exact status ``'Pending'`` is replaced; NULL and variants such as
    ``'pending'`` stay. New ids continue after the highest id ever issued, so ids
    of removed pending rows are never reused.
    """
    kept = queue.where(~F.col("status").eqNullSafe(F.lit("Pending"))).select(
        "request_id", "store_id", "product_id", "current_stock",
        F.col("suggested_order_qty").cast("bigint").alias("suggested_order_qty"),
        "request_date", "status")
    start = queue.select(F.max("request_id")).scalar()
    if issued_high_water is not None:
        start = F.greatest(F.coalesce(start, F.lit(0)), F.lit(issued_high_water))
    fresh = suggestions.select(
        "store_id", "product_id", "current_stock", "suggested_order_qty",
        timestamp_ntz(run_ts).alias("request_date"), F.lit("Pending").alias("status"))
    stamped = assign_ids(fresh, "request_id", start,
                         order_cols=["store_id", "product_id", "current_stock", "suggested_order_qty"])
    return kept.unionByName(stamped)


def new_stock_levels(stg_inventory: DataFrame) -> DataFrame:
    """The staged level of each (store, product) pair whose valid rows all agree on it."""
    valid = clean_inventory(stg_inventory).dropna(subset=[*PAIR, "stock_on_hand"])
    return (valid.groupBy(*PAIR).agg(F.min("stock_on_hand").alias("level"), F.max("stock_on_hand").alias("highest"))
            .where("level = highest").select(*PAIR, "level"))


def refresh_stock(inventory: DataFrame, levels: DataFrame, stores: DataFrame, products: DataFrame,
                  run_ts: datetime) -> DataFrame:
    """The whole inventory with the new levels: known pairs updated, new pairs of known parents added.

    Rows of a pair without a new level stay as they are.
    """
    now = timestamp_ntz(run_ts)
    known = F.col("level").isNotNull()
    updated = inventory.join(levels, PAIR, "left").select(
        "inventory_id", *PAIR, F.coalesce("level", "stock_on_hand").alias("stock_on_hand"),
        F.when(known, now).otherwise(F.col("last_updated")).alias("last_updated"))
    added = (levels.join(inventory.select(*PAIR), PAIR, "left_anti")
             .join(stores.select("store_id"), "store_id", "left_semi")
             .join(products.select("product_id"), "product_id", "left_semi")
             .select(*PAIR, F.col("level").alias("stock_on_hand")))
    stamped = assign_ids(added, "inventory_id", inventory.select(F.max("inventory_id")).scalar())
    return updated.unionByName(stamped.withColumn("last_updated", now))


def stockout_risk(inventory: DataFrame, sales: DataFrame, weeks: int = 4,
                  horizon_days: int = 28, as_of=None) -> DataFrame:
    """Days of cover, projected stockout date and a 0-1 risk score per inventory row.

    Without demand the cover and date are NULL and the risk is 0; with demand
    but unknown stock all three are NULL.
    """
    anchor = _anchor(sales, as_of)
    velocity = weekly_velocity(sales, weeks, as_of).withColumnRenamed("avg_weekly_sales", "weekly_rate")
    rows = inventory.select(*PAIR, "stock_on_hand").join(velocity, PAIR, "left")
    demand = F.col("weekly_rate") > 0
    stock = F.col("stock_on_hand")
    cover = F.when(demand & stock.isNotNull(), F.lit(7.0) * stock / F.col("weekly_rate"))
    whole_days = F.floor(F.col("days_of_cover"))
    # Dates end with the year 9999.
    stockout = F.when(whole_days <= F.datediff(F.lit("9999-12-31").cast("date"), anchor),
                      F.date_add(anchor, whole_days.cast("int")))
    score = (F.when(~demand | F.col("weekly_rate").isNull(), F.lit(0.0))
             .when(stock.isNotNull(),
                   F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - F.col("days_of_cover") / horizon_days))))
    return (rows.withColumn("days_of_cover", cover)
            .select(*PAIR, "stock_on_hand", "weekly_rate", "days_of_cover",
                    stockout.alias("stockout_date"), score.alias("risk_score")))


def earliest_stockout(risk: DataFrame) -> DataFrame:
    """The first projected stockout among rows still in stock, and rows already out (one row)."""
    candidate = F.when((F.col("stock_on_hand") > 0) & F.col("stockout_date").isNotNull(),
                       F.struct("stockout_date", "store_id", "product_id"))
    first = risk.agg(F.min(candidate).alias("first"),
                     F.count_if(F.col("stock_on_hand") == 0).alias("out_of_stock_rows"))
    return first.select(F.col("first.stockout_date").alias("earliest_date"),
                        F.col("first.store_id").alias("store_id"),
                        F.col("first.product_id").alias("product_id"),
                        "out_of_stock_rows")


def inventory_health(risk: DataFrame, red_days: int = 14, amber_days: int = 28) -> DataFrame:
    """Count and share of inventory rows per health class (red, amber, green, ...)."""
    rate = F.col("weekly_rate")
    health = (F.when(rate.isNull() | (rate <= 0), "no_demand")
              .when(F.col("stock_on_hand").isNull(), "unknown")
              .when(F.col("days_of_cover") < red_days, "red")
              .when(F.col("days_of_cover") < amber_days, "amber")
              .otherwise("green"))
    counts = risk.groupBy(health.alias("health")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("health", "n_rows", (F.col("n_rows") / total).cast("double").alias("share"))


def stock_cover_by_store(inventory: DataFrame, sales: DataFrame, weeks: int = 4, as_of=None) -> DataFrame:
    """Per store: inventory rows, total stock, weekly demand and days of cover.

    Demand is the store's units over the last ``weeks`` weeks (all products)
    divided by ``weeks``; cover is NULL when there is no positive demand.
    """
    anchor = _anchor(sales, as_of)
    recent = sales.where((F.col("sale_date") >= F.date_sub(anchor, 7 * weeks)) & F.col("store_id").isNotNull())
    if as_of is not None:
        recent = recent.where(F.col("sale_date") <= anchor)
    demand = recent.groupBy("store_id").agg((F.sum("units") / F.lit(float(weeks))).alias("weekly_demand"))
    stock = (inventory.where(F.col("store_id").isNotNull()).groupBy("store_id")
             .agg(F.count(F.lit(1)).alias("n_items"), F.sum("stock_on_hand").cast("bigint").alias("total_stock")))
    rate = F.col("weekly_demand")
    return stock.join(demand, "store_id", "left").select(
        "store_id", "n_items", "total_stock", "weekly_demand",
        F.when(rate > 0, F.lit(7.0) * F.col("total_stock") / rate).alias("days_of_cover"))


def dead_stock(inventory: DataFrame, sales: DataFrame, products: DataFrame, days: int = 90,
               as_of=None) -> DataFrame:
    """Inventory rows holding stock with no sale of their (store, product) in the last ``days`` days.

    Each row carries the stock's value at cost and the pair's last sale date
    (NULL when it never sold); name and value are NULL for unknown products. Sales reduce to one latest date per pair first.
    """
    anchor = _anchor(sales, as_of)
    last = (sales.where(F.col("sale_date").isNotNull()).groupBy(*PAIR)
            .agg(F.max("sale_date").alias("last_sale_date")))
    dim = products.select("product_id", "product_name", "product_cost")
    rows = (inventory.where(F.col("stock_on_hand") > 0).select(*PAIR, "stock_on_hand")
            .join(last, PAIR, "left").join(dim, "product_id", "left"))
    idle = F.col("last_sale_date").isNull() | (F.col("last_sale_date") < F.date_sub(anchor, days))
    return rows.where(idle).select(
        "store_id", "product_id", "product_name", "stock_on_hand",
        (F.col("stock_on_hand") * F.col("product_cost")).cast("decimal(38,2)").alias("stock_value"),
        "last_sale_date")


def sell_through_by_category(inventory: DataFrame, sales: DataFrame, products: DataFrame, weeks: int = 4,
                             as_of=None) -> DataFrame:
    """Per product category: units sold in the last ``weeks`` weeks, stock on hand, and
    sell-through = sold / (sold + stock), NULL when both are zero or unknown.

    Window sales and stock rows are stacked and summed per category in one
    aggregation (a NULL category is its own group).
    """
    anchor = _anchor(sales, as_of)
    recent = window_units(sales, F.date_sub(anchor, 7 * weeks), _upper(anchor, as_of))
    dim = products.select("product_id", "product_category")
    none = F.lit(None).cast("bigint")
    sold = recent.join(dim, "product_id").select("product_category", F.col("units").alias("sold"),
                                                 none.alias("stock"))
    stock = inventory.join(dim, "product_id").select("product_category", none.alias("sold"),
                                                     F.col("stock_on_hand").cast("bigint").alias("stock"))
    sums = sold.unionByName(stock).groupBy("product_category").agg(
        F.sum("sold").alias("units_sold"), F.sum("stock").alias("stock_on_hand"))
    total = F.coalesce(F.col("units_sold"), F.lit(0)) + F.coalesce(F.col("stock_on_hand"), F.lit(0))
    return sums.select(
        "product_category", F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("stock_on_hand").cast("bigint").alias("stock_on_hand"),
        F.when(total != 0, F.coalesce(F.col("units_sold"), F.lit(0)).cast("double") / total)
        .alias("sell_through"))


def latest_stock(inventory: DataFrame) -> DataFrame:
    """The stock of each (store, product) pair: that of its newest row, then of its highest id."""
    newest = F.max(F.struct("last_updated", "inventory_id", "stock_on_hand")).alias("newest")
    return (inventory.dropna(subset=["inventory_id", *PAIR, "stock_on_hand"]).groupBy(*PAIR).agg(newest)
            .select(*PAIR, F.col("newest.stock_on_hand").cast("bigint").alias("stock")))


def plan_transfers(inventory: DataFrame, sales: DataFrame, weeks: int = 4, safety_weeks: int = 2,
                   as_of=None) -> DataFrame:
    """Cover each store's need from other stores' surplus; what is left has no ``from_store_id`` and is ordered.

    A pair with less than ``safety_weeks`` of demand in stock needs ``weeks`` of it; any other may
    give what exceeds ``weeks`` of demand. Per product, surplus and need are laid side by side,
    largest stores first. Every store then covers a span of both lines, and where two spans
    overlap, units move. The spans' ends cut the lines into pieces that belong to one giver and
    one receiver each, so no store is ever compared with all others.
    """
    recent = weekly_velocity(sales, weeks, as_of, with_units=True).select(*PAIR, "window_units")
    demand = F.greatest(F.coalesce("window_units", F.lit(0)), F.lit(0))
    stock = latest_stock(inventory).join(recent, PAIR, "left").withColumn("demand", demand)
    needs = F.col("stock") * weeks < F.col("demand") * safety_weeks
    amount = F.when(needs, F.col("demand")).otherwise(F.col("stock") - F.col("demand"))
    lines = stock.select("product_id", "store_id", needs.alias("needs"), amount.alias("amount")).where("amount > 0")
    order = Window.partitionBy("product_id", "needs").orderBy(F.desc("amount"), "store_id")
    end = F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = lines.withColumns({"end": end, "last": F.lead("store_id").over(order).isNull()})
    # Each span tells whose units begin at its start; the last one also that nobody's begin at its end.
    owner = F.struct("store_id")
    nobody = F.struct(F.lit(None).cast("bigint").alias("store_id"))
    cuts = F.array(F.struct((F.col("end") - F.col("amount")).alias("at"), owner.alias("owner")),
                   F.when(F.col("last"), F.struct(F.col("end").alias("at"), nobody.alias("owner"))))
    cuts = (spans.select("product_id", "needs", F.explode(cuts).alias("cut")).where("cut IS NOT NULL")
            .groupBy("product_id", F.col("cut.at").alias("at"))
            .agg(F.max(F.when(~F.col("needs"), F.col("cut.owner"))).alias("giver"),
                 F.max(F.when(F.col("needs"), F.col("cut.owner"))).alias("receiver")))
    along = Window.partitionBy("product_id").orderBy("at")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = cuts.select("product_id", (F.lead("at").over(along) - F.col("at")).alias("quantity"),
                         F.last("giver", ignorenulls=True).over(so_far)["store_id"].alias("from_store_id"),
                         F.last("receiver", ignorenulls=True).over(so_far)["store_id"].alias("to_store_id"))
    return (pieces.where("to_store_id IS NOT NULL AND quantity > 0")
            .groupBy("product_id", "from_store_id", "to_store_id").agg(F.sum("quantity").alias("quantity")))
