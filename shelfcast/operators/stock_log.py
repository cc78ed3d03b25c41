"""Analytics over the log of stock levels: stockouts, and the notice given before them.

A level holds until the pair's next record. Both analyses therefore work on
*segments* (a span of days on which nothing changes) instead of one row per pair
and day, so their cost follows the number of records and sale days, not the
length of the log. Records and sales reduce to one row per pair and day before any
window, so a pair with very many records never forms a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["store_id", "product_id"]
ROWS_PER_TASK = 1_000_000


def complete_records(history: DataFrame) -> DataFrame:
    """Log rows that name a pair, a level and a time."""
    return history.dropna(subset=[*PAIR, "stock_on_hand", "recorded_at"])


def closing_levels(history: DataFrame) -> DataFrame:
    """The last level of each pair and day with a record (same instant: the highest ``record_id``)."""
    return _last_of_day(complete_records(history).withColumn("day", F.to_date("recorded_at")))


def _last_of_day(records: DataFrame) -> DataFrame:
    last = F.max(F.struct("recorded_at", "record_id", "stock_on_hand"))
    return (records.groupBy(*PAIR, "day").agg(last.alias("last"))
            .select(*PAIR, "day", F.col("last.stock_on_hand").alias("stock")))


def _day_after_log(history: DataFrame):
    return F.date_add(complete_records(history).select(F.to_date(F.max("recorded_at"))).scalar(), 1)


def stockout_days(history: DataFrame) -> DataFrame:
    """Per pair: days from its first record to the end of the log, and those that closed at zero stock."""
    next_day = F.lead("day").over(Window.partitionBy(*PAIR).orderBy("day"))
    days = F.datediff(F.coalesce(next_day, _day_after_log(history)), "day").cast("bigint")
    return (closing_levels(history).withColumn("days", days).groupBy(*PAIR)
            .agg(F.sum("days").alias("days_observed"),
                 F.sum(F.when(F.col("stock") == 0, F.col("days")).otherwise(0)).alias("stockout_days")))


def _spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` by ``keys`` over as many tasks as keep each small, however large the log and the sales grow."""
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def reorder_notice(history: DataFrame, sales: DataFrame, weeks: int = 4, safety_weeks: int = 2) -> DataFrame:
    """Per stockout: for how many days in a row before it the reorder rule had called for an order.

    The rule is that of ``inventory.reorder_suggestions``, anchored on each day in turn. A
    sale counts from its day until the window has passed it, so it enters the running sum
    once with its units and once with their negative.
    """
    logged = complete_records(history)
    window = 7 * weeks
    none = F.lit(None).cast("int")
    recent = (sales.dropna(subset=[*PAIR, "sale_date", "units"])
              .where(F.col("sale_date") >= F.date_sub(logged.select(F.to_date(F.min("recorded_at"))).scalar(), window)))
    rows = logged.count() + 2 * recent.count()
    sold = (_spread(recent, rows, *PAIR, "sale_date")
            .groupBy(*PAIR, "sale_date").agg(F.sum("units").alias("units"), F.count("units").alias("rows")))
    steps = F.explode(F.array(
        F.struct(F.col("sale_date").alias("day"), F.col("units"), F.col("rows")),
        F.struct(F.date_add("sale_date", window + 1).alias("day"), (-F.col("units")).alias("units"),
                 (-F.col("rows")).alias("rows"))))
    levels = _last_of_day(_spread(logged.withColumn("day", F.to_date("recorded_at")), rows, *PAIR, "day"))
    changes = (sold.select(*PAIR, steps.alias("s")).select(*PAIR, "s.*", none.alias("stock"))
               .unionByName(levels.select(
                   *PAIR, "day", F.lit(0).cast("bigint").alias("units"), F.lit(0).cast("bigint").alias("rows"), "stock"))
               .where(F.col("day") < _day_after_log(history)))
    # One row per pair and day at most from either side, so all days of a pair fit into one task.
    changes = (_spread(changes, rows, *PAIR).groupBy(*PAIR, "day")
               .agg(F.sum("units").alias("units"), F.sum("rows").alias("rows"), F.max("stock").alias("stock")))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = changes.select(
        *PAIR, "day", F.lead("day").over(by_day).alias("until"), F.sum("units").over(so_far).alias("units"),
        F.sum("rows").over(so_far).alias("rows"), F.last("stock", ignorenulls=True).over(so_far).alias("stock"))
    called = ((F.col("stock") != 0) & (F.col("rows") > 0)
              & (F.col("stock").cast("bigint") * weeks < F.col("units") * safety_weeks))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    # The run of days on which the rule held starts where the last other segment ends.
    start = F.coalesce(F.last(F.when(~called, F.col("until")), ignorenulls=True).over(before),
                       F.first("day").over(before))
    return (segments.where(F.col("stock").isNotNull())
            .withColumns({"start": start, "previous": F.lag("stock").over(by_day)})
            .where((F.col("stock") == 0) & (F.col("previous") != 0))
            .select(*PAIR, F.col("day").alias("stockout_date"),
                    F.datediff("day", "start").cast("bigint").alias("notice_days")))


def lost_sales(history: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue each pair probably lost while it was out of stock.

    Days at zero stock are valued at the pair's rate of sale on its other days, less what was sold
    on them all the same. Both are NULL for pairs that never had stock. Pairs without a stockout are absent.
    """
    sold = (sales.dropna(subset=[*PAIR, "sale_date"]).select(*PAIR, F.col("sale_date").alias("day"), "units"))
    changes = (sold.unionByName(closing_levels(history), allowMissingColumns=True).where(F.col("day") < _day_after_log(history))
               .groupBy(*PAIR, "day").agg(F.sum("units").alias("units"), F.max("stock").alias("stock")))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    level = F.last("stock", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.coalesce(F.lead("day").over(by_day), _day_after_log(history))
    segments = changes.select(*PAIR, "units", level.alias("stock"), F.datediff(until, "day").alias("days")).where("stock IS NOT NULL")
    out = F.col("stock") == 0

    def total(value, when):
        return F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast("bigint")
    pairs = segments.groupBy(*PAIR).agg(
        total("days", out).alias("stockout_days"), total("days", ~out).alias("days_in_stock"),
        total("units", out).alias("sold_out"), total("units", ~out).alias("sold_in_stock")).where("stockout_days > 0")
    rate = F.col("sold_in_stock") / F.when(F.col("days_in_stock") > 0, F.col("days_in_stock"))
    lost = rate * F.col("stockout_days") - F.col("sold_out")
    lost = F.when(lost > 0, lost).when(lost.isNotNull(), 0.0)
    return (pairs.withColumn("lost_units", lost).join(products.select("product_id", "product_price"), "product_id", "left")
            .select(*PAIR, "stockout_days", "lost_units",
                    (F.col("lost_units") * F.col("product_price").cast("double")).alias("lost_revenue")))
