"""Validating a staging batch against the star's constraints before any write.

Parquet tables have no keys, NOT NULL or foreign keys, so the checks a database
would enforce at insert time are computed here, over the deltas, as ordinary
DataFrames:

- ``constraint_violations``: NULL or unparsable keys, duplicate ids within a
  delta, NULL names, over-long text and values that failed to parse.
- ``orphan_keys``: store and product ids with no parent, counting the batch's
  own new dimension rows as parents. Children are first reduced to one row per
  id value with a partial aggregate, so even the full fact table meets the
  parents as a table of distinct ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_date, parse_int
from ..schemas import ATTRIBUTE_MAX, NAME_MAX, TARGETS
from ..sources.tables import Tables
from . import cleaning

VIOLATION_COLS = ["target", "rule", "key_text"]


def _too_long(cols: dict[str, int]):
    out = F.lit(False)
    for c, limit in cols.items():
        out = out | (F.length(c) > limit)
    return out


class Deltas:
    """The five deltas of one staging batch against the current star."""

    def __init__(self, t: Tables, run_ts: datetime, sale_index: DataFrame | None = None):
        self.products = cleaning.product_delta(t.stg_products, t.dim_products)
        self.stores = cleaning.store_delta(t.stg_stores, t.dim_stores)
        self.inventory = cleaning.inventory_delta(t.stg_inventory, t.fact_inventory)
        self.sales = cleaning.sale_delta(t.stg_sales, t.fact_sales, sale_index)
        self.calendar = cleaning.calendar_delta(t.stg_calendar, t.dim_calendar)
        self.tables = t
        self.run_ts = run_ts

    def rows(self) -> dict[str, DataFrame]:
        """Deltas in the star's schemas, keyed by target name (new stock rows get their ids here)."""
        inventory = cleaning.stamp_inventory(self.inventory, self.tables.fact_inventory, self.run_ts)
        return {
            "products": self.products.select(*cleaning.PRODUCT_COLS),
            "stores": self.stores.select(*cleaning.STORE_COLS),
            "inventory": inventory.select(*cleaning.INVENTORY_COLS),
            "sales": self.sales.select(*cleaning.SALE_COLS),
            "calendar": self.calendar.select(*cleaning.CALENDAR_COLS),
        }


def _rule_rows(delta: DataFrame, target: str, rules: list[tuple[str, object]]) -> DataFrame:
    """Evaluate several rules in one pass: one output row per (delta row, broken rule)."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]), lambda r: r.isNotNull())
    return delta.select(F.lit(target).alias("target"), F.explode(broken).alias("rule"),
                        F.col("_key_text").alias("key_text"))


def _with_repeat_flag(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Flag rows whose id occurs in two or more rows of ``ids``.

    Ids are counted with a partial aggregate and only the repeated ones are
    joined back, so a heavily repeated id never forms one oversized group;
    adaptive execution broadcasts the repeated-id set when it is small.
    """
    repeated = (ids.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(key, F.lit(True).alias("_repeated")))
    return rows.join(repeated, key, "left")


def constraint_violations(d: Deltas) -> DataFrame:
    """One row per offending staged row and rule: ``(target, rule, key_text)``, each with its own key text.

    Dimension loads merge equal rows, so only rows that stay apart after that make an id a duplicate.
    """
    t = d.tables
    null_keys = [
        # Keys that are NULL or do not parse, counted on the staged rows.
        t.stg_products.where(parse_int("product_id", 64).isNull())
        .select(F.lit("products").alias("target"), F.col("product_id").alias("key_text")),
        t.stg_stores.where(parse_int("store_id", 64).isNull())
        .select(F.lit("stores").alias("target"), F.col("store_id").alias("key_text")),
        cleaning.clean_inventory(t.stg_inventory).where(F.col("store_id").isNull() | F.col("product_id").isNull())
        .select(F.lit("inventory").alias("target"), F.col("_key_text").alias("key_text")),
        t.stg_sales.where(parse_int("sale_id", 64).isNull())
        .select(F.lit("sales").alias("target"), F.col("sale_id").alias("key_text")),
        t.stg_calendar.where(parse_date("date").isNull())
        .select(F.lit("calendar").alias("target"), F.col("date").alias("key_text")),
    ]
    out = None
    for part in null_keys:
        part = part.select("target", F.lit("null_key").alias("rule"), "key_text")
        out = part if out is None else out.unionByName(part)
    repeated = F.coalesce(F.col("_repeated"), F.lit(False))
    staged_products = cleaning.new_rows(cleaning.clean_products(t.stg_products).dropna(subset=["product_id"]),
                                        t.dim_products, ["product_id"])
    products = _rule_rows(_with_repeat_flag(staged_products, d.products, "product_id"), "products", [
        ("duplicate_key", repeated),
        ("null_name", F.col("product_name").isNull()),
        ("too_long", _too_long({"product_name": NAME_MAX, "product_category": ATTRIBUTE_MAX})),
        ("bad_cast", F.col("_bad_cast")),
    ])
    staged_stores = cleaning.new_rows(cleaning.clean_stores(t.stg_stores).dropna(subset=["store_id"]),
                                      t.dim_stores, ["store_id"])
    stores = _rule_rows(_with_repeat_flag(staged_stores, d.stores, "store_id"), "stores", [
        ("duplicate_key", repeated),
        ("null_name", F.col("store_name").isNull()),
        ("too_long", _too_long({"store_name": NAME_MAX, "store_city": ATTRIBUTE_MAX,
                                "store_location": ATTRIBUTE_MAX})),
        ("bad_cast", F.col("_bad_cast")),
    ])
    inventory = _rule_rows(d.inventory, "inventory", [("bad_cast", F.col("_bad_cast"))])
    # All rows of a new id are new, so counting staged ids spares a second check against the fact.
    staged_ids = t.stg_sales.select(parse_int("sale_id", 64).alias("sale_id"))
    sales = _rule_rows(_with_repeat_flag(d.sales, staged_ids, "sale_id"), "sales", [
        ("duplicate_key", repeated), ("bad_cast", F.col("_bad_cast"))])
    for part in (products, stores, inventory, sales):
        out = out.unionByName(part)
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row (NULL keys pass)."""
    return child.dropna(subset=keys).join(parent.select(*keys).distinct(), keys, "left_anti")


def orphan_keys(d: Deltas) -> DataFrame:
    """Store and product ids without a parent, per child source and column.

    All children are stacked into ``(source, column_name, key_value)`` and
    counted in one partial aggregate, then anti-joined once with the parent ids
    (existing dimension rows plus the batch's new ones).
    """
    t = d.tables
    children = [("stg_sales", d.sales), ("stg_inventory", d.inventory), ("fact_sales", t.fact_sales),
                ("fact_inventory", t.fact_inventory), ("reorder_requests", t.reorder_requests)]
    stacked = None
    for source, child in children:
        part = child.select(F.lit(source).alias("source"), F.explode(F.array(
            F.struct(F.lit("store_id").alias("column_name"), F.col("store_id").cast("bigint").alias("key_value")),
            F.struct(F.lit("product_id").alias("column_name"), F.col("product_id").cast("bigint").alias("key_value")),
        )).alias("k")).select("source", "k.column_name", "k.key_value")
        stacked = part if stacked is None else stacked.unionByName(part)
    ids = (stacked.where(F.col("key_value").isNotNull())
           .groupBy("source", "column_name", "key_value").agg(F.count(F.lit(1)).alias("n_rows")))
    parents = (t.dim_stores.select(F.lit("store_id").alias("column_name"), F.col("store_id").alias("key_value"))
               .unionByName(d.stores.select(F.lit("store_id").alias("column_name"),
                                            F.col("store_id").alias("key_value")))
               .unionByName(t.dim_products.select(F.lit("product_id").alias("column_name"),
                                                  F.col("product_id").alias("key_value")))
               .unionByName(d.products.select(F.lit("product_id").alias("column_name"),
                                              F.col("product_id").alias("key_value"))))
    return ids.join(parents, ["column_name", "key_value"], "left_anti") \
        .select("source", "column_name", "key_value", "n_rows")


def batch_summary(d: Deltas, violations: DataFrame, orphans: DataFrame) -> DataFrame:
    """Per target: delta rows and violation count (constraint rows plus orphaned child rows)."""
    spark = d.tables.spark
    sources = {target: stg for target, (stg, _, _) in TARGETS.items()}
    unstamped = {"products": d.products, "stores": d.stores, "inventory": d.inventory, "sales": d.sales,
                 "calendar": d.calendar}
    counts = [
        unstamped[target].agg(F.count(F.lit(1)).alias("rows_new"))
        .select(F.lit(target).alias("target"), "rows_new")
        for target in sources
    ]
    rows_new = counts[0]
    for c in counts[1:]:
        rows_new = rows_new.unionByName(c)
    by_rule = violations.groupBy("target").agg(F.count(F.lit(1)).alias("n_constraint"))
    source_map = spark.createDataFrame([(stg, target) for target, stg in sources.items()],
                                       "source string, target string")
    by_orphan = (orphans.join(F.broadcast(source_map), "source")
                 .groupBy("target").agg(F.sum("n_rows").alias("n_orphan")))
    return (rows_new.join(by_rule, "target", "left").join(by_orphan, "target", "left")
            .select("target", "rows_new",
                    (F.coalesce("n_constraint", F.lit(0)) + F.coalesce("n_orphan", F.lit(0)))
                    .cast("bigint").alias("violations")))
