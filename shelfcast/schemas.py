"""Declared schemas of the staging, star, queue and gold tables.

Staging tables hold the raw extracts as text. The star is typed: ids are 64-bit,
money is ``decimal(18,2)`` and audit stamps are timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


def _text(*names: str) -> T.StructType:
    return _struct(*[(n, S, True) for n in names])


STG_PRODUCTS = _text("product_id", "product_name", "product_category", "product_cost", "product_price")
STG_STORES = _text("store_id", "store_name", "store_city", "store_location", "store_open_date")
STG_INVENTORY = _text("store_id", "product_id", "stock_on_hand")
STG_SALES = _text("sale_id", "date", "store_id", "product_id", "units")
STG_CALENDAR = _text("date")

DIM_PRODUCTS = _struct(
    ("product_id", L, False), ("product_name", S, False), ("product_category", S, True),
    ("product_cost", MONEY, True), ("product_price", MONEY, True))
DIM_STORES = _struct(
    ("store_id", L, False), ("store_name", S, False), ("store_city", S, True),
    ("store_location", S, True), ("store_open_date", T.DateType(), True))
DIM_CALENDAR = _struct(
    ("date", T.DateType(), False), ("year", I, True), ("month", I, True), ("month_name", S, True),
    ("quarter", I, True), ("day_of_week", I, True), ("day_name", S, True))
FACT_SALES = _struct(
    ("sale_id", L, False), ("sale_date", T.DateType(), True), ("store_id", L, True),
    ("product_id", L, True), ("units", I, True))
FACT_INVENTORY = _struct(
    ("inventory_id", L, False), ("store_id", L, True), ("product_id", L, True),
    ("stock_on_hand", I, True), ("last_updated", T.TimestampNTZType(), True))
REORDER_REQUESTS = _struct(
    ("request_id", L, False), ("store_id", L, True), ("product_id", L, True),
    ("current_stock", I, True), ("suggested_order_qty", I, True),
    ("request_date", T.TimestampNTZType(), True), ("status", S, True))

GOLD_FORECAST = _struct(
    ("forecast_date", T.DateType(), True), ("predicted_units", T.DoubleType(), True),
    ("min_expected", T.DoubleType(), True), ("max_expected", T.DoubleType(), True))
GOLD_METRICS = _struct(
    ("mae", T.DoubleType(), True), ("mape", T.DoubleType(), True), ("rmse", T.DoubleType(), True),
    ("accuracy", T.DoubleType(), True), ("last_run", T.TimestampNTZType(), True))

# Staging tables in load order, then the star and the queue.
STAGING = {
    "stg_products": STG_PRODUCTS,
    "stg_stores": STG_STORES,
    "stg_inventory": STG_INVENTORY,
    "stg_sales": STG_SALES,
    "stg_calendar": STG_CALENDAR,
}
STAR = {
    "dim_products": DIM_PRODUCTS,
    "dim_stores": DIM_STORES,
    "dim_calendar": DIM_CALENDAR,
    "fact_sales": FACT_SALES,
    "fact_inventory": FACT_INVENTORY,
}
QUEUE = {"reorder_requests": REORDER_REQUESTS}
ALL_TABLES = {**STAGING, **STAR, **QUEUE}

# Tables that refer to others; they are dropped before their parents.
DEPENDENTS_FIRST = [
    "reorder_requests", "fact_sales", "fact_inventory",
    "dim_products", "dim_stores", "dim_calendar",
    "stg_products", "stg_stores", "stg_inventory", "stg_sales", "stg_calendar",
]

# Column-length limits of the star (characters).
NAME_MAX = 255
ATTRIBUTE_MAX = 100

# Which staging table feeds which star target, and the target's key.
TARGETS = {
    "products": ("stg_products", "dim_products", "product_id"),
    "stores": ("stg_stores", "dim_stores", "store_id"),
    "inventory": ("stg_inventory", "fact_inventory", "inventory_id"),
    "sales": ("stg_sales", "fact_sales", "sale_id"),
    "calendar": ("stg_calendar", "dim_calendar", "date"),
}
