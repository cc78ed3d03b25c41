"""Sorting a dirty staging batch row by row: already loaded, loadable, or to be quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_date
from ..schemas import ATTRIBUTE_MAX, NAME_MAX
from ..sources.tables import Tables
from . import cleaning

LOADABLE = "NOT known AND reason IS NULL"
QUARANTINED = "NOT known AND reason IS NOT NULL"


def _with_raw(stg: DataFrame) -> DataFrame:
    texts = F.create_map(*[c for name in stg.columns for c in (F.lit(name), F.col(name))])
    return stg.withColumn("raw", texts)


def _longer(limits: dict[str, int]) -> Column:
    return F.greatest(*[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()], F.lit(False))


def _sorted_rows(cleaned: DataFrame, loaded: DataFrame, keys: list[str], rules: dict[str, Column]) -> DataFrame:
    """Add ``known`` (the key is in the star) and ``reason`` (the first broken rule, or NULL)."""
    missing = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    reason = F.when(missing, "null_key")
    for rule, broken in rules.items():
        reason = reason.when(broken, rule)
    present = loaded.select(*keys).distinct().withColumn("known", F.lit(True))
    return (cleaned.withColumn("reason", reason).join(present, keys, "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def _one_version(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Quarantine every row of a new id unless all its rows are clean and identical.

    The ids are judged by a partial aggregate, so a very often repeated id is no large group.
    """
    values = F.struct(*columns)
    verdict = rows.where(F.col(key).isNotNull() & ~F.col("known")).groupBy(key).agg(
        (F.min(values).eqNullSafe(F.max(values)) & (F.count("reason") == 0)).alias("agreed"))
    return (rows.join(verdict, key, "left")
            .withColumn("reason", F.coalesce("reason", F.when(~F.col("agreed"), "conflicting_rows"))).drop("agreed"))


def _with_parents(rows: DataFrame, key: str, dimension: DataFrame, new: DataFrame) -> DataFrame:
    """Quarantine rows naming a parent that is neither in the star nor loads now; NULL passes."""
    parents = (dimension.select(key).unionByName(new.where(LOADABLE).select(key)).distinct()
               .withColumn("found", F.lit(True)))
    orphan = F.col(key).isNotNull() & F.col("found").isNull()
    return (rows.join(parents, key, "left")
            .withColumn("reason", F.coalesce("reason", F.when(orphan, f"unknown_{key}"))).drop("found"))


def sort_products(t: Tables) -> DataFrame:
    rows = _sorted_rows(cleaning.clean_products(_with_raw(t.stg_products), ("raw",)), t.dim_products, ["product_id"], {
        "null_name": F.col("product_name").isNull(),
        "too_long": _longer({"product_name": NAME_MAX, "product_category": ATTRIBUTE_MAX}),
        "bad_cast": F.col("_bad_cast")})
    return _one_version(rows, "product_id", cleaning.PRODUCT_COLS)


def sort_stores(t: Tables) -> DataFrame:
    rows = _sorted_rows(cleaning.clean_stores(_with_raw(t.stg_stores), ("raw",)), t.dim_stores, ["store_id"], {
        "null_name": F.col("store_name").isNull(),
        "too_long": _longer({"store_name": NAME_MAX, "store_city": ATTRIBUTE_MAX, "store_location": ATTRIBUTE_MAX}),
        "bad_cast": F.col("_bad_cast")})
    return _one_version(rows, "store_id", cleaning.STORE_COLS)


def sort_inventory(t: Tables, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Every clean row loads, repeats included."""
    rows = _sorted_rows(cleaning.clean_inventory(_with_raw(t.stg_inventory), ("raw",)), t.fact_inventory,
                        ["store_id", "product_id"], {"bad_cast": F.col("_bad_cast")})
    rows = _with_parents(rows, "store_id", t.dim_stores, stores)
    return _with_parents(rows, "product_id", t.dim_products, products)


def sort_sales(t: Tables, products: DataFrame, stores: DataFrame) -> DataFrame:
    rows = _sorted_rows(cleaning.clean_sales(_with_raw(t.stg_sales), ("raw",)), t.fact_sales, ["sale_id"],
                        {"bad_cast": F.col("_bad_cast")})
    rows = _one_version(rows, "sale_id", cleaning.SALE_COLS)
    rows = _with_parents(rows, "store_id", t.dim_stores, stores)
    return _with_parents(rows, "product_id", t.dim_products, products)


def sort_calendar(t: Tables) -> DataFrame:
    dates = _with_raw(t.stg_calendar).select(parse_date("date").alias("date"), "raw")
    return _sorted_rows(dates, t.dim_calendar, ["date"], {})
