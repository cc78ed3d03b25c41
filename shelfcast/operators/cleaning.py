"""Cleaning staged text into typed star rows, and finding the new rows to load.

Loads only insert: a staged row whose key already exists in the target is
ignored, even if its values changed. Dimensions (products, stores, calendar)
deduplicate whole cleaned rows first, so one new id with two different payloads
stays visible as a key violation. Sales and inventory are not deduplicated.

``clean_*`` functions keep the raw key text (``_key_text``) and a flag for
values that were present but failed to parse (``_bad_cast``) so that
validation can report offending rows, and the staged columns named in ``keep``; ``load_*`` functions return the delta in
the star's schema. New-row detection is a ``left_anti`` join that reads only the
target's key column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import assign_ids
from ..functions.parsing import failed_parse, parse_date, parse_int, parse_money, timestamp_ntz

PRODUCT_COLS = ["product_id", "product_name", "product_category", "product_cost", "product_price"]
STORE_COLS = ["store_id", "store_name", "store_city", "store_location", "store_open_date"]
SALE_COLS = ["sale_id", "sale_date", "store_id", "product_id", "units"]
SALE_VALUES = [c for c in SALE_COLS if c != "sale_id"]
INVENTORY_COLS = ["inventory_id", "store_id", "product_id", "stock_on_hand", "last_updated"]
CALENDAR_COLS = ["date", "year", "month", "month_name", "quarter", "day_of_week", "day_name"]


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def clean_currency(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace money text columns with exact ``decimal(18,2)`` amounts (NULL when unusable)."""
    return df.withColumns({c: parse_money(c) for c in cols})


def clean_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace ISO or month-first date text columns with dates (NULL when unusable)."""
    return df.withColumns({c: parse_date(c) for c in cols})


def new_rows(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose typed key is not in ``target`` (reads only the key)."""
    return batch.join(target.select(*keys), keys, "left_anti")


def clean_money_values(stg_products: DataFrame) -> DataFrame:
    """Every distinct non-NULL money text of products, with its exact amount or NULL."""
    texts = (stg_products.select(F.col("product_cost").alias("raw_text"))
             .unionByName(stg_products.select(F.col("product_price").alias("raw_text")))
             .where(F.col("raw_text").isNotNull()).distinct())
    return texts.select("raw_text", parse_money("raw_text").alias("amount"))


def parse_staging_dates(*columns: DataFrame) -> DataFrame:
    """Every distinct non-NULL date text of the given one-column frames, parsed or NULL."""
    texts = None
    for df in columns:
        one = df.select(F.col(df.columns[0]).alias("raw_text"))
        texts = one if texts is None else texts.unionByName(one)
    texts = texts.where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", parse_date("raw_text").alias("parsed"))


def clean_products(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed products with raw key text and a parse-failure flag; one row per staged row."""
    cost, price = parse_money("product_cost"), parse_money("product_price")
    return stg.select(
        parse_int("product_id", 64).alias("product_id"), "product_name", "product_category",
        cost.alias("product_cost"), price.alias("product_price"),
        F.col("product_id").alias("_key_text"),
        _any([failed_parse("product_cost", cost), failed_parse("product_price", price)]).alias("_bad_cast"), *keep)


def clean_stores(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed stores with raw key text and a parse-failure flag; text kept verbatim."""
    opened = parse_date("store_open_date")
    return stg.select(
        parse_int("store_id", 64).alias("store_id"), "store_name", "store_city", "store_location",
        opened.alias("store_open_date"), F.col("store_id").alias("_key_text"),
        failed_parse("store_open_date", opened).alias("_bad_cast"), *keep)


def clean_inventory(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed stock rows; the key text joins store and product texts with ``|``."""
    stock = parse_int("stock_on_hand", 32)
    return stg.select(
        parse_int("store_id", 64).alias("store_id"), parse_int("product_id", 64).alias("product_id"),
        stock.alias("stock_on_hand"),
        F.concat_ws("|", F.coalesce(F.col("store_id"), F.lit("")),
                    F.coalesce(F.col("product_id"), F.lit(""))).alias("_key_text"),
        failed_parse("stock_on_hand", stock).alias("_bad_cast"), *keep)


def clean_sales(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales (``date`` becomes ``sale_date``); failed parses give NULL."""
    sale_date = parse_date("date")
    store, product = parse_int("store_id", 64), parse_int("product_id", 64)
    units = parse_int("units", 32)
    return stg.select(
        parse_int("sale_id", 64).alias("sale_id"), sale_date.alias("sale_date"),
        store.alias("store_id"), product.alias("product_id"), units.alias("units"),
        F.col("sale_id").alias("_key_text"),
        _any([failed_parse("date", sale_date), failed_parse("store_id", store),
              failed_parse("product_id", product), failed_parse("units", units)]).alias("_bad_cast"), *keep)


def calendar_attributes(date: Column) -> list[Column]:
    """Year, month, English month name, quarter, weekday (Sunday = 1) and weekday name."""
    return [
        F.year(date).alias("year"), F.month(date).alias("month"),
        F.date_format(date, "MMMM").alias("month_name"), F.quarter(date).alias("quarter"),
        F.dayofweek(date).alias("day_of_week"), F.date_format(date, "EEEE").alias("day_name"),
    ]


def _dedupe_dimension(cleaned: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct cleaned rows (NULLs equal); keeps one raw key text and any parse failure."""
    return cleaned.groupBy(*cols).agg(F.min("_key_text").alias("_key_text"),
                                      F.max("_bad_cast").alias("_bad_cast"))


def product_delta(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """New products with validation helpers (``_key_text``, ``_bad_cast``)."""
    cleaned = clean_products(stg).where(F.col("product_id").isNotNull())
    return new_rows(_dedupe_dimension(cleaned, PRODUCT_COLS), dim, ["product_id"])


def store_delta(stg: DataFrame, dim: DataFrame) -> DataFrame:
    cleaned = clean_stores(stg).where(F.col("store_id").isNotNull())
    return new_rows(_dedupe_dimension(cleaned, STORE_COLS), dim, ["store_id"])


def inventory_delta(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """New stock rows for unseen (store, product) pairs, not yet numbered (validation helpers kept)."""
    cleaned = clean_inventory(stg).where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    return new_rows(cleaned, fact.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()),
                    ["store_id", "product_id"])


def stamp_inventory(rows: DataFrame, fact: DataFrame, run_ts: datetime) -> DataFrame:
    """Give new stock rows ids after the fact's highest id, and the load time."""
    stamped = assign_ids(rows.select("store_id", "product_id", "stock_on_hand", "_key_text"), "inventory_id",
                         fact.select(F.max("inventory_id")).scalar(),
                         order_cols=["store_id", "product_id", "stock_on_hand", "_key_text"])
    return stamped.withColumn("last_updated", timestamp_ntz(run_ts))


def sale_delta(stg: DataFrame, fact: DataFrame, sale_index: DataFrame | None = None) -> DataFrame:
    """New sales; with a bucketed ``sale_index`` of loaded ids the check reads it instead of the fact."""
    cleaned = clean_sales(stg).where(F.col("sale_id").isNotNull())
    return new_rows(cleaned, sale_index if sale_index is not None else fact, ["sale_id"])


def calendar_delta(stg: DataFrame, dim: DataFrame) -> DataFrame:
    dates = stg.select(parse_date("date").alias("date")).where(F.col("date").isNotNull()).distinct()
    fresh = new_rows(dates, dim, ["date"])
    return fresh.select("date", *calendar_attributes(F.col("date")))


def load_products(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Cleaned staged products whose id is not yet in the product dimension."""
    return product_delta(stg, dim).select(*PRODUCT_COLS)


def load_stores(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Cleaned staged stores whose id is not yet in the store dimension."""
    return store_delta(stg, dim).select(*STORE_COLS)


def load_inventory(stg: DataFrame, fact: DataFrame, run_ts: datetime) -> DataFrame:
    """Cleaned stock rows for pairs not yet in the inventory fact (no dedupe), with ids and load time."""
    return stamp_inventory(inventory_delta(stg, fact), fact, run_ts).select(*INVENTORY_COLS)


def load_sales(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleaned staged sales whose sale id is not yet in the sales fact (no dedupe)."""
    return sale_delta(stg, fact).select(*SALE_COLS)


def load_calendar(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Calendar rows with attributes for valid staged dates not yet in the dimension."""
    return calendar_delta(stg, dim).select(*CALENDAR_COLS)


def late_arriving_sales(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """New sales dated on or before the latest loaded sale date, with days late."""
    anchor = fact.select(F.max("sale_date")).scalar()
    delta = load_sales(stg, fact)
    return (delta.where(F.col("sale_date").isNotNull() & (F.col("sale_date") <= anchor))
            .withColumn("days_late", F.datediff(anchor, F.col("sale_date")).cast("int")))


def ignored_sale_changes(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Re-delivered sales whose parsed values differ from the loaded row (ignored by the load)."""
    staged = clean_sales(stg).where(F.col("sale_id").isNotNull()).select(*SALE_COLS)
    loaded = fact.select(*[F.col(c).alias(f"loaded_{c}") if c != "sale_id" else F.col(c) for c in SALE_COLS])
    joined = staged.join(loaded, "sale_id")
    differs = ~_all_equal([(F.col(c), F.col(f"loaded_{c}")) for c in SALE_COLS if c != "sale_id"])
    return (joined.where(differs).groupBy("sale_id", F.col("loaded_units"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("sale_id", "n_rows", "loaded_units"))


def sale_corrections(stg: DataFrame, fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Loaded sales that staging holds with other values: one row per sale, new values and old.

    Only complete staged rows of known stores and products count, so a missing or broken
    value replaces nothing, and a sale whose rows disagree stays as it is.
    """
    counting = (clean_sales(stg).select(*SALE_COLS).dropna()
                .join(stores.select("store_id"), "store_id", "left_semi").join(products.select("product_id"), "product_id", "left_semi"))
    values = F.struct(*SALE_VALUES)
    agreed = counting.groupBy("sale_id").agg(F.min(values).alias("new"), F.max(values).alias("last")).where("new = last")
    changed = agreed.join(fact.select("sale_id", values.alias("old")), "sale_id").where(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select("sale_id", "new.*", *[F.col(f"old.{c}").alias(f"old_{c}") for c in SALE_VALUES])


def corrected_sales(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sales fact with the values of ``corrections`` (at most one row per sale)."""
    new = corrections.select("sale_id", F.struct(*SALE_VALUES).alias("new"))
    values = F.coalesce("new", F.struct(*SALE_VALUES))
    return fact.join(new, "sale_id", "left").select("sale_id", values.alias("sale")).select("sale_id", "sale.*")


def _all_equal(pairs: list[tuple[Column, Column]]) -> Column:
    out = F.lit(True)
    for a, b in pairs:
        out = out & a.eqNullSafe(b)
    return out
