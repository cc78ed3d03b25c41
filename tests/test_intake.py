"""A dirty batch loaded into a small star, worked out by hand. All rows are made up."""

from __future__ import annotations

from shelfcast.plans.intake import load_star_with_quarantine, loaded_star
from shelfcast.schemas import ALL_TABLES

LONG = "x" * 256
STAGED = {
    "stg_products": [("1", "Tea", None, "$1.00 ", "$2.00 "),       # already loaded
                     ("2", "Pen", None, "1.00", "2.00"), ("2", "Pen", None, "$1.00", "2.00"),  # the same once parsed
                     ("3", "Cup", None, "1.00", "2.00"), ("3", "Cup", None, "1.00", "3.00"),   # two prices
                     ("4", None, None, "1.00", "2.00"), ("5", LONG, None, "1.00", "2.00"),
                     ("6", "Mug", None, "free", "2.00"), ("P-7", "Jar", None, "1.00", "2.00")],
    "stg_stores": [("1", "North", None, None, None), ("2", "South", None, None, "2024-02-30")],
    "stg_inventory": [("1", "1", "5"), ("1", "2", "4"), ("1", "2", "4"), ("1", "3", "4"), ("2", "1", "4"), (None, "1", "4")],
    "stg_sales": [("1", "2024-04-01", "1", "1", "9"), ("2", "2024-04-01", "1", "2", "1"), ("2", "4/1/2024", "1", "2", "1"),
                  ("3", "2024-04-01", None, "1", "1"), ("4", "2024-04-01", "1", "3", "1"),
                  ("5", "2024-04-01", "1", "1", "1"), ("5", "2024-04-01", "1", "1", "two")],
    "stg_calendar": [("4/1/2024",), ("2024-04-01",), ("2/30/2024",), (None,)],
}
LOADED = {"dim_products": "SELECT 1L, 'Tea', NULL, 1.00, 2.00", "dim_stores": "SELECT 1L, 'North', NULL, NULL, NULL",
          "fact_inventory": "SELECT 8L, 1L, 1L, 3, NULL", "fact_sales": "SELECT 1L, date'2024-03-01', 1L, 1L, 2"}


def test_good_rows_load_and_the_rest_is_quarantined(spark, tmp_path):
    root = str(tmp_path)
    for name, schema in ALL_TABLES.items():
        if name in STAGED:
            df = spark.createDataFrame(STAGED[name], schema)
        elif name in LOADED:
            row = spark.sql(LOADED[name]).toDF(*schema.names)
            df = row.select(*[row[f.name].cast(f.dataType) for f in schema])
        else:
            df = spark.createDataFrame([], schema)
        df.write.parquet(f"{root}/{name}")
    got = {r.target: tuple(r)[1:] for r in load_star_with_quarantine(spark, root).collect()}
    assert got == {"products": (9, 1, 6, 1, 2), "stores": (2, 1, 1, 0, 1), "inventory": (6, 1, 3, 2, 3),
                   "sales": (7, 1, 3, 2, 3), "calendar": (4, 0, 2, 1, 1)}
    namespace, _ = loaded_star(spark, root)
    assert sorted(r.sale_id for r in spark.table(f"{namespace}.fact_sales").collect()) == [1, 2, 3]
    assert sorted(r.inventory_id for r in spark.table(f"{namespace}.fact_inventory").collect()) == [8, 9, 10]
    reasons = {(r.target, r.reason): r.raw for r in spark.table(f"{namespace}.quarantine").collect()}
    assert {reason for target, reason in reasons if target == "products"} == {
        "conflicting_rows", "null_name", "too_long", "bad_cast", "null_key"}
    assert reasons["products", "null_key"]["product_id"] == "P-7" and ("sales", "unknown_product_id") in reasons
    again = {r.target: (r.rows_new, r.rows_after) for r in load_star_with_quarantine(spark, root).collect()}
    assert again == {target: (0, row[-1]) for target, row in got.items()}
