"""Writing to the star: all-or-nothing batch loads, the reorder queue, table setup."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import jobs, loading
from shelfcast.schemas import ALL_TABLES, STAR, STAGING
from shelfcast.sources import catalog
from shelfcast.sources.tables import read_table

TS = dt.datetime(2024, 4, 1, 6, 0)


def _copy_star(spark, source: str, staging_rows: dict | None = None) -> str:
    """A writable star: every table of ``source`` as a folder; staging optionally replaced."""
    root = tempfile.mkdtemp(prefix="star-")
    for name in ALL_TABLES:
        df = read_table(spark, source, name)
        if staging_rows and name in staging_rows:
            df = spark.createDataFrame(staging_rows[name], STAGING[name])
        df.write.parquet(os.path.join(root, name))
    return root


def _clean_batch():
    # Made-up staging rows that pass every check: new ids, known parents.
    return {
        "stg_products": [("9001", "Glider", "Outdoor", "$2.00 ", "$5.00 "), ("9001", "Glider", "Outdoor", "$2.00 ", "$5.00 ")],
        "stg_stores": [("901", "East", "Gamma", "Downtown", "3/4/2020")],
        "stg_inventory": [("901", "9001", "12"), ("901", "9001", "12"), ("1", "9001", "3")],
        "stg_sales": [("777000001", "4/1/2024", "901", "9001", "2"), ("777000002", "2024-04-02", "1", "9001", " 3"),
                      ("777000003", "2024-04-02", None, "9001", None)],
        "stg_calendar": [("4/1/2024",), ("2024-04-01",), ("4/2/2024",)],
    }


def test_clean_batch_loads_everything_once(spark, sf001):
    root = _copy_star(spark, sf001, _clean_batch())
    before = {t: read_table(spark, root, t).count() for t in STAR}
    first = loading.run_star_batch(spark, root, TS, strict=True)
    assert first.loaded
    summary = {r.target: r for r in first.summary.collect()}
    assert {t: r.rows_new for t, r in summary.items()} == \
        {"products": 1, "stores": 1, "inventory": 3, "sales": 3, "calendar": 2}
    after = {t: read_table(spark, root, t).count() for t in STAR}
    assert after["fact_sales"] == before["fact_sales"] + 3
    assert after["fact_inventory"] == before["fact_inventory"] + 3
    ids = read_table(spark, root, "fact_inventory").agg(F.count("*"), F.countDistinct("inventory_id")).first()
    assert ids[0] == ids[1]
    again = loading.run_star_batch(spark, root, TS, strict=True)
    assert all(r.rows_new == 0 for r in again.summary.collect())
    assert {t: read_table(spark, root, t).count() for t in STAR} == after
    shutil.rmtree(root)


def test_rejected_batch_changes_nothing_and_names_rows(spark, sf001):
    batch = _clean_batch()
    batch["stg_sales"].append(("777000001", "4/1/2024", "901", "9001", "5"))  # a new id twice, different units
    batch["stg_sales"].append(("777000004", "4/1/2024", "424242", "9001", "1"))  # unknown store
    root = _copy_star(spark, sf001, batch)
    before = {t: read_table(spark, root, t).count() for t in STAR}
    with pytest.raises(loading.BatchRejected) as err:
        loading.run_star_batch(spark, root, TS, strict=True)
    assert "777000001" in str(err.value)
    assert {t: read_table(spark, root, t).count() for t in STAR} == before
    summary = {r.target: r for r in loading.run_star_batch(spark, root, TS, strict=False).summary.collect()}
    assert summary["sales"].violations == 3  # two duplicate-key rows and one orphan row
    assert not any(r.loaded for r in summary.values())
    shutil.rmtree(root)


def test_given_batch_is_rejected_with_rows_unchanged(spark, sf001):
    rows = {r.target: r for r in loading.load_star_batch(spark, sf001).collect()}
    assert set(rows) == {"products", "stores", "inventory", "sales", "calendar"}
    assert not any(r.loaded for r in rows.values())
    assert rows["sales"].rows_after == read_table(spark, sf001, "fact_sales").count()


def test_queue_ids_are_never_reused_across_refreshes(spark, sf001):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS queue_test")
    location = tempfile.mkdtemp(prefix="queue-")
    name = "queue_test.reorder_requests"
    first = jobs.publish_reorder_queue(spark, sf001, name, location, TS).collect()
    first_pending = {r.request_id for r in first if r.status == "Pending"}
    original_max = read_table(spark, sf001, "reorder_requests").agg(F.max("request_id")).first()[0]
    assert min(first_pending) > original_max
    again = jobs.publish_reorder_queue(spark, sf001, name, location, TS).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in first)
    next_run = TS + dt.timedelta(days=1)
    second = jobs.publish_reorder_queue(spark, sf001, name, location, next_run).collect()
    second_pending = {r.request_id for r in second if r.status == "Pending"}
    assert not (first_pending & second_pending)
    assert min(second_pending) > max(first_pending)
    kept = sorted(r.request_id for r in second if r.status != "Pending")
    expected = sorted(r.request_id for r in read_table(spark, sf001, "reorder_requests").collect()
                      if r.status != "Pending")
    assert kept == expected


def test_create_tables_keeps_rows_unless_reset(spark):
    spark.sql("DROP NAMESPACE IF EXISTS setup_test CASCADE")
    location = tempfile.mkdtemp(prefix="setup-")
    catalog.create_star_tables(spark, "setup_test", location)
    spark.createDataFrame([(1, "Kite", None, None, None)], ALL_TABLES["dim_products"]) \
        .write.insertInto("setup_test.dim_products")
    catalog.create_star_tables(spark, "setup_test", location)
    assert spark.table("setup_test.dim_products").count() == 1
    catalog.create_star_tables(spark, "setup_test", location, reset=True)
    assert spark.table("setup_test.dim_products").count() == 0
    cols = {(r.table_name, r.column_name): r for r in
            catalog.describe_tables(spark, "setup_test", list(ALL_TABLES)).collect()}
    assert not cols[("dim_products", "product_name")].nullable
    assert cols[("dim_products", "product_category")].nullable
    assert cols[("fact_sales", "sale_id")].data_type == "bigint"


def test_create_star_tables_job_reports_input_schemas(spark, sf001):
    rows = loading.create_star_tables(spark, sf001).collect()
    assert len({r.table_name for r in rows}) == 11
    not_null = sorted((r.table_name, r.column_name) for r in rows if not r.nullable)
    assert not_null == sorted([("dim_products", "product_id"), ("dim_products", "product_name"),
                               ("dim_stores", "store_id"), ("dim_stores", "store_name"),
                               ("dim_calendar", "date"), ("fact_sales", "sale_id"),
                               ("fact_inventory", "inventory_id"), ("reorder_requests", "request_id")])


def test_forecast_writes_nothing_without_sales(spark, sf001):
    from shelfcast.plans import forecasting
    root = _copy_star(spark, sf001)
    empty = os.path.join(root, "fact_sales_empty")
    read_table(spark, root, "fact_sales").limit(0).write.parquet(empty)
    os.rename(os.path.join(root, "fact_sales"), os.path.join(root, "fact_sales_full"))
    os.rename(empty, os.path.join(root, "fact_sales"))
    gold = tempfile.mkdtemp(prefix="gold-")
    result = forecasting.run_company_forecast(spark, root, TS, gold_location=gold, namespace="empty_forecast")
    assert not result.published and result.forecast.count() == 0
    assert os.listdir(gold) == []
    assert not spark.catalog.tableExists("empty_forecast.gold_forecast")


def test_nightly_rerun_after_success_changes_nothing(spark, sf001):
    root = _copy_star(spark, sf001, _clean_batch())
    spark.sql("CREATE NAMESPACE IF NOT EXISTS nightly_test")
    location = tempfile.mkdtemp(prefix="nightly-")
    first = jobs.run_nightly(spark, root, TS, namespace="nightly_test", location=location)
    assert first.loaded and first.forecast_published
    queue = sorted(tuple(r) for r in first.queue.collect())
    counts = {t: read_table(spark, root, t).count() for t in STAR}
    second = jobs.run_nightly(spark, root, TS, namespace="nightly_test", location=location)
    assert all(r.rows_new == 0 for r in second.load_summary.collect())
    assert sorted(tuple(r) for r in second.queue.collect()) == queue
    assert {t: read_table(spark, root, t).count() for t in STAR} == counts
    gold = sorted(tuple(r) for r in spark.table("nightly_test.gold_forecast").collect())
    assert len(gold) > 90


def test_a_bucketed_sale_index_gives_the_same_load_and_grows_with_it(spark, sf001):
    from shelfcast.sources import key_index
    root = _copy_star(spark, sf001, _clean_batch())
    spark.sql("CREATE NAMESPACE IF NOT EXISTS index_test")
    location = os.path.join(tempfile.mkdtemp(prefix="index-"), "sale_ids")
    index = key_index.build_key_index(read_table(spark, root, "fact_sales"), "sale_id",
                                      "index_test.sale_ids", location, buckets=4)
    before = index.count()
    from shelfcast.operators.validation import Deltas
    from shelfcast.sources.tables import Tables
    # Large enough not to be broadcast, the index is read bucket by bucket without an exchange.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Deltas(Tables(spark, root), TS, index).sales._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in plan
    result = loading.run_star_batch(spark, root, TS, strict=True, sale_index="index_test.sale_ids")
    assert result.loaded
    assert spark.table("index_test.sale_ids").count() == before + 3
    again = loading.run_star_batch(spark, root, TS, strict=True, sale_index="index_test.sale_ids")
    assert all(r.rows_new == 0 for r in again.summary.collect())


def test_a_star_in_a_catalog_namespace_reads_and_loads_like_a_folder(spark, sf001):
    spark.sql("DROP NAMESPACE IF EXISTS star_cat CASCADE")
    spark.sql("CREATE NAMESPACE star_cat")
    location = tempfile.mkdtemp(prefix="catalog-star-")
    batch = _clean_batch()
    for name in ALL_TABLES:
        df = read_table(spark, sf001, name)
        if name in batch:
            df = spark.createDataFrame(batch[name], STAGING[name])
        df.write.option("path", os.path.join(location, name)).saveAsTable(f"star_cat.{name}")
    root = "catalog:star_cat"
    from shelfcast.plans import analytics
    assert sorted(tuple(r) for r in analytics.reorder_suggestions(spark, root).collect()) == \
        sorted(tuple(r) for r in analytics.reorder_suggestions(spark, sf001).collect())
    from shelfcast.plans import streams
    # The stream checks parents as they stand: the batch's new store and product are not loaded yet.
    held = streams.stream_sales_quarantine(spark, root).collect()
    assert sorted((r.sale_id, r.reason) for r in held) == \
        [("777000001", "bad_value"), ("777000002", "bad_value"), ("777000003", "bad_value")]
    before = spark.table("star_cat.fact_sales").count()
    assert loading.run_star_batch(spark, root, TS, strict=True).loaded
    spark.catalog.refreshTable("star_cat.fact_sales")
    assert spark.table("star_cat.fact_sales").count() == before + 3


def test_a_stopped_load_leaves_every_table_old_or_new(spark, sf001, monkeypatch):
    root = _copy_star(spark, sf001, _clean_batch())
    before = {t: read_table(spark, root, t).count() for t in STAR}
    write, written = type(spark.range(1)).write.fget, []

    def stopping(df):
        if "sale_id" in df.columns and "_key_text" not in df.columns:
            raise KeyboardInterrupt
        written.append(df)
        return write(df)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.range(1)), "write", property(stopping))
        with pytest.raises(KeyboardInterrupt):
            loading.run_star_batch(spark, root, TS, strict=True)
    assert written and os.listdir(os.path.join(root, "_loads"))  # other tables were already written
    assert {t: read_table(spark, root, t).count() for t in STAR} == before
    assert loading.run_star_batch(spark, root, TS, strict=True).loaded
    assert read_table(spark, root, "fact_sales").count() == before["fact_sales"] + 3
    assert read_table(spark, root, "dim_products").count() == before["dim_products"] + 1
    shutil.rmtree(root)


def test_violations_name_every_staged_row(spark, sf001):
    # Made-up products: one without a name staged three times, and one new id with two prices.
    root = _copy_star(spark, sf001, _clean_batch() | {"stg_products": [
        (" 9001", None, "Outdoor", "$2.00 ", "$5.00 "), ("9001", None, "Outdoor", "$2.00 ", "$5.00 "),
        ("9001", None, "Outdoor", "$2.00 ", "$5.00 "), ("9002", "Kite", None, "$1.00", "$2.00"), (" 9002", "Kite", None, "$1.00", "$3.00")]})
    found = sorted(tuple(r) for r in loading.find_constraint_violations(spark, root).collect())
    assert found == [("products", "duplicate_key", " 9002"), ("products", "duplicate_key", "9002"),
                     ("products", "null_name", " 9001"), ("products", "null_name", "9001"), ("products", "null_name", "9001")]
    shutil.rmtree(root)


def test_corrected_sales_are_taken_over_once(spark, tmp_path):
    root, day = str(tmp_path / "star"), dt.date(2024, 1, 5)
    sales = "sale_id long, sale_date date, store_id long, product_id long, units int"
    loaded = [(1, day, 1, 1, 5), (2, day, 1, 1, None), (3, day, 1, 1, 5), (4, day, 1, 1, 5), (5, day, 1, 1, 5)]
    spark.createDataFrame(loaded, sales).write.parquet(f"{root}/fact_sales")
    # Made-up deliveries: a repeated correction, a missing value filled, two that disagree, a broken one and an unknown store.
    staged = [("1", "1", "7"), ("1", "1", "7"), ("2", "1", "3"), ("3", "1", "6"), ("3", "1", "7"), ("4", "1", "x"), ("5", "9", "6"), ("6", "1", "1")]
    spark.createDataFrame([(i, str(day), s, "1", u) for i, s, u in staged],
                          "sale_id string, date string, store_id string, product_id string, units string").write.parquet(f"{root}/stg_sales")
    for table, column in (("dim_stores", "store"), ("dim_products", "product")):
        rows = spark.createDataFrame([(1,)], f"{column}_id long")
        rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in ALL_TABLES[table].fields[1:]]).write.parquet(f"{root}/{table}")
    changes = loading.correct_loaded_sales(spark, root)
    assert {(r.sale_id, r.units, r.old_units) for r in changes.collect()} == {(1, 7, 5), (2, 3, None)}
    published = catalog.star_namespace(spark, root)[0]
    want = {1: 7, 2: 3, 3: 5, 4: 5, 5: 5}
    assert {r.sale_id: r.units for r in spark.table(f"{published}.fact_sales").collect()} == want
    # A rerun corrects nothing; a sale loaded since then joins the published fact.
    spark.createDataFrame([(7, day, 1, 1, 2)], sales).write.mode("append").parquet(f"{root}/fact_sales")
    assert loading.correct_loaded_sales(spark, root).isEmpty()
    assert {r.sale_id: r.units for r in spark.table(f"{published}.fact_sales").collect()} == want | {7: 2}
    assert spark.table(f"{published}.sale_corrections").count() == 2
