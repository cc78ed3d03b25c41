"""The streaming sales load: exactly-once results, quarantine reasons, resume after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from shelfcast.plans import streams
from shelfcast.schemas import ALL_TABLES, STG_SALES
from shelfcast.streaming import sales_stream as ss

D = dt.date
STOCK_HISTORY = "record_id bigint, store_id bigint, product_id bigint, stock_on_hand int, recorded_at timestamp_ntz"


def _dims(spark):
    stores = spark.createDataFrame([(1,), (2,)], "store_id bigint")
    products = spark.createDataFrame([(10,), (11,)], "product_id bigint")
    fact = spark.createDataFrame([(100,)], "sale_id bigint")
    return stores, products, fact


# Made-up staged files, delivered one after another.
FILES = [
    [("1", "4/1/2024", "1", "10", "2"), ("2", "2024-04-01", "2", "11", "1"), ("2", "2024-04-01", "2", "11", "1"),
     ("100", "4/1/2024", "1", "10", "9"), ("x7", "4/1/2024", "1", "10", "1")],
    [("3", "2/30/2024", "1", "10", "1"), ("4", "4/2/2024", "9", "10", "1"), ("5", "4/2/2024", "1", "10", None)],
    [("1", "4/1/2024", "1", "10", "3"), ("6", "1/15/2024", "2", "10", "4"), (None, "4/3/2024", "1", "10", "1")],
]


def _write_files(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, STG_SALES).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _stage(spark, files):
    folder = tempfile.mkdtemp(prefix="staged-")
    _write_files(spark, folder, files)
    return folder


def _stream(spark, folder):
    return ss.read_staged_sales(spark, folder + "/*", max_files_per_trigger=1)


def test_accepted_rows_and_quarantine_reasons(spark):
    stores, products, fact = _dims(spark)
    folder = _stage(spark, FILES)
    out = tempfile.mkdtemp(prefix="stream-")
    handles = ss.load_stream(_stream(spark, folder), fact, stores, products, out)
    accepted = sorted(tuple(r) for r in ss.accepted_sales(spark, handles).collect())
    assert accepted == [(2, D(2024, 4, 1), 2, 11, 1), (5, D(2024, 4, 2), 1, 10, None), (6, D(2024, 1, 15), 2, 10, 4)]
    reasons = sorted(((r.sale_id, r.units, r.reason) for r in ss.quarantine(spark, handles).collect()),
                     key=lambda t: tuple("" if v is None else v for v in t))
    assert reasons == [(None, "1", "bad_sale_id"), ("1", "2", "conflict"), ("1", "3", "conflict"),
                       ("3", "1", "bad_value"), ("4", "1", "bad_value"), ("x7", "1", "bad_sale_id")]


def test_resuming_after_a_stop_gives_the_same_result(spark):
    stores, products, fact = _dims(spark)
    out = tempfile.mkdtemp(prefix="stream-")
    folder = tempfile.mkdtemp(prefix="staged-")
    _write_files(spark, folder, FILES[:2])
    ss.load_stream(_stream(spark, folder), fact, stores, products, out)
    first = sorted(tuple(r) for r in ss.accepted_sales(spark, ss.StreamHandles(out + "/raw_log",
                                                                                out + "/decisions")).collect())
    assert (1, D(2024, 4, 1), 1, 10, 2) in first
    # The third file arrives after the stop; the restarted stream reads only it.
    spark.createDataFrame(FILES[2], STG_SALES).coalesce(1).write.parquet(os.path.join(folder, "part2"))
    handles = ss.load_stream(_stream(spark, folder), fact, stores, products, out)
    resumed = sorted(tuple(r) for r in ss.accepted_sales(spark, handles).collect())
    one_shot_out = tempfile.mkdtemp(prefix="stream-")
    once = ss.load_stream(_stream(spark, _stage(spark, FILES)), fact, stores, products, one_shot_out)
    assert resumed == sorted(tuple(r) for r in ss.accepted_sales(spark, once).collect())
    def rows(h):
        return sorted((tuple(r) for r in ss.quarantine(spark, h).collect()), key=lambda t: tuple(map(str, t)))
    assert rows(handles) == rows(once)


def test_store_daily_units_dedupes_by_sale_id(spark):
    folder = _stage(spark, FILES)
    handles = ss.store_totals_stream(_stream(spark, folder), tempfile.mkdtemp(prefix="stream-"))
    got = sorted(tuple(r) for r in ss.store_daily_units(spark, handles).collect())
    # Id 1 disagrees (2 vs 3 units) and is left out; id 2's exact repeat counts once;
    # id 4's unknown store still counts (no dimension check); id 3's date and id 5's units are invalid.
    assert got == [(1, D(2024, 4, 1), 9, 1), (2, D(2024, 1, 15), 4, 1), (2, D(2024, 4, 1), 1, 1),
                   (9, D(2024, 4, 2), 1, 1)]


def test_accepted_rows_are_appended_to_the_fact_once(spark):
    stores, products, _ = _dims(spark)
    fact_path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact_sales")
    spark.createDataFrame([(100, D(2024, 3, 1), 1, 10, 1)],
                          "sale_id bigint, sale_date date, store_id bigint, product_id bigint, units int") \
        .write.parquet(fact_path)
    handles = ss.load_stream(_stream(spark, _stage(spark, FILES)), spark.read.parquet(fact_path), stores, products,
                             tempfile.mkdtemp(prefix="stream-"))
    assert ss.append_accepted(spark, handles, fact_path) == 3
    assert ss.append_accepted(spark, handles, fact_path) == 0
    assert sorted(r.sale_id for r in spark.read.parquet(fact_path).collect()) == [2, 5, 6, 100]


def test_streaming_job_appends_to_a_folder_star(spark, sf001):
    from shelfcast.sources.tables import read_table
    root = tempfile.mkdtemp(prefix="stream-star-")
    for name in ALL_TABLES:
        read_table(spark, sf001, name).write.parquet(os.path.join(root, name))
    before = read_table(spark, root, "fact_sales").count()
    accepted = streams.stream_sales_into_star(spark, root, append=True).count()
    assert accepted > 0
    assert read_table(spark, root, "fact_sales").count() == before + accepted
    assert streams.stream_sales_into_star(spark, root, append=True).count() == 0


def test_rows_loaded_before_a_resume_are_neither_repeated_nor_quarantined(spark):
    stores, products, fact = _dims(spark)
    out = tempfile.mkdtemp(prefix="stream-")
    folder = tempfile.mkdtemp(prefix="staged-")
    _write_files(spark, folder, FILES[:2])
    handles = ss.load_stream(_stream(spark, folder), fact, stores, products, out)
    loaded = fact.unionByName(ss.accepted_sales(spark, handles).select("sale_id"))
    spark.createDataFrame(FILES[2], STG_SALES).coalesce(1).write.parquet(os.path.join(folder, "part2"))
    handles = ss.load_stream(_stream(spark, folder), loaded, stores, products, out)
    assert [r.sale_id for r in ss.accepted_sales(spark, handles).collect()] == [6]
    # Id 1 now has two versions, but its first one is in the fact.
    assert {r.sale_id for r in ss.write_quarantine(spark, handles).collect()} == {None, "3", "4", "x7"}


def test_store_totals_resume_to_the_same_result(spark):
    out = tempfile.mkdtemp(prefix="stream-")
    folder = tempfile.mkdtemp(prefix="staged-")
    _write_files(spark, folder, FILES[:1])
    ss.store_totals_stream(_stream(spark, folder), out)
    spark.createDataFrame(FILES[1], STG_SALES).coalesce(1).write.parquet(os.path.join(folder, "part1"))
    spark.createDataFrame(FILES[2], STG_SALES).coalesce(1).write.parquet(os.path.join(folder, "part2"))
    resumed = ss.store_totals_stream(_stream(spark, folder), out)
    once = ss.store_totals_stream(_stream(spark, _stage(spark, FILES)), tempfile.mkdtemp(prefix="stream-"))
    assert sorted(tuple(r) for r in ss.store_daily_units(spark, resumed).collect()) == \
        sorted(tuple(r) for r in ss.store_daily_units(spark, once).collect())


def _star_of_folders(spark, tables):
    """A table folder whose tables are folders named like single files; ``tables`` holds made-up rows."""
    root = tempfile.mkdtemp(prefix="folder-star-")
    for name, rows in tables.items():
        schema = ALL_TABLES.get(name, STOCK_HISTORY)
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


STAR_ROWS = {
    "dim_products": [(10, "Kite", "Toys", Decimal(3), Decimal(5)), (11, "Ball", "Toys", Decimal(1), Decimal(2))],
    "dim_stores": [(1, "North", "Ulm", "Mall", None), (2, "South", "Bonn", "Airport", None)],
    "fact_sales": [(100, D(2024, 3, 30), 1, 10, 9), (101, D(2024, 3, 31), 2, 11, 4)],
    "stg_sales": [row for file in FILES for row in file],
    "stock_history": [(1, 1, 10, 100, dt.datetime(2024, 3, 30, 8)), (2, 1, 10, 3, dt.datetime(2024, 3, 31, 8)),
                      (3, 2, 11, 50, dt.datetime(2024, 3, 31, 8))],
}


def test_sales_are_streamed_from_a_table_of_many_files(spark):
    accepted = streams.stream_sales_into_star(spark, _star_of_folders(spark, STAR_ROWS))
    assert sorted(r.sale_id for r in accepted.collect()) == [2, 5, 6]


def test_rejected_sales_of_a_table_of_many_files_are_quarantined(spark):
    rejected = streams.stream_sales_quarantine(spark, _star_of_folders(spark, STAR_ROWS))
    assert sorted(str(r.sale_id) for r in rejected.collect()) == ["1", "1", "3", "4", "None", "x7"]


def test_store_totals_are_streamed_from_a_table_of_many_files(spark):
    totals = streams.stream_store_daily_units(spark, _star_of_folders(spark, STAR_ROWS))
    assert sorted(tuple(r) for r in totals.collect()) == [
        (1, D(2024, 4, 1), 9, 1), (2, D(2024, 1, 15), 4, 1), (2, D(2024, 4, 1), 1, 1), (9, D(2024, 4, 2), 1, 1)]


def test_daily_totals_take_in_staged_sales_of_a_table_of_many_files(spark):
    totals = streams.refresh_sales_totals(spark, _star_of_folders(spark, STAR_ROWS)).where("renewed")
    assert sorted((r.sale_date, r.n_sales, r.units) for r in totals.collect()) == [
        (D(2024, 1, 15), 1, 4), (D(2024, 4, 1), 1, 1), (D(2024, 4, 2), 1, 0)]


def test_alerts_are_streamed_from_a_table_of_many_files(spark):
    alerts = streams.stream_reorder_alerts(spark, _star_of_folders(spark, STAR_ROWS))
    assert [r.record_id for r in alerts.collect()] == [2]
