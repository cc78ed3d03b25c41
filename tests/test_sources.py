"""Small source/sink helpers, column cleaners and the command-line runner."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from shelfcast.__main__ import JOBS, main
from shelfcast.operators.cleaning import clean_currency, clean_dates
from shelfcast.operators.validation import orphan_rows
from shelfcast.plans import analytics
from shelfcast.sources.catalog import register_views, write_csv_report
from shelfcast.sources.queries import read_query


def test_read_query_runs_spark_sql_over_registered_views(spark, sf001):
    analytics.sales_turnover(spark, sf001)  # registers the view
    top = read_query(spark, "SELECT product_name FROM sales_turnover ORDER BY total_revenue DESC LIMIT 1").collect()
    assert len(top) == 1


def test_column_cleaners(spark):
    df = spark.createDataFrame([("$1 299.00 ", "4/1/2024"), ("free", "2024-02-30")], "price string, d string")
    rows = clean_dates(clean_currency(df, ["price"]), ["d"]).collect()
    assert [tuple(r) for r in rows] == [(Decimal("1299.00"), dt.date(2024, 4, 1)), (None, None)]


def test_orphan_rows_pass_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "store_id bigint")
    parent = spark.createDataFrame([(1,)], "store_id bigint")
    assert [r.store_id for r in orphan_rows(child, parent, ["store_id"]).collect()] == [2]


def test_csv_report_has_a_header_and_views_are_queryable(spark):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    folder = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_csv_report(df.repartition(3), folder)
    rows = [line for f in glob.glob(os.path.join(folder, "*.csv")) for line in open(f).read().splitlines()]
    assert "1,a" in rows and set(rows) <= {"n,s", "1,a"}
    single = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    write_csv_report(df.repartition(3), single, single_file=True)
    files = glob.glob(os.path.join(single, "*.csv"))
    assert len(files) == 1 and open(files[0]).read().splitlines() == ["n,s", "1,a"]
    register_views({"tiny_view": df})
    assert spark.sql("SELECT s FROM tiny_view").first().s == "a"


def test_command_line_lists_every_job_and_runs_one(spark, sf001):
    assert {"sales_turnover", "load_star_batch", "forecast_per_store", "stream_sales_into_star"} <= set(JOBS)
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "turnover")
    assert main(["sales_turnover", "--root", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_a_date_range_read_touches_only_files_of_that_range(spark, sf001):
    from shelfcast.sources.clustered import read_date_range, write_date_clustered
    from shelfcast.sources.tables import read_table
    sales = read_table(spark, sf001, "fact_sales")
    path = os.path.join(tempfile.mkdtemp(prefix="clustered-"), "sales")
    write_date_clustered(sales, path)
    march = read_date_range(spark, path, dt.date(2024, 3, 1), dt.date(2024, 3, 31), sales.columns)
    plan = march._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: ["):].split("]", 1)[0]
    assert "sale_month" in filters and "2024-03" in filters
    assert march.count() == sales.where("sale_date BETWEEN '2024-03-01' AND '2024-03-31'").count()
    whole = spark.read.parquet(path).select(*sales.columns)
    assert whole.exceptAll(sales).count() == 0 and sales.exceptAll(whole).count() == 0


def test_several_extracts_are_staged_by_name(spark):
    from shelfcast.sources.extracts import stage_extracts
    folder = tempfile.mkdtemp(prefix="extracts-")
    # Made-up extract files.
    with open(os.path.join(folder, "products.csv"), "w") as fh:
        fh.write("product_id,product_name,product_category,product_cost,product_price\n1,Kite,Outdoor,$2.00 ,$5.00 \n")
    with open(os.path.join(folder, "calendar.csv"), "w") as fh:
        fh.write("date\n1/2/2022\n1/2/2022\n")
    staging = os.path.join(folder, "staging")
    out = stage_extracts(spark, {"stg_products": os.path.join(folder, "products.csv"),
                                 "stg_calendar": os.path.join(folder, "calendar.csv")}, staging)
    assert spark.read.parquet(out["stg_products"]).first().product_price == "$5.00 "
    assert spark.read.parquet(out["stg_calendar"]).count() == 2
