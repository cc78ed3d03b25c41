"""Id stamping, sketches, audits and the shape of the physical plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfcast.functions.ids import assign_ids
from shelfcast.operators import audits
from shelfcast.operators import sales as sl
from shelfcast.plans import analytics, loading
from shelfcast.sources.tables import Tables


def test_assigned_ids_are_distinct_consecutive_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i % 7, i % 3) for i in range(500)], "a int, b int")
    one = assign_ids(df.coalesce(1), "id", 1000).collect()
    many = assign_ids(df.repartition(13), "id", 1000).collect()
    assert sorted(r.id for r in one) == list(range(1001, 1501))
    assert sorted(tuple(r) for r in one) == sorted(tuple(r) for r in many)


def test_approximate_distinct_products_within_five_percent(spark, sf001):
    sales = Tables(spark, sf001).fact_sales
    exact = {r.store_id: r.n for r in sales.where("store_id IS NOT NULL").groupBy("store_id")
             .agg(F.countDistinct("product_id").alias("n")).collect()}
    approx = {r.store_id: r.distinct_products for r in sl.approx_distinct_products(sales).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_are_within_rank_tolerance(spark, sf001):
    series = sl.daily_series(Tables(spark, sf001).fact_sales, ("store_id",))
    got = {r.store_id: r for r in sl.approx_daily_quantiles(series).collect()}
    days = {}
    for r in series.where("store_id IS NOT NULL AND y IS NOT NULL").collect():
        days.setdefault(r.store_id, []).append(r.y)
    for store, ys in days.items():
        ys.sort()
        n = len(ys)
        assert got[store].n_days == n
        for q, value in ((0.5, got[store].p50), (0.9, got[store].p90)):
            exact_pos = -(-q * n // 1)
            positions = [i + 1 for i, y in enumerate(ys) if y == value]
            assert positions and min(abs(p - exact_pos) for p in positions) <= max(1, 0.01 * n)


def test_audit_report_keeps_running_after_a_failing_check(spark, sf001):
    t = Tables(spark, sf001)
    checks = audits.staging_checks(t.stg_sales, t.stg_products)
    checks.insert(1, audits.Check("broken", t.stg_sales, "no_such_column"))
    rows = {r.check_name: r for r in audits.audit_report(spark, checks).collect()}
    assert rows["broken"].status == "failed"
    assert rows["non_integer_units"].status == "issues"
    assert len(rows["duplicate_product_ids"].sample) <= 10


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (analytics.sales_turnover, analytics.reorder_suggestions, analytics.kpis_year_over_year,
                analytics.inventory_performance, loading.load_sales):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    turnover = _plan(analytics.sales_turnover(spark, sf001))
    assert "ReadSchema: struct<product_id:bigint,units:int>" in turnover or \
        "struct<product_id:bigint,units:int>" in turnover


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in analytics.store_performance_ranking(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in analytics.store_performance_ranking(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
    assert os.path.isdir(sf001)


def test_revenue_measures_reconcile_with_the_headline_totals(spark, sf001):
    from decimal import Decimal
    t = Tables(spark, sf001)
    head = sl.headline_kpis(t.fact_sales, t.dim_products).first()
    by_cat = sl.revenue_by_category(t.fact_sales, t.dim_products).collect()
    turnover = sl.sales_turnover(t.fact_sales, t.dim_products).collect()
    assert sum((r.revenue or Decimal(0)) for r in by_cat) == head.total_revenue
    assert abs(sum((r.share or 0.0) for r in by_cat) - 1.0) < 1e-9
    assert sum((r.total_revenue or Decimal(0)) for r in turnover) == head.total_revenue
    assert sum((r.total_profit or Decimal(0)) for r in turnover) == head.total_profit
    stores = sl.store_performance_ranking(t.fact_sales, t.dim_products, t.dim_stores).collect()
    locations = sl.sales_by_location(t.fact_sales, t.dim_products, t.dim_stores).collect()
    assert sum((r.revenue or Decimal(0)) for r in stores) == sum((r.revenue or Decimal(0)) for r in locations)


def test_heavily_repeated_rows_are_numbered_in_chunks(spark):
    hot = spark.range(30_000).select(F.lit(7).alias("a"), F.lit(None).cast("int").alias("b"))
    cold = spark.range(500).select((F.col("id") % 11).cast("int").alias("a"), F.lit(1).alias("b"))
    out = assign_ids(hot.unionByName(cold), "id", 10, chunk=1_000)
    stats = out.agg(F.count("*").alias("n"), F.countDistinct("id").alias("d"),
                    F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    assert (stats.n, stats.d, stats.lo, stats.hi) == (30_500, 30_500, 11, 30_510)
    assert out.where("a = 7 AND b IS NULL").count() == 30_000
