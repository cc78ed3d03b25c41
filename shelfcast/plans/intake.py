"""Loading what can be loaded of a dirty staging batch, and quarantining the rest.

The star's own tables are never rewritten. Each batch is one partition of the table
``additions``, holding the new rows of all five targets and the quarantined rows, and
becomes visible in one catalog step. Views join the batches to the star's tables, so
``catalog:<namespace>`` is the loaded star for every other job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, intake
from ..session import run_dir
from ..sources import catalog
from ..sources.tables import Tables, catalog_namespace, table_path
from .loading import BATCH_RUN_TS, TARGET_TABLES

STAGING_TABLES = ["stg_products", "stg_stores", "stg_inventory", "stg_sales", "stg_calendar"]


def loaded_star(spark: SparkSession, root: str) -> tuple[str, str]:
    """The namespace and folder of the star at ``root`` with all batches loaded so far."""
    namespace, location = catalog.star_namespace(spark, root)
    namespace, location = f"{namespace}_loaded", f"{location}/loaded"
    if catalog.table_exists(spark, f"{namespace}.additions"):
        return namespace, location
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    t = Tables(spark, root)
    columns = ", ".join(f"{table} {t[table].schema.simpleString()}" for table in TARGET_TABLES.values())
    rejected = "quarantine struct<target:string,reason:string,raw:map<string,string>>"
    spark.sql(f"CREATE TABLE {namespace}.additions ({columns}, {rejected}, batch string) USING parquet "
              f"PARTITIONED BY (batch) LOCATION '{location}/additions'")
    source = catalog_namespace(root)
    for table in TARGET_TABLES.values():
        base = f"{source}.{table}" if source else f"parquet.`{table_path(spark, root, table)}`"
        names = ", ".join(t[table].columns)
        spark.sql(f"CREATE VIEW {namespace}.{table} AS SELECT {names} FROM {base} UNION ALL "
                  f"SELECT {table}.* FROM {namespace}.additions WHERE {table} IS NOT NULL")
    spark.sql(f"CREATE VIEW {namespace}.quarantine AS SELECT batch, quarantine.* FROM {namespace}.additions "
              "WHERE quarantine IS NOT NULL")
    return namespace, location


def load_star_with_quarantine(spark: SparkSession, root: str, run_ts: dt.datetime = BATCH_RUN_TS) -> DataFrame:
    """Load every loadable staged row; returns the row counts of each target.

    A repeated run finds the loaded keys in the star and adds nothing to it. Quarantined rows
    are kept per batch in the view ``quarantine``, with their raw texts and a reason.
    """
    namespace, location = loaded_star(spark, root)
    work = run_dir(spark, "intake")
    staged = Tables(spark, root)
    t = Tables(spark, f"catalog:{namespace}", {name: staged[name] for name in STAGING_TABLES})

    def saved(rows: DataFrame, target: str) -> DataFrame:
        rows.write.parquet(f"{work}/{target}")
        return spark.read.parquet(f"{work}/{target}")

    products, stores = saved(intake.sort_products(t), "products"), saved(intake.sort_stores(t), "stores")
    rows = {"products": products, "stores": stores,
            "inventory": saved(intake.sort_inventory(t, products, stores), "inventory"),
            "sales": saved(intake.sort_sales(t, products, stores), "sales"),
            "calendar": saved(intake.sort_calendar(t), "calendar")}
    good = {target: df.where(intake.LOADABLE) for target, df in rows.items()}
    new = {
        "products": good["products"].dropDuplicates(["product_id"]),
        "stores": good["stores"].dropDuplicates(["store_id"]),
        "inventory": cleaning.stamp_inventory(good["inventory"], t.fact_inventory, run_ts),
        "sales": good["sales"].dropDuplicates(["sale_id"]),
        "calendar": good["calendar"].select("date").distinct().select(
            "date", *cleaning.calendar_attributes(F.col("date"))),
    }
    batch = f"{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{location}/additions/batch={batch}"
    before, counts = None, None
    for target, table in TARGET_TABLES.items():
        new[target].select(F.struct(*t[table].columns).alias(table)).write.mode("append").parquet(path)
        bad = rows[target].where(intake.QUARANTINED)
        bad.select(F.struct(F.lit(target).alias("target"), "reason", "raw").alias("quarantine")).write.mode("append").parquet(path)
        count = rows[target].agg(F.count("*").alias("rows_staged"), F.count_if("known").alias("rows_ignored"),
                                 F.count_if(F.expr(intake.QUARANTINED)).alias("rows_quarantined"))
        count = count.withColumn("target", F.lit(target))
        counts = count if counts is None else counts.unionByName(count)
        size = t[table].agg(F.count("*").alias("rows_before")).withColumn("target", F.lit(target))
        before = size if before is None else before.unionByName(size)
    added = spark.read.schema(spark.table(f"{namespace}.additions").drop("batch").schema).parquet(path)
    added = added.agg(*[F.count(table).alias(target) for target, table in TARGET_TABLES.items()]).first().asDict()
    added = spark.createDataFrame(list(added.items()), "target string, rows_new bigint")
    summary = saved(counts.join(before, "target").join(added, "target").select(
        "target", "rows_staged", "rows_ignored", "rows_quarantined", "rows_new",
        (F.col("rows_before") + F.col("rows_new")).alias("rows_after")), "summary")
    spark.sql(f"ALTER TABLE {namespace}.additions ADD PARTITION (batch='{batch}') LOCATION '{path}'")
    return summary
