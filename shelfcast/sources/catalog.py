"""Catalog tables: creating the star, publishing new table versions, reports.

Parquet tables cannot hold NOT NULL columns, primary keys or identity columns,
and cannot be overwritten while being read. So:

- ``create_star_tables`` declares each table's columns in the catalog and keeps
  its NOT NULL columns as a table property (``shelfcast.not_null``); the load
  validation enforces them before any write.
- ``publish_version`` writes a complete new version of a table into a fresh
  folder and then repoints the catalog table at it with one metadata change, so
  readers see the old version or the new one, never a mix.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ALL_TABLES, DEPENDENTS_FIRST
from ..session import shared_dir

NOT_NULL_PROPERTY = "shelfcast.not_null"
VERSION_PROPERTY = "shelfcast.version"

# Columns declared NOT NULL in the star; everything else is nullable.
NOT_NULL = {
    "dim_products": ["product_id", "product_name"],
    "dim_stores": ["store_id", "store_name"],
    "dim_calendar": ["date"],
    "fact_sales": ["sale_id"],
    "fact_inventory": ["inventory_id"],
    "reorder_requests": ["request_id"],
}


def _q(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def star_namespace(spark: SparkSession, root: str) -> tuple[str, str]:
    """The namespace and folder in which every run publishes the tables of the star at ``root``."""
    star = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    namespace, location = f"shelfcast_{star}", f"{shared_dir(spark)}/shelfcast/stars/{star}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    return namespace, location


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_star_tables(spark: SparkSession, namespace: str, location: str,
                       schemas: dict[str, T.StructType] | None = None, reset: bool = False) -> list[str]:
    """Create the staging, star and queue tables of ``namespace`` under ``location``.

    Tables that exist are left as they are, data included, unless ``reset`` is
    set; then every table is dropped (dependents before parents) and created
    empty. ``schemas`` defaults to the declared ones. Returns the table names.
    """
    schemas = schemas or ALL_TABLES
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_q(namespace)}")
    if reset:
        for name in DEPENDENTS_FIRST:
            if name in schemas:
                spark.sql(f"DROP TABLE IF EXISTS {_q(namespace + '.' + name)}")
    created = []
    for name in sorted(schemas, key=DEPENDENTS_FIRST[::-1].index):
        full = f"{namespace}.{name}"
        if not table_exists(spark, full):
            path = f"{location.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
            spark.createDataFrame([], schemas[name]).write.mode("overwrite").parquet(path)
            spark.catalog.createTable(full, path=path, source="parquet", schema=schemas[name])
            not_null = ",".join(NOT_NULL.get(name, []))
            spark.sql(f"ALTER TABLE {_q(full)} SET TBLPROPERTIES "
                      f"('{NOT_NULL_PROPERTY}'='{not_null}', '{VERSION_PROPERTY}'='0')")
        created.append(full)
    return created


def _properties(spark: SparkSession, full: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_q(full)}").collect()}


def describe_tables(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    """One row per (table, column): 1-based position, Spark type name and nullability."""
    rows = []
    for name in names:
        full = f"{namespace}.{name}"
        not_null = set(filter(None, _properties(spark, full).get(NOT_NULL_PROPERTY, "").split(",")))
        for pos, col in enumerate(spark.catalog.listColumns(full), start=1):
            rows.append((name, col.name, pos, col.dataType, col.nullable and col.name not in not_null))
    schema = "table_name string, column_name string, position int, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def publish_together(tables: dict[str, DataFrame], full_name: str, location: str) -> None:
    """Publish several tables in one step, so that readers see all of them old or all new.

    Their rows lie in one table, ``full_name``, each in the column of its table's name. It
    is switched like any other version, and a view per table in its namespace reads from it.
    """
    spark = next(iter(tables.values())).sparkSession
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    schema = T.StructType([T.StructField("table_name", T.StringType())])
    for name, df in tables.items():
        row = df.select(F.lit(name).alias("table_name"), F.struct(*df.columns).alias(name))
        row.write.mode("append").parquet(path)
        schema.add(name, df.schema)
    if table_exists(spark, full_name) and spark.table(full_name).schema.simpleString() != schema.simpleString():
        spark.sql(f"DROP TABLE {_q(full_name)}")
    _switch(spark, full_name, path, schema)
    namespace = full_name.rsplit(".", 1)[0]
    for name in tables:
        spark.sql(f"CREATE OR REPLACE VIEW {_q(f'{namespace}.{name}')} AS "
                  f"SELECT `{name}`.* FROM {_q(full_name)} WHERE table_name = '{name}'")


def _switch(spark: SparkSession, full_name: str, path: str, schema: T.StructType | None = None) -> None:
    """Point the table at the files in ``path``; creates it when it is new."""
    if table_exists(spark, full_name):
        spark.sql(f"ALTER TABLE {_q(full_name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full_name)
    else:
        spark.catalog.createTable(full_name, path=path, source="parquet", schema=schema)


def publish_version(df: DataFrame, full_name: str, location: str,
                    properties: dict[str, str] | None = None) -> str:
    """Write ``df`` as a new version of table ``full_name`` and switch readers to it.

    The data lands in a fresh folder first; the catalog then repoints the table
    with a single ``SET LOCATION``. Returns the new version's path.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _switch(spark, full_name, path)
    if properties:
        props = ", ".join(f"'{k}'='{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {_q(full_name)} SET TBLPROPERTIES ({props})")
    return path


def table_property(spark: SparkSession, full_name: str, key: str) -> str | None:
    """One table property, or None when the table or property is absent."""
    if not table_exists(spark, full_name):
        return None
    return _properties(spark, full_name).get(key)


def replace_table(df: DataFrame, full_name: str, location: str) -> str:
    """Replace a gold table, schema included, as a new published version.

    A table whose columns change is declared anew; its files are not touched.
    """
    spark = df.sparkSession
    if table_exists(spark, full_name) and spark.table(full_name).schema.simpleString() != df.schema.simpleString():
        spark.sql(f"DROP TABLE {_q(full_name)}")
    return publish_version(df, full_name, location)


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headered CSV report into the folder ``path`` (no index column).

    ``single_file`` writes one part file, for reports whose size is bounded
    (such as one row per calendar day); otherwise each task writes its own part.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def register_views(views: dict[str, DataFrame]) -> None:
    """Make analytical frames queryable by name in SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
