"""Loads of a table folder: new rows of several tables that become visible in one step.

A load is a folder ``<root>/_loads/<load>`` with new rows for some of the tables. Readers
take it into account once it holds the file ``_LOADED``, which is written last. So wherever a
run stops, every table shows all of its new rows or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = "_loads"
MARKER = "_LOADED"


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def published_rows(spark: SparkSession, root: str, table: str) -> list[str]:
    """Folders with rows that complete loads have added to ``table``."""
    files, pattern = _file_system(spark, f"{root.rstrip('/')}/{FOLDER}/*/{MARKER}")
    folders = [marker.getPath().getParent().toString() for marker in files.globStatus(pattern) or ()]
    return [f"{folder}/{table}" for folder in folders if files.exists(_file_system(spark, f"{folder}/{table}")[1])]


def publish_load(spark: SparkSession, root: str, rows: dict[str, DataFrame]) -> None:
    """Add rows to the tables of ``root``, in one step for all readers; sales are clustered by date."""
    folder = f"{root.rstrip('/')}/{FOLDER}/{uuid.uuid4().hex}"
    for table, new in rows.items():
        if "sale_date" in new.columns:
            order = [F.col("sale_date").asc_nulls_last(), F.col("sale_id")]
            new = new.repartitionByRange(*order).sortWithinPartitions(*order)
        new.write.parquet(f"{folder}/{table}")
    files, marker = _file_system(spark, f"{folder}/{MARKER}")
    files.create(marker).close()
