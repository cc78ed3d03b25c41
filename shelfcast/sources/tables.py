"""Locating and reading the tables of one star.

A star's ``root`` is either a *table folder*, holding one Parquet dataset per
table as ``<root>/<name>.parquet`` (a file or a folder) or ``<root>/<name>/``,
or a catalog namespace written ``catalog:<namespace>``, whose tables are read
with ``spark.table``. Rows that a load has added to a table folder (see ``sources.loads``)
belong to the table. Readers only declare which columns they need; Spark
prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ALL_TABLES
from .loads import published_rows


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as its methods take it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``; prefers ``<name>.parquet``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if _exists(spark, candidate) else f"{root}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    return _exists(spark, path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is an existing folder, as tables of many files are."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


CATALOG_PREFIX = "catalog:"


def catalog_namespace(root: str) -> str | None:
    """The namespace of a ``catalog:<namespace>`` root, or None for a folder."""
    return root[len(CATALOG_PREFIX):] if root.startswith(CATALOG_PREFIX) else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the star or staging area by name."""
    namespace = catalog_namespace(root)
    if namespace is not None:
        df = spark.table(f"{namespace}.{name}")
    else:
        df = spark.read.parquet(table_path(spark, root, name))
        if added := published_rows(spark, root, name):
            columns = df.select(*ALL_TABLES[name].names)
            df = columns.unionByName(spark.read.schema(columns.schema).parquet(*added))
    declared = ALL_TABLES.get(name)
    if declared is not None:
        # Keep the declared column order; types are those stored in the files.
        df = df.select(*[f.name for f in declared.fields])
    return df


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).fact_sales``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
