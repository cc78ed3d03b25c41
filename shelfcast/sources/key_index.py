"""A bucketed index of a large table's key, for shuffle-free "is this key new?" checks.

Loads insert only keys that are not in the target yet, which is an anti-join
against the target's key column. For the sales fact that column has one value
per sale ever made; joining a new batch against it would shuffle all of them
on every load. The index keeps the key alone in a catalog table bucketed (and
sorted) by that key, so the anti-join reads the index bucket by bucket without
an exchange and only the small batch is shuffled into the same buckets. Each
successful load appends its new keys to the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_key_index(source: DataFrame, key: str, full_name: str, location: str,
                    buckets: int | None = None) -> DataFrame:
    """Create the index table ``full_name`` at ``location`` from ``source[key]``.

    ``buckets`` defaults to the source scan's split count (about one bucket per
    128 MB of source files), with at least the session's shuffle partitions.
    """
    spark = source.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), source.rdd.getNumPartitions())
    (source.select(key).where(source[key].isNotNull())
     .write.bucketBy(n, key).sortBy(key).option("path", location).mode("errorifexists")
     .saveAsTable(full_name))
    return spark.table(full_name)


def append_keys(spark: SparkSession, keys: DataFrame, full_name: str) -> None:
    """Add new keys to the index; files are written into the table's own buckets."""
    keys.write.insertInto(full_name)
