"""Reading the result of a query, from the session's catalog or an external database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, query: str, url: str | None = None,
               properties: dict[str, str] | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """The result of ``query`` as a DataFrame.

    Without ``url`` the query runs in Spark SQL over the session's tables and
    views. With a JDBC ``url`` the database runs it; give a numeric
    ``partition_column`` with bounds to read it with parallel range queries
    instead of one connection.
    """
    if url is None:
        return spark.sql(query)
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", query)
    return reader.load()
