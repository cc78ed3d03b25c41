"""Sales laid out by sale date, so date-range reads touch only that range.

Rows are range-partitioned on ``sale_date`` and ``sale_id``, so that one busy day
spreads over several tasks, and sorted within each task before
writing, and the folders are partitioned by month. A range read then prunes
whole month folders from the scan and, inside a month, skips row groups by
their ``sale_date`` min/max statistics. Each write task holds a contiguous date
range, so the number of files stays close to the number of tasks plus months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_COL = "sale_month"


def write_date_clustered(sales: DataFrame, path: str, mode: str = "errorifexists",
                         partitions: int | None = None) -> None:
    """Write ``sales`` clustered by ``sale_date`` into month folders under ``path``.

    The number of range partitions (one contiguous date range per task and file)
    grows with the input: the scan's own split count (one split per
    ``spark.sql.files.maxPartitionBytes`` of files, known from the file listing
    Spark already does), and never fewer than the session's shuffle partitions.
    """
    spark = sales.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), sales.rdd.getNumPartitions())
    laid_out = (sales.withColumn(MONTH_COL, F.date_format("sale_date", "yyyy-MM"))
                .repartitionByRange(n, F.col("sale_date").asc_nulls_last(), "sale_id")
                .sortWithinPartitions("sale_date", "sale_id"))
    laid_out.write.mode(mode).partitionBy(MONTH_COL).parquet(path)


def append_sales(sales: DataFrame, path: str) -> None:
    """Append rows to the sales table at ``path``, keeping its month folders if it has them."""
    if MONTH_COL in sales.sparkSession.read.parquet(path).columns:
        write_date_clustered(sales, path, mode="append")
    else:
        (sales.repartitionByRange(F.col("sale_date").asc_nulls_last(), "sale_id")
         .sortWithinPartitions("sale_date", "sale_id").write.mode("append").parquet(path))


def read_date_range(spark: SparkSession, path: str, start: dt.date, end: dt.date,
                    columns: list[str]) -> DataFrame:
    """Rows with ``start <= sale_date <= end``; month folders outside the range are pruned from the scan."""
    months = F.col(MONTH_COL).between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
    in_range = F.col("sale_date").between(F.lit(start), F.lit(end))
    return spark.read.parquet(path).where(months & in_range).select(*columns)
