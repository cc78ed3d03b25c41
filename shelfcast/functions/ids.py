"""Surrogate ids for new rows, assigned in parallel and deterministically.

A global ``row_number()`` would move every row into one task, and
``monotonically_increasing_id()`` changes with partitioning. Instead:

1. identical rows are counted first (a partial aggregate, so a row repeated
   millions of times costs one group, not one task's worth of rows);
2. distinct rows are spread over hash buckets of their content; a small
   per-bucket total table (one row per bucket) and a running sum inside each
   bucket give every distinct row a contiguous id range;
3. each range is cut into chunks of at most ``chunk`` ids, the chunks are
   spread over tasks, and only then expanded back into rows.

The ids depend only on the rows' content, so recomputing a lost partition gives
the same ids, and neither a hot store nor a heavily repeated row can pile up in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKETS = 256
DEFAULT_CHUNK = 100_000


def assign_ids(df: DataFrame, id_col: str, start_after: Column | int,
               order_cols: list[str] | None = None, buckets: int = DEFAULT_BUCKETS,
               chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Prepend ``id_col`` with distinct values ``start_after + 1 .. start_after + n``.

    ``start_after`` may be a literal or a scalar column (for example the table's
    current maximum id as a scalar subquery). ``order_cols`` only fixes which
    columns decide the order of ids; every column of ``df`` is kept.
    """
    cols = df.columns
    order_cols = order_cols or cols
    ordered = order_cols + [c for c in cols if c not in order_cols]
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in ordered]), F.lit(buckets))
    keyed = copies.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(F.sum("_copies").alias("_n"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in ordered])
    before = F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, -1))
    start = F.lit(start_after) if isinstance(start_after, int) else start_after
    first_id = (F.coalesce(start, F.lit(0)).cast("bigint") + F.col("_offset")
                + F.coalesce(before, F.lit(0)) + 1)
    ranged = (keyed.join(F.broadcast(offsets), "_bucket")
              .select(*cols, "_copies", first_id.alias("_first")))
    pieces = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("bigint")))
    chunks = ranged.select(*cols, "_copies", "_first", pieces.alias("_piece"))
    chunks = chunks.repartition(F.col("_first"), F.col("_piece"))
    lo = F.col("_first") + F.col("_piece") * chunk
    hi = F.least(lo + chunk - 1, F.col("_first") + F.col("_copies") - 1)
    return chunks.select(F.explode(F.sequence(lo, hi)).alias(id_col), *cols)
