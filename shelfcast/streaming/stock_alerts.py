"""Reorder alerts from the live log of stock levels, one for each shortage.

The state of a (store, product) pair is the time of its latest level and whether that was low,
so it never grows. Each micro-batch overwrites its own folder of alerts; with the stream's
checkpoint, a stopped stream goes on without losing or repeating one.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sales_stream import epoch_writer, use_rocksdb

PAIR = ["store_id", "product_id"]
LEVEL = ["record_id", "stock_on_hand", "recorded_at", "low"]
ALERT = "record_id long, store_id long, product_id long, stock_on_hand int, recorded_at string"
# Written like this, times compare as texts, whatever the session's time zone.
TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


# Ship this module's code with each task, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _alerts(pair, batches, state):
    """The alerts of one pair's new levels, taken in order of arrival; outdated levels are skipped."""
    latest, low = state.get if state.exists else ("", False)
    found = []
    # Most pairs have few new levels, for which plain tuples are much faster than data frames.
    rows = (row for b in batches for row in zip(*(b[c].tolist() for c in LEVEL), strict=True))
    for record_id, stock, recorded_at, is_low in sorted(rows, key=lambda row: row[0]):
        if recorded_at >= latest:
            if is_low and not low:
                found.append((record_id, *pair, stock, recorded_at))
            latest, low = recorded_at, is_low
    state.update((latest, low))
    if found:
        yield pd.DataFrame(found, columns=["record_id", *PAIR, "stock_on_hand", "recorded_at"])


def run_alerts(levels: DataFrame, weekly_rates: DataFrame, out: str, safety_weeks: int = 2) -> DataFrame:
    """Take in all new rows of the stream ``levels``; returns every alert so far.

    A level is low below ``safety_weeks`` of the pair's weekly sales. Rows with a missing value don't count.
    """
    spark = levels.sparkSession
    use_rocksdb(spark)
    rated = levels.dropna().join(weekly_rates.select(*PAIR, "avg_weekly_sales"), PAIR, "left")
    low = F.coalesce(F.col("stock_on_hand") < safety_weeks * F.col("avg_weekly_sales"), F.lit(False))
    alerts = (rated.select("record_id", *PAIR, "stock_on_hand", F.date_format("recorded_at", TIME).alias("recorded_at"), low.alias("low"))
              .groupBy(*PAIR).applyInPandasWithState(_alerts, ALERT, "latest string, low boolean", "append", "NoTimeout")
              .withColumn("recorded_at", F.to_timestamp_ntz("recorded_at", F.lit(TIME))))
    stream = (alerts.writeStream.foreachBatch(epoch_writer(f"{out}/alerts")).trigger(availableNow=True)
              .option("checkpointLocation", f"{out}/_checkpoints/alerts").start())
    stream.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts").drop("epoch")
