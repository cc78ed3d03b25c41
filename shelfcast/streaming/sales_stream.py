"""Continuous sales load from staging into the star, exactly once.

Staged sales arrive as Parquet files in a staging folder and are read with
Structured Streaming and a declared all-text schema. Two queries run over the
same source, each with its own checkpoint:

1. ``raw log`` (stateless): every staged row with its parsed values and a
   clean/unclean verdict, appended per micro-batch.
2. ``decisions`` (stateful): per sale id, the number of rows, the number of
   unclean rows and the smallest and largest parsed row. The id loads exactly
   when every row is clean and smallest == largest (all rows identical). This
   state has constant size per id, however often an id repeats, and is kept
   without a time limit, so late rows are always decided correctly.

Both sinks are ``foreachBatch`` writers that overwrite the folder of their own
epoch, so a micro-batch replayed after a failure replaces its earlier output:
together with the checkpoints this gives exactly-once results and lets a
stopped stream resume where it left off. Micro-batches never read the sales fact:
``settle`` compares the latest decision per id with it once, and ignores ids loaded
before. The accepted rows, the quarantine and the per-store daily totals are plain
batch reads of these results.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.clustered import MONTH_COL, append_sales
from ..functions.parsing import parse_date, parse_int
from ..schemas import STG_SALES

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SALE_VALUES = ["sale_date", "store_id", "product_id", "units"]
RAW = ["sale_id", "date", "store_id", "product_id", "units"]


def read_staged_sales(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream staged sales files from ``folder`` with the declared all-text schema."""
    reader = spark.readStream.schema(STG_SALES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def use_rocksdb(spark: SparkSession) -> None:
    """Keep large per-id state off the JVM heap unless a state store was chosen already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def classify(staged: DataFrame, stores: DataFrame | None, products: DataFrame | None) -> DataFrame:
    """Parse each staged row and mark it clean or not; raw texts are kept.

    With dimensions given, a store or product id must also exist there.
    """
    parsed = staged.select(
        *[F.col(c).alias(f"raw_{c}") for c in RAW],
        parse_int("sale_id", 64).alias("sale_id"), parse_date("date").alias("sale_date"),
        parse_int("store_id", 64).alias("store_id"), parse_int("product_id", 64).alias("product_id"),
        parse_int("units", 32).alias("units"))
    checks: list[Column] = [
        F.col("raw_date").isNull() | F.col("sale_date").isNotNull(),
        F.col("raw_units").isNull() | F.col("units").isNotNull(),
    ]
    for col, dim in (("store_id", stores), ("product_id", products)):
        present = F.col(f"raw_{col}").isNull() | F.col(col).isNotNull()
        if dim is not None:
            known = dim.select(F.col(col).alias(f"_known_{col}")).distinct()
            parsed = parsed.join(known, parsed[col] == known[f"_known_{col}"], "left")
            present = F.col(f"raw_{col}").isNull() | F.col(f"_known_{col}").isNotNull()
        checks.append(present)
    clean = F.lit(True)
    for c in checks:
        clean = clean & c
    return parsed.select(*[f"raw_{c}" for c in RAW], "sale_id", *SALE_VALUES, clean.alias("clean"))


def epoch_writer(folder: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")
    return write


@dataclass
class StreamHandles:
    raw_log: str
    decisions: str
    settled: str | None = None  # the final decisions on ids that were not in the fact


def decide(rows: DataFrame, values: list[str]) -> DataFrame:
    """Per sale id: row count, unclean rows and smallest/largest parsed row (constant-size state)."""
    parsed = F.struct(*values)
    return rows.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("clean"), 0).otherwise(1)).alias("n_unclean"),
        F.min(parsed).alias("lowest"), F.max(parsed).alias("highest"))


def run_decision_streams(rows: DataFrame, out: str, values: list[str],
                         available_now: bool = True, keep_raw: bool = True) -> StreamHandles:
    """Start (or resume) the raw-log and decision queries over classified rows and drain them.

    ``out`` holds both logs and their checkpoints; running again with the same
    ``out`` resumes after the last committed micro-batch. Without ``keep_raw``
    only the decision query runs (for results that never look at raw rows).
    """
    use_rocksdb(rows.sparkSession)
    handles = StreamHandles(f"{out}/raw_log", f"{out}/decisions")
    valid = rows.where(F.col("sale_id").isNotNull())
    queries = [
        decide(valid, values).writeStream.outputMode("update").foreachBatch(epoch_writer(handles.decisions))
        .option("checkpointLocation", f"{out}/_checkpoints/decisions"),
    ]
    if keep_raw:
        queries.append(rows.writeStream.foreachBatch(epoch_writer(handles.raw_log))
                       .option("checkpointLocation", f"{out}/_checkpoints/raw_log"))
    started = []
    for q in queries:
        q = q.trigger(availableNow=True) if available_now else q
        started.append(q.start())
    for q in started:
        q.awaitTermination()
    return handles


def load_stream(staged: DataFrame, fact_sales: DataFrame, stores: DataFrame, products: DataFrame,
                out: str, available_now: bool = True) -> StreamHandles:
    """The continuous sales load: new sale ids only, checked against the dimensions.

    Only ``fact_sales.sale_id`` is read, so the bucketed sale-id index of
    ``sources.key_index`` can stand in for the fact.
    """
    handles = run_decision_streams(classify(staged, stores, products), out, SALE_VALUES, available_now)
    return settle(fact_sales.sparkSession, handles, fact_sales)


def settle(spark: SparkSession, handles: StreamHandles, fact_sales: DataFrame) -> StreamHandles:
    """Store the final decisions on sale ids that are not yet in the fact."""
    path = f"{handles.decisions}_settled/{uuid.uuid4().hex}"
    decided = final_decisions(spark, replace(handles, settled=None))
    decided.join(fact_sales.select("sale_id"), "sale_id", "left_anti").write.parquet(path)
    return replace(handles, settled=path)


def store_totals_stream(staged: DataFrame, out: str, available_now: bool = True) -> StreamHandles:
    """The running store totals: rows with valid id, date, store and units; product ignored."""
    return run_decision_streams(counted_rows(staged), out, ["sale_date", "store_id", "units"], available_now,
                                keep_raw=False)


DECISION_FIELDS = ["n_rows", "n_unclean", "lowest", "highest"]


def final_decisions(spark: SparkSession, handles: StreamHandles) -> DataFrame:
    """The latest decision per sale id, with ``accepted`` true when all its rows agree and are clean."""
    if handles.settled:
        return spark.read.parquet(handles.settled)
    log = spark.read.parquet(handles.decisions)
    latest = log.groupBy("sale_id").agg(F.max_by(F.struct(*DECISION_FIELDS), F.col("epoch")).alias("d"))
    return latest.select(
        "sale_id", "d.lowest",
        ((F.col("d.n_unclean") == 0) & F.col("d.lowest").eqNullSafe(F.col("d.highest"))).alias("accepted"))


def accepted_sales(spark: SparkSession, handles: StreamHandles) -> DataFrame:
    """One parsed row per accepted sale id: what the stream appends to the sales fact."""
    d = final_decisions(spark, handles).where("accepted")
    return d.select(F.col("sale_id").cast("bigint"), "lowest.sale_date", "lowest.store_id",
                    "lowest.product_id", "lowest.units")


def append_accepted(spark: SparkSession, handles: StreamHandles, fact_path: str) -> int:
    """Append accepted rows whose sale id is not yet in the sales fact folder; returns rows added.

    The anti-join on sale id makes this idempotent: running it again after a
    crash or a resumed stream adds only what is still missing.
    """
    fact = spark.read.parquet(fact_path)
    fresh = accepted_sales(spark, handles).join(fact.select("sale_id"), "sale_id", "left_anti")
    fresh = fresh.select(*[F.col(c).cast(fact.schema[c].dataType) for c in fact.columns if c != MONTH_COL])
    work = f"{handles.decisions}_append/{uuid.uuid4().hex}"
    fresh.write.parquet(work)
    staged = spark.read.parquet(work)
    n = staged.count()
    if n:
        append_sales(staged, fact_path)
    return n


def quarantine(spark: SparkSession, handles: StreamHandles) -> DataFrame:
    """Every staged row that does not load, once per occurrence, raw texts and a reason."""
    raw = spark.read.parquet(handles.raw_log)
    bad_id = raw.where(F.col("sale_id").isNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in RAW], F.lit("bad_sale_id").alias("reason"))
    rejected = final_decisions(spark, handles).where(~F.col("accepted")).select("sale_id")
    held = raw.where(F.col("sale_id").isNotNull()).join(rejected, "sale_id")
    reason = F.when(F.col("clean"), "conflict").otherwise("bad_value")
    return bad_id.unionByName(held.select(*[F.col(f"raw_{c}").alias(c) for c in RAW], reason.alias("reason")))


def write_quarantine(spark: SparkSession, handles: StreamHandles) -> DataFrame:
    """Store the current quarantine as a table folder beside the decisions and return it."""
    path = f"{handles.decisions}_quarantine/{uuid.uuid4().hex}"
    quarantine(spark, handles).write.parquet(path)
    return spark.read.parquet(path)


def store_daily_units(spark: SparkSession, handles: StreamHandles) -> DataFrame:
    """Units and distinct sales per (store, day) over ids whose counted rows agree."""
    ok = final_decisions(spark, handles).where("accepted")
    return (ok.groupBy(F.col("lowest.store_id").alias("store_id"), F.col("lowest.sale_date").alias("sale_date"))
            .agg(F.sum("lowest.units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("n_sales")))


def counted_rows(staged: DataFrame) -> DataFrame:
    """Rows that count toward store totals: valid sale id, date, store and units."""
    c = classify(staged, None, None)
    fields_ok = (F.col("sale_id").isNotNull() & F.col("sale_date").isNotNull()
                 & F.col("store_id").isNotNull() & F.col("units").isNotNull())
    return c.where(fields_ok).withColumn("clean", F.lit(True))
