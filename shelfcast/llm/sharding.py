"""Sharding through fixed virtual slots, with DataFrame functions only.

Rows hash into a fixed number of slots. Bytes are summed per slot, and a small
versioned table says which shard holds which slot. Balancing edits that table:
data moves only for the slots whose shard changed between two versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .batches import stored

SLOTS = 8192


def with_slots(rows: DataFrame, keys: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``virtual_slot``, from the hash of ``keys``; nulls hash like a value."""
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))


def slot_bytes(rows: DataFrame, size: str) -> DataFrame:
    """(virtual_slot, bytes, rows) of slotted rows; at most one row per slot."""
    return rows.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))


def _dealt(shards: int, loads: Column, slots: Column) -> Column:
    """Give each slot, in order, to the shard with the fewest bytes; returns the shards chosen."""
    def give(state, slot):
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == least, x + slot["bytes"]).otherwise(x)).alias("loads"),
            F.array_append(state["chosen"], least).alias("chosen"))
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("chosen"))
    return F.aggregate(slots, start, give, lambda state: state["chosen"])


def new_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of a slot map: (version, virtual_slot, shard), balanced by bytes.

    The largest slots are placed first, each on the shard that is lightest so far.
    The one row that gathers the slots is bounded by their fixed number.
    """
    order = F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("least"), "virtual_slot", "bytes")))
    chosen = sizes.agg(order.alias("slots")).withColumn(
        "shards", _dealt(shards, F.array_repeat(F.lit(0).cast("long"), shards), F.col("slots")))
    return (chosen.select(F.explode(F.arrays_zip(F.col("slots.virtual_slot").alias("virtual_slot"), F.col("shards").alias("shard"))).alias("s"))
            .select(F.lit(1).alias("version"), F.col("s.virtual_slot").alias("virtual_slot"), F.col("s.shard").alias("shard")))


def rebalanced_map(current: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map for ``shards`` shards and today's ``sizes``.

    Each old shard keeps its slots, smallest first, up to an even share of the
    bytes; only the others, slots new to the map and those of closed shards are dealt
    again. Slots without rows keep their shard if it is still open.
    """
    known = current.join(sizes, "virtual_slot", "full").select(
        "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    share = known.agg((F.sum("bytes") / shards).alias("share"))
    held = F.sum("bytes").over(W.partitionBy("shard").orderBy("bytes", "virtual_slot"))
    known = known.withColumn("held", held).join(F.broadcast(share))  # one row
    stays = (F.col("shard") < shards) & (F.col("held") <= F.col("share"))
    known = known.select("virtual_slot", "bytes", F.when(stays, F.col("shard")).alias("shard"))
    slot = F.struct((-F.col("bytes")).alias("least"), "virtual_slot", "bytes")
    loads = F.array(*[F.coalesce(F.sum(F.when(F.col("shard") == i, F.col("bytes"))), F.lit(0)).cast("long") for i in range(shards)])
    moved = known.agg(loads.alias("loads"), F.array_sort(F.collect_list(F.when(F.col("shard").isNull(), slot))).alias("slots"))
    moved = moved.select(F.explode(F.arrays_zip(
        F.col("slots.virtual_slot").alias("virtual_slot"),
        _dealt(shards, F.col("loads"), F.col("slots")).alias("shard"))).alias("s")).select("s.*")
    version = F.broadcast(current.agg((F.max("version") + 1).alias("version")))  # one row
    both = known.where("shard is not null").select("virtual_slot", "shard").unionAll(moved)
    return both.join(version).select("version", "virtual_slot", "shard")


def slot_map(rows: DataFrame, shards: int, size: str, keys: list[str], current: DataFrame | None = None) -> DataFrame:
    """The stored slot map for ``rows``: a new one, or the next version of ``current``.

    Give it to ``shard_rows``, and to this function when rows or shards have changed.
    """
    sizes = slot_bytes(with_slots(rows.select(F.struct(*rows.columns).alias("row")), [f"row.{k}" for k in keys]), f"row.{size}")
    return stored(new_map(sizes, shards) if current is None else rebalanced_map(current, sizes, shards), "slot-map")


def shard_rows(rows: DataFrame, shards: int, size: str, keys: list[str], placed: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``shard`` and ``place``, their number within the shard from 0.

    Shard sizes are near equal in bytes. ``keys`` should tell rows apart: equal keys
    share a slot. ``placed`` is an existing slot map that covers the rows' slots; by default a new
    one is made. Places are numbered slot by slot, so no task sorts more than one slot.
    An empty table gives an empty result. Columns named like the new ones are replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "place")]
    # Packed away, the rows' own columns can't clash with those of the map.
    slotted = stored(with_slots(rows.select(F.struct(*rows.columns).alias("row")), [f"row.{k}" for k in keys]), "slots")
    sizes = slot_bytes(slotted, f"row.{size}")
    shard_map = stored((new_map(sizes, shards) if placed is None else placed).join(sizes, "virtual_slot"), "slot-map")
    before = F.coalesce(F.sum("rows").over(
        W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = shard_map.select("virtual_slot", "shard", before.alias("start"))
    within = F.row_number().over(W.partitionBy("virtual_slot").orderBy(*[f"row.{k}" for k in keys])) - 1
    numbered = slotted.withColumn("within", within)
    return (numbered.join(starts, "virtual_slot")
            .select(*[F.col("row")[c].alias(c) for c in columns], "shard", (F.col("start") + F.col("within")).alias("place")))
