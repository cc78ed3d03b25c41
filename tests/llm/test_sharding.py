"""Slot maps: balance, gapless places and few moves."""

from __future__ import annotations

import zlib
from collections import defaultdict

from rows import documents, odd_texts

from shelfcast.llm.queries import sharded_documents
from shelfcast.llm.sharding import new_map, rebalanced_map, shard_rows, slot_bytes, slot_map, with_slots


def test_every_document_has_a_place_in_a_shard_of_near_equal_bytes(spark, sf01):
    rows = sharded_documents(spark, sf01).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = defaultdict(list)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) and 0 <= r.shard < 40
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    loads = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(loads) == 40 and max(loads) < 1.02 * sum(loads) / 40


def test_growing_moves_only_what_the_balance_needs(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 97 + 1 AS size")
    sizes = slot_bytes(with_slots(rows, ["id"], 512), "size").cache()
    old = new_map(sizes, 8)
    grown = rebalanced_map(old, sizes, 9)
    assert {r.version for r in grown.collect()} == {2} and grown.count() == old.count() == 512
    loads = {r.shard: r.n for r in grown.join(sizes, "virtual_slot").groupBy("shard").agg({"bytes": "sum"}).toDF("shard", "n").collect()}
    largest = max(r["bytes"] for r in sizes.collect())
    assert len(loads) == 9 and max(loads.values()) - min(loads.values()) <= largest
    moved = old.alias("a").join(grown.alias("b"), "virtual_slot").where("a.shard <> b.shard").count()
    assert moved < 512 * 0.2
    assert {r.shard for r in rebalanced_map(grown, sizes, 5).collect()} == set(range(5))


def test_odd_rows_and_empty_tables(spark):
    rows = documents(spark, odd_texts()).selectExpr("doc_id", "text", "length(coalesce(text, '')) + 1L AS size", "1 AS virtual_slot", "2 AS bytes")
    rows = rows.unionAll(rows).unionAll(rows.selectExpr("NULL", "text", "size", "virtual_slot", "bytes"))
    got = shard_rows(rows, 4, "size", ["doc_id", "text"])
    assert got.count() == rows.count() and got.columns == [*rows.columns, "shard", "place"]
    assert got.select("shard", "place").distinct().count() == rows.count()
    assert shard_rows(rows.limit(0), 4, "size", ["doc_id"]).count() == 0


def test_rows_follow_an_edited_map(spark):
    rows = spark.range(3000).selectExpr("id", "id % 97 + 1 AS size", "5 AS shard", "6 AS start", "7 AS virtual_slot", "8 AS bytes", "9 AS row")
    first = slot_map(rows, 4, "size", ["id"])
    placed = {r.id: r.shard for r in shard_rows(rows, 4, "size", ["id"], first).collect()}
    grown = slot_map(rows, 5, "size", ["id"], first)
    got = shard_rows(rows, 5, "size", ["id"], grown)
    assert got.columns == ["id", "size", "start", "virtual_slot", "bytes", "row", "shard", "place"]
    assert got.where("start <> 6 OR virtual_slot <> 7 OR bytes <> 8 OR row <> 9").isEmpty() and got.count() == 3000
    moved = [r for r in got.collect() if placed[r.id] != r.shard]
    assert {r.version for r in grown.collect()} == {2} and 0 < len(moved) < 3000 * 0.3 and {r.shard for r in moved} == {4}
