"""Each stage's decisions take effect, and clean documents pass."""

from __future__ import annotations

import random

import corpus_pipeline
from rows import documents, sentence


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(12)
    clean = [sentence(rng, 120) for _ in range(30)]
    leak, passage = sentence(rng, 20), sentence(rng, 60)
    texts = [*clean, None, "123 456", clean[3], clean[4].replace("\n", " ") + " end", f"{sentence(rng, 50)} {leak}",
             f"{sentence(rng, 50)}\n{passage}", f"{sentence(rng, 50)}\n{passage}"]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = documents(spark, texts), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns or name == "packing"
    every = set(range(len(texts)))
    assert left["language_id"].keys() == every - {30, 31}
    assert left["line_dedup"].keys() == every - {30, 31, 32}
    assert left["line_dedup"][36].text == texts[36].split("\n")[0] and left["line_dedup"][36].n_chars == len(texts[36].split("\n")[0])
    assert left["simhash_near_dedup"].keys() <= every - {30, 31, 32} and set(range(30)) <= left["simhash_near_dedup"].keys()
    assert left["benchmark_decontamination"].keys() == left["simhash_near_dedup"].keys() - {34}
    assert left["packing"].keys() == left["benchmark_decontamination"].keys()


def test_near_copies_with_odd_ids(spark):
    rng = random.Random(3)
    one, two, three = (sentence(rng, 100) for _ in range(3))
    rows = [(1, one), (2, one), (3, two), (3, one), (4, three), (4, three), (None, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([r for r in rows if r[0] != 2], key=str)
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0


def test_short_benchmark_items_condemn_no_document(spark, tmp_path):
    items = [(1, "paris"), (2, "in may"), (3, "which river flows through the old town")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["We met in Paris, in May.", "Paris", "Quiz: which river flows through the old town?", None]
    left = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, texts), str(tmp_path)).collect()
    assert sorted(r.doc_id for r in left) == [0, 1, 3]


def test_whole_run(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).count() > 100
