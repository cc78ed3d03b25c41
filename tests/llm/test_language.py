"""Language identification on labelled rows that taught nothing."""

from __future__ import annotations

import pytest
from rows import documents

from shelfcast.llm.language import identify_language, learn_profiles
from shelfcast.llm.queries import document_languages


def test_held_out_accuracy(spark, sf01):
    rows = document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang is not None]
    assert len(held) > 200
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.97


def test_odd_texts_have_defined_results(spark):
    docs = documents(spark)
    labelled = spark.createDataFrame([("the cat and the hat", "en"), ("le chat et la maison", "fr"), (None, "de"), ("x", None)],
                                     "text string, lang string")
    got = {r.doc_id: r for r in identify_language(docs, learn_profiles(labelled)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "fr", "und") for r in got.values())
    short = spark.createDataFrame([(1, "the hat"), (2, "la maison")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(short, learn_profiles(labelled)).orderBy("doc_id").collect()] == ["en", "fr"]
    assert {r.lang_pred for r in identify_language(docs, learn_profiles(labelled.limit(0))).collect()} == {"und"}
    assert identify_language(docs.limit(0), learn_profiles(labelled)).count() == 0


@pytest.mark.parametrize("size", [3, 400])
def test_profiles_hold_the_most_frequent_grams_in_order(spark, size):
    rows = learn_profiles(spark.createDataFrame([("ab ab b", "x"), ("b", "x")], "text string, lang string").repartition(2), size)
    places = {r.gram: r.place for r in rows.collect()}
    code = {g: int.from_bytes(g.encode(), "big") for g in ("b", "a", "b ", " b", " b ")}
    # b occurs 4 times, "b " 4 times, then a, " a", ab, " b", " ab", "ab " and " b " twice each.
    assert places[code["b"]] == 0 and places[code["b "]] == 1
    assert len(places) == min(size, 9)
