"""Token ids and decoded texts against the tokenizers library. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from rows import documents, odd_texts
from tokenizers import Tokenizer

from shelfcast.llm.bpe import Encoder, Vocabulary, decode_tokens, encode_texts
from shelfcast.llm.queries import tokenised_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(VOCABULARY)


def random_texts(rng: random.Random, tokens: list[str]):
    """Pieces of tokens run together, repeated characters, every kind of white space and code points of all planes."""
    spaces = " \n\t\r\x0b\x0c\x1c\x1f\x85\xa0 　"
    for _ in range(1500):
        yield "".join(rng.choice(tokens) if rng.random() < 0.7 else rng.choice(spaces) * rng.randrange(1, 4) for _ in range(12))
        yield "".join(rng.choice("aAe '-=s1") * rng.randrange(1, 9) for _ in range(9))
        yield "".join(chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000), 32, 97])) for _ in range(20))
    yield from ["<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "a" * 5000, "ab" * 70 + "=" * 3001, "".join(rng.choices("acgt", k=20_000))]


def test_ids_equal_those_of_the_library(library, encoder):
    texts = list(random_texts(random.Random(5), [t.decode("utf-8", "ignore") for t in encoder.vocabulary.texts]))
    assert [ids.tolist() for ids in encoder.encode(texts)] == [c.ids for c in library.encode_batch(texts, add_special_tokens=False)]


def test_every_pair_check_agrees_with_merging(encoder):
    vocabulary: Vocabulary = encoder.vocabulary
    a, b = np.random.default_rng(2).integers(0, 50_256, (2, 4000))
    words = [vocabulary.texts[x] + vocabulary.texts[y] for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    merged = [np.frombuffer(vocabulary.merged(w), "<u4").tolist() for w in words]
    assert vocabulary.apart(a, b).tolist() == [m == [x, y] for m, x, y in zip(merged, a.tolist(), b.tolist(), strict=True)]
    assert [np.frombuffer(m, "<u4").tolist() for m in vocabulary.merged_together(words)] == merged


def test_a_full_memory_is_emptied(library):
    small = Encoder(VOCABULARY, limit=2000)
    for text in ("one two three four five six seven", "x" * 3000, "one two <|endoftext|>", ""):
        assert small.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(small.known) < 5


def test_documents_round_trip(spark, library):
    texts = odd_texts()
    docs = documents(spark, texts).selectExpr("*", "'x' AS decoded", "1 AS token_ids")
    rows = decode_tokens(encode_texts(docs, keep=["doc_id", "decoded", "token_ids"])).collect()
    assert {r.doc_id: (r.token_ids, r.decoded) for r in rows} == {
        i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0)).count() == 0


def test_cut_unknown_and_null_ids(spark, encoder):
    half = int(encoder.vocabulary.byte_ids[0xC3])
    rows = spark.createDataFrame([([half],), ([half, 10 ** 9],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in decode_tokens(rows).collect()] == ["�", "�", ""]


def test_query_covers_every_document(spark, sf001):
    rows = tokenised_documents(spark, sf001)
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    original = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS decoded_sha256")
    assert rows.join(original, ["doc_id", "decoded_sha256"]).count() == original.count()
