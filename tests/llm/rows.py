"""Small document tables for the tests, odd rows included. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Nulls, blanks, one-word texts, copies, near copies, repeated runs and a long text."""
    rng = random.Random(seed)
    base = sentence(rng, 300)
    passage = sentence(rng, 70)
    texts = [None, "", " \n\t ", "word", "Word", "two words", "\x1c odd\x1dspaces\x85here", "été straße 東京 ١٢ ½", "12345 678",
             "a" * 900, "ab" * 700, base, base, base + " end", base.replace(" ", "\n", 40), passage,
             f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 30)}", f"{sentence(rng, 90)}\n{passage}",
             f"{passage}\n{passage}\n{passage}", sentence(rng, 20_000, 50_000), "\n".join(sentence(rng, 5) for _ in range(60))]
    return texts + [sentence(rng, rng.randrange(1, 200)) for _ in range(40)]


def documents(spark, texts=None):
    """The texts as a documents table, with languages and sources repeating."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, ["en", "fr", None][i % 3], "src0", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)
