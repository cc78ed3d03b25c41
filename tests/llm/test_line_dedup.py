"""Repeated passages of whole lines, against a comparison of all places."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import takewhile

from rows import documents, odd_texts, sentence

from shelfcast.llm.line_dedup import remove_repeated_lines


def brute(texts, min_words):
    """Every two places are compared line by line for as long as they agree."""
    split = [(text or "").split("\n") for text in texts]
    full = [[(i, tuple(line.encode().split())) for i, line in enumerate(lines) if line.encode().split()] for lines in split]
    gone, seen = [set() for _ in texts], defaultdict(list)
    for d, lines in enumerate(full):
        for a, (first, line) in enumerate(lines):
            for other, b in seen[line]:
                earlier = full[other][b:a if other == d else None]  # occurrences that overlap are one
                same = list(takewhile(lambda pair: pair[0][1] == pair[1][1], zip(lines[a:], earlier, strict=False)))
                if sum(len(x[1]) for x, _ in same) >= min_words:
                    gone[d] |= set(range(first, same[-1][0][0] + 1))
            seen[line].append((d, a))
    return [None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in cut)
            for text, lines, cut in zip(texts, split, gone, strict=True)]


def test_cuts_what_a_comparison_of_all_places_cuts(spark):
    rng = random.Random(8)
    lines = [sentence(rng, rng.randrange(1, 30)) for _ in range(30)] + ["", "  "]
    texts = odd_texts() + ["\n".join([lines[0]] * 40), "\n".join([*lines[:3], ""] * 20)]
    for _ in range(60):
        start = rng.randrange(25)
        texts.append("\n".join([sentence(rng, 8), *lines[start:start + rng.randrange(1, 12)], rng.choice(lines), sentence(rng, 60)]))
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(len(texts))] == brute(texts, 50)
    assert remove_repeated_lines(docs).columns == [*docs.columns, "n_lines_removed"]
    assert got[15].text == texts[15]  # the first occurrence stays


def test_short_last_lines_of_a_passage_go_with_it(spark):
    rng = random.Random(9)
    passage = "\n".join(sentence(rng, n) for n in (40, 12, 30))
    own = [sentence(rng, 20) for _ in range(4)]
    docs = documents(spark, [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n{passage}\n{own[3]}"])
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == {0: (f"{own[0]}\n{passage}\n{own[1]}", 0), 1: (f"{own[2]}\n{own[3]}", 3)}


def test_the_first_words_of_a_repeated_line_stay(spark):
    line = "one two three four five six seven eight nine ten"
    row = remove_repeated_lines(documents(spark, ["\n".join([line] * 20)])).first()
    assert row.text == "\n".join([line] * 5) and row.n_lines_removed == 15


def test_empty_table_null_ids_and_clashing_columns(spark):
    docs = documents(spark)
    assert remove_repeated_lines(docs.limit(0)).count() == 0
    odd = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text", "1 AS mark", "2 AS doc", "3 AS first", "4 AS n_lines_removed")
    got = remove_repeated_lines(odd)
    assert got.columns == ["doc_id", "text", "mark", "doc", "first", "n_lines_removed"]
    assert got.count() == docs.count() and got.where("n_lines_removed > 0").count() == 0
