"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthfold.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter, times: int) -> dict:
    out = {}
    for word, n in counts.items():
        near = [other for other in counts if one_apart(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        out[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return {word: tuple(row) for word, row in out.items()}


def made_up_words(seed: int) -> Counter:
    """Words of few different letters, so that many are near each other; made up for the test."""
    pick = random.Random(seed)
    shapes = {"".join(pick.choices("abß", k=pick.randint(3, 8))) for _ in range(350)}
    return Counter({word: 5 ** pick.randint(0, 4) + pick.randint(0, 2) for word in sorted(shapes)})


@pytest.mark.parametrize("most_sharing", [30_000, 3])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, most_sharing):
    monkeypatch.setattr(spelling, "MOST_SHARING", most_sharing)
    counts = made_up_words(7)
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    found = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    got = spelling.spelling_variants(found, least_letters=3, least_count=1)
    assert {row[0]: tuple(row[1:]) for row in got.collect()} == expected(counts, 5)


def test_index_follows_words_longer_than_one_sort_key():
    words = ["a" * 40, "a" * 39 + "b", "a" * 41, "b" + "a" * 39, "a" * 20 + "c" + "a" * 20]
    index = spelling.WordIndex(words)
    query, near = index.one_error(words, np.array([len(w) // 2 for w in words]))
    want = {(a, b) for a in words for b in words if one_apart(a, b) and b.startswith(a[: len(a) // 2])}
    assert {(words[a], words[b]) for a, b in zip(query, near)} == want


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ, x2Y"), (2, None), (3, ""), (4, "42 …")], "doc_id int, text string")
    got = [(row.doc_id, row.word) for row in spelling.words(docs).collect()]
    assert got == [(1, "Été"), (1, "d"), (1, "ÉtÉ"), (1, "x"), (1, "y")]


def test_no_words_give_no_rows(spark):
    got = spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "word string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert got.collect() == []
