"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random

import pytest

from gamepulse.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def some_words(count, letters, seed=5):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(count)})


@pytest.mark.parametrize("index_words", [10_000, 12])
def test_near_words_equal_all_pairs(spark, index_words):
    """With 12 words an index, most halves are crowded and split."""
    words = some_words(400, "abÀÿ") + ["x" * 3000, "x" * 3001]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in spelling.near_words(table, index_words).collect()]
    want = {(a, b, j) for a in words for j, b in enumerate(words) if one_edit(a, b)}
    assert len(found) == len(set(found)) and set(found) == want


def test_forms_and_roots(spark):
    rows = [("banana", 1000), ("bananaa", 100), ("bananaab", 10), ("bananas", 100), ("cherry", 7), ("cherri", 7)]
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {
        "banana": (None, "banana", 1000, 2, None),
        "bananaa": ("banana", "banana", 100, 3, 1000),
        "bananaab": ("bananaa", "banana", 10, 1, 100),
        "bananas": ("banana", "banana", 100, 2, 1000),
        "cherry": (None, "cherry", 7, 1, None),
        "cherri": (None, "cherri", 7, 1, None),
    }


def test_words_of_odd_texts(spark, empty):
    texts = ["Banana, BANANA; bananaÉ short", None, "", "İstanbul \u212Aelvin", "x1" * 50]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    runs = spelling.letter_runs(docs)
    assert sorted(r.word for r in runs.collect()) == ["banana", "banana", "bananaÉ", "stanbul"]
    assert [tuple(r) for r in spelling.count_words(runs, least=2).collect()] == [("banana", 2)]
    assert spelling.group_spellings(spelling.count_words(spelling.letter_runs(empty))).count() == 0
