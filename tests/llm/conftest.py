"""A small corpus made up for the tests, with odd rows: nulls, empty texts, copies, ties and clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, label string, h string"


@pytest.fixture(scope="session")
def texts():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéilnorst", k=rng.randint(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choice(words) + ("." if rng.random() < 0.12 else "") for _ in range(n)) + "."

    passage = "Shared start here. " + prose(70) + " Shared end here."
    rows = [prose(rng.randint(15, 120)) for _ in range(60)]
    rows += [rows[0], rows[0].replace(" ", "\n\t ", 5), rows[1] + " x", "", None, " \n ", "one", "a b"]
    rows += [prose(20) + " " + passage + " " + prose(20) for _ in range(4)]
    rows += ["spam " * 400, "x" * 5000, prose(9000), "\n".join(["| a | b |"] * 30)]
    return rows


@pytest.fixture(scope="session")
def corpus(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", len(t or ""), "k", "l", "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
