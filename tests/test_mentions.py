"""Mentions of games in posts."""

from __future__ import annotations

from pyspark.sql import functions as F

from gamepulse.operators import util
from gamepulse.operators.mentions import candidate_pairs, searched_texts, substring_pairs


def test_names_of_common_words_are_not_compared_with_every_text(spark):
    """Names, made up for the test, without any four letters that other names lack."""
    words = [f"ma{x}na" for x in ("ir", "wo", "lu", "ge", "dy", "to")]
    names = [f"{a} {b}" for a in words for b in words if a != b] + ["rust", "ox"]
    texts = [(str(i), f"{a} is {b}; {c} {a} too") for i, (a, b, c) in enumerate(zip(words, words[1:] + words[:1], words[2:] + words[:2]))]
    texts.append(("t", "i trust oxen"))
    posts, games = spark.createDataFrame(texts, "post_id string, ltext string"), spark.createDataFrame([(n,) for n in names], "lname string")
    want = sorted((i, n) for i, text in texts for n in names if n in text)
    assert sorted(map(tuple, substring_pairs(posts, games).collect())) == want
    assert candidate_pairs(posts, games).count() <= 2 * len(want)


def test_more_text_is_searched_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(util, "TEXT_BYTES", 100)
    posts = spark.range(200).select(F.col("id").cast("string").alias("post_id"), F.lit("A game").alias("title"), F.lit("").alias("selftext"))
    assert searched_texts(posts).rdd.getNumPartitions() > 10
