"""Texts are cut into tokens by tasks of a bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from gamepulse.operators import sentiment, util


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _lexicon(spark):
    return spark.range(1).select(F.lit("good").alias("token"), F.lit("valence").alias("kind"), F.lit(1.9).alias("valence"))


def test_more_text_is_cut_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(util, "TEXT_BYTES", 100)
    posts = spark.range(200).select(F.col("id").cast("string").alias("post_id"), F.lit("A good game").alias("title"))
    scores = sentiment.score_texts(posts, ["post_id"], "title", _lexicon(spark))
    assert scores.rdd.getNumPartitions() > 10
    assert scores.where("compound > 0").count() == 200


def test_tokens_do_not_carry_their_text(spark):
    docs = spark.createDataFrame([("a", "Good GOOD")], "id string, body string")
    scores = sentiment.score_texts(docs, ["id"], "body", _lexicon(spark))
    assert "body" not in _plan(scores).split("Generate")[0]
