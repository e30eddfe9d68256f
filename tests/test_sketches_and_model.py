"""Approximate statistics within their error bounds, and the comment classifier."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gamepulse.operators import classifier
from gamepulse.operators.posts import clean_comments
from gamepulse.operators.sketches import unique_streamers, viewer_quantiles
from gamepulse.plans import jobs
from gamepulse.sources.landed import Landed


def test_quantiles_within_rank_error(spark, odd_dir):
    streams = Landed(spark, odd_dir).stream_pages
    got = {r["game_id"]: r for r in viewer_quantiles(streams).collect()}
    values = {}
    for r in streams.where(F.col("viewer_count").isNotNull()).select("game_id", "viewer_count").collect():
        values.setdefault(r["game_id"], []).append(r["viewer_count"])
    assert set(got) == set(values)
    for gid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[gid]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[gid][col]]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9
        assert got[gid]["p50"] <= got[gid]["p90"] <= got[gid]["p99"]


def test_distinct_streamers(spark, small_dir):
    streams = Landed(spark, small_dir).stream_pages
    got = {r["game_id"]: r for r in unique_streamers(streams).collect()}
    exact = {
        r["game_id"]: (r["rows"], r["d"])
        for r in streams.groupBy("game_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_login").alias("d")).collect()
    }
    for gid, (rows, d) in exact.items():
        assert got[gid]["rows"] == rows
        assert got[gid]["streamers"] == d


def test_classifier_beats_majority_and_is_stable(spark, odd_dir):
    rows = clean_comments(Landed(spark, odd_dir).comment_rows)
    _, report = classifier.train(rows)
    report = {r["label"]: r for r in report.collect()}
    overall = report.pop("overall")
    assert set(report) == set(classifier.LABELS)
    assert overall["support"] == sum(r["support"] for r in report.values()) > 0
    assert overall["recall"] > max(r["support"] for r in report.values()) / overall["support"]
    first = jobs.predict_post_sentiment_job(spark, odd_dir).collect()
    again = {r["post_id"]: r["label"] for r in jobs.predict_post_sentiment_job(spark, odd_dir).collect()}
    assert {r["label"] for r in first} <= set(classifier.LABELS)
    assert all(0.0 <= r["probability"] <= 1.0 for r in first)
    assert all(again[r["post_id"]] == r["label"] for r in first)
