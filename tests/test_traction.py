"""The weighted traction score."""

from __future__ import annotations

from gamepulse.operators import star


def test_weighted_traction_computes_its_input_once(spark):
    metrics = spark.createDataFrame([(1, 10.0), (2, 5.0)], "rawg_id bigint, avg_twitch_viewers double")
    dim = spark.createDataFrame([(1, 50, 5.0), (2, None, None)], "rawg_id bigint, metacritic_score int, rating double")
    found = star.weighted_traction(metrics, dim, spark.createDataFrame([(1, 4)], "rawg_id bigint, mention_count bigint"))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.rawg_id: round(r.weighted_score, 6) for r in found.collect()} == {1: 90.0, 2: 20.0}
