"""Mentions of games over time, with worked values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from gamepulse.operators import mentions


@pytest.fixture(scope="module")
def tables(spark):
    """Two games that share a name, one with a name of its own and one too short to be searched; posts made up for the test."""
    catalog = spark.createDataFrame(
        [(1, "Azure Harbor", date(2024, 2, 1)), (2, "AZURE HARBOR", date(2024, 3, 1)), (3, "Rust", None), (4, "Ox", date(2024, 2, 1))],
        "rawg_id long, name string, released date",
    )
    posts = spark.createDataFrame(
        [("a", "azure harbor and rust", None, datetime(2024, 1, 31, 23, 59), 5, 1), ("b", "Azure Harbor", "azure harbor", datetime(2024, 2, 1), 7, None),
         ("c", "rust", None, None, 1, 1), ("d", "I trust Azure Harbor", None, datetime(2024, 2, 9), 2, 2), ("e", "nothing", "", datetime(2024, 2, 9), 9, 9)],
        "post_id string, title string, selftext string, created_utc timestamp_ntz, score int, num_comments int",
    )
    scores = spark.createDataFrame([("a", "0.5"), ("b", "0.2"), ("c", "0.1"), ("d", None)], "post_id string, s string").selectExpr(
        "post_id", "cast(s as decimal(4,3)) as sentiment_score"
    )
    games = mentions.named_games(catalog)
    return catalog, games, mentions.name_mentions(posts, games), posts, scores


def test_mentions_go_over_to_games_once_summed_up(tables):
    catalog, games, named, posts, scores = tables
    assert named.count() == 6
    assert {(r["post_id"], r["rawg_id"]) for r in mentions.catalog_mentions(named, games).collect()} == {
        ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 3), ("d", 1), ("d", 2), ("d", 3)
    }
    metrics = {r["rawg_id"]: (r["mention_count"], float(r["avg_sentiment"]), r["total_engagement"]) for r in mentions.mention_metrics(catalog, named, games, posts, scores).collect()}
    assert metrics == {1: (3, 0.35, 17), 2: (3, 0.35, 17), 3: (3, 0.3, 12), 4: (0, 0.0, 0)}
    lists = {r["post_id"]: r["mentioned_games"] for r in mentions.mentioned_games(posts, named, games).collect()}
    assert lists["a"] == ["AZURE HARBOR", "Azure Harbor", "Rust"] and lists["e"] == []
