"""Keyed merges, surrogate keys and warehouse loads: replays, overlaps and restarts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from gamepulse import schemas
from gamepulse.operators import catalog as cat
from gamepulse.operators import posts as po
from gamepulse.operators import star
from gamepulse.plans import jobs
from gamepulse.plans.build import Build, run_clock
from gamepulse.plans.loads import clear_staging, load_audience, load_catalog, load_posts, table_counts
from gamepulse.sources.landed import Landed
from gamepulse.sources.warehouse import Warehouse

T0 = datetime.datetime(2025, 1, 1, 10, 0, 0)


def page(id_, fetched, page_no, pos, name, metacritic, rating=4.0):
    return (id_, fetched, page_no, pos, name, f"slug-{id_}", "2020-01-01", metacritic, rating, 10, "[]", "[]", "[]")


def test_catalog_latest_fetch_wins_and_replay_changes_nothing(spark):
    day = datetime.timedelta(days=1)
    first = [page(1, T0, 1, 0, "A", 80), page(2, T0, 1, 1, "B", 70)]
    second = [page(1, T0 + day, 1, 0, "A2", None)]  # a null Metacritic replaces the old value
    wh = Warehouse.fresh(spark, "test-catalog")
    load_catalog(wh, spark.createDataFrame(first, schemas.GAME_PAGES))
    load_catalog(wh, spark.createDataFrame(second, schemas.GAME_PAGES))
    rows = {r["rawg_id"]: r for r in wh.read("stg_rawg").collect()}
    assert rows[1]["name"] == "A2" and rows[1]["metacritic"] is None
    assert rows[1]["created_at"] == T0 and rows[1]["loaded_at"] == T0 + day
    before = sorted(tuple(r) for r in wh.read("stg_rawg").drop("src").collect())
    load_catalog(wh, spark.createDataFrame(first, schemas.GAME_PAGES))  # replay older rows
    after = sorted(tuple(r) for r in wh.read("stg_rawg").drop("src").collect())
    assert before == after


def post_row(file_name, line, id_, title, score, comms="1"):
    return (file_name, line, title, score, id_, f"https://x/{id_}", comms, "1650000000", "body", None)


def test_posts_keep_first_title_and_last_score_in_any_order(spark):
    a = [post_row("f1.csv", 1, "p1", "Old title", "5")]
    b = [post_row("f2.csv", 1, "p1", "New title", "50"), post_row("f2.csv", 2, "p2", "Other", "inf")]
    for order in ([a, b], [b, a]):
        wh = Warehouse.fresh(spark, "test-posts")
        for batch in order:
            load_posts(wh, spark.createDataFrame(batch, schemas.POST_ROWS))
        rows = {r["post_id"]: r for r in wh.read("stg_reddit").collect()}
        assert set(rows) == {"p1"}
        assert rows["p1"]["title"] == "Old title" and rows["p1"]["score"] == 50


def test_comment_ids_shared_across_files(spark):
    # Made-up labelled comments, two files with the same record numbers.
    rows = [("a.csv", 0, "first text", None, " Positive "), ("b.csv", 0, "", "second text", "NEGATIVE")]
    out = po.comments_table(spark.createDataFrame(rows, schemas.COMMENT_ROWS)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["comment_id"] == "kaggle_sentiment_0"
    assert r["text"] == "first text" and r["sentiment_label"] == "negative" and float(r["sentiment_score"]) == -1.0


def test_posts_summary_ignores_zeros(spark):
    df = spark.createDataFrame([(0, 1), (10, 0), (-4, 3)], "score int, num_comments int").withColumn(
        "created_utc", F.lit(None).cast("timestamp_ntz")
    )
    r = po.posts_summary(df).first()
    assert (r["count"], r["total_score"], r["avg_score"], r["max_score"]) == (3, 6, 3.0, 10)
    r2 = po.posts_summary(df.where(F.col("score") != 10)).first()
    assert r2["max_score"] == -4 and r2["earliest"] is None


def test_stable_keys_across_runs(spark):
    first = spark.createDataFrame([(10,), (20,), (30,)], "rawg_id long")
    from gamepulse.operators.merge import assign_keys

    empty = spark.createDataFrame([], "rawg_id long, game_id long")
    k1 = assign_keys(empty, first, "rawg_id", "game_id")
    got1 = {r["rawg_id"]: r["game_id"] for r in k1.collect()}
    assert sorted(got1.values()) == [1, 2, 3]
    k2 = assign_keys(k1, spark.createDataFrame([(20,), (40,), (5,)], "rawg_id long"), "rawg_id", "game_id")
    got2 = {r["rawg_id"]: r["game_id"] for r in k2.collect()}
    assert got2[20] == got1[20]
    assert min(got2[40], got2[5]) > max(got1.values()) and got2[40] != got2[5]


def test_run_keys_follow_first_fetch_date(spark, odd_dir):
    keys = jobs.assign_keys_job(spark, odd_dir).collect()
    ids = [r["game_id"] for r in keys]
    assert len(ids) == len(set(ids)) and min(ids) >= 1
    for a in keys:
        for b in keys:
            if a["first_run"] < b["first_run"]:
                assert a["game_id"] < b["game_id"]


def test_audience_append_skips_loaded_snapshots(spark, small_dir):
    land = Landed(spark, small_dir)
    wh = Warehouse.fresh(spark, "test-audience")
    first = load_audience(wh, land.category_pages, land.stream_pages).count()
    again = load_audience(wh, land.category_pages, land.stream_pages).count()
    assert first == again > 0


def test_fact_rerun_adds_nothing(spark, small_dir):
    b = Build(spark, small_dir)
    dim = b.keyed_dim
    facts = star.snapshot_facts(b.audience, dim)
    again = star.snapshot_facts(b.audience, dim, loaded=facts)
    assert facts.count() > 0 and again.count() == 0


def test_dimension_flags(spark):
    catalog = spark.createDataFrame(
        [(1, '[{"name": "Summoner"}]'), (2, '[{"name": "free-to-play"}]'), (3, '[{"name": "INDIE"}]')],
        "rawg_id long, tags string",
    ).select(
        "rawg_id", F.lit("n").alias("name"), F.lit("s").alias("slug"), F.lit(None).cast("date").alias("released"),
        F.lit(None).cast("int").alias("metacritic"), F.lit(None).cast("decimal(3,2)").alias("rating"),
        F.lit(None).cast("int").alias("playtime"), "tags",
    )
    matches = spark.createDataFrame([], "twitch_game_id string, rawg_id long, match_score double, matched boolean")
    dim = {r["rawg_id"]: r for r in star.build_dim_games(catalog, matches, run_clock(T0)).collect()}
    assert dim[1]["is_live_service"] and not dim[2]["is_live_service"] and dim[3]["is_indie"]
    # Flags set earlier stay set, and keys stay the same.
    stored = spark.createDataFrame(
        [(7, 2, True, True, T0)], "game_id long, rawg_id long, is_indie boolean, is_live_service boolean, created_at timestamp_ntz"
    )
    dim2 = {r["rawg_id"]: r for r in star.build_dim_games(catalog, matches, run_clock(T0), stored).collect()}
    assert dim2[2]["game_id"] == 7 and dim2[2]["is_indie"] and dim2[2]["is_live_service"]


def test_link_prefers_best_score_then_smallest_id(spark):
    m = spark.createDataFrame(
        [("b", 1, 90.0, True), ("a", 1, 90.0, True), ("c", 1, 95.0, True), ("z", 2, 70.0, False)],
        "twitch_game_id string, rawg_id long, match_score double, matched boolean",
    )
    from gamepulse.operators.matching import link_by_game

    got = {r["rawg_id"]: r["twitch_id"] for r in link_by_game(m).collect()}
    assert got == {1: "c"}


def test_clear_staging_keeps_schema(spark, small_dir):
    land = Landed(spark, small_dir)
    wh = Warehouse.fresh(spark, "test-clear")
    load_catalog(wh, land.game_pages)
    out = {r["table_name"]: r for r in clear_staging(wh, ["stg_rawg", "stg_reddit"]).collect()}
    assert out["stg_rawg"]["rows_before"] > 0 and out["stg_rawg"]["rows_after"] == 0
    assert out["stg_reddit"]["rows_before"] == 0
    assert wh.read("stg_rawg").columns == cat.catalog_table(land.game_pages).columns
    counts = {r["table_name"]: r["row_count"] for r in table_counts(wh, ["stg_rawg", "nope"]).collect()}
    assert counts == {"stg_rawg": 0, "nope": 0}


def test_weekly_run_report(spark, small_dir):
    row = jobs.weekly_refresh_job(spark, small_dir).first()
    assert row["catalog_games"] > 0 and row["total_games"] == row["catalog_games"]
    assert 0 <= row["match_rate"] <= 100 and row["comments"] > 0 and row["gate_passed"]
