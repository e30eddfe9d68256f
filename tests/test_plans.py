"""Physical plans: pruned scans, partial top-k before shuffles, no row-at-a-time Python."""

from __future__ import annotations

import re
from gamepulse.plans import jobs
from gamepulse.plans.build import Build


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stream_rollup_cuts_before_the_shuffle_and_prunes_columns(spark, small_dir):
    plan = plan_text(jobs.rollup_streams_job(spark, small_dir))
    # Top-down: what the second shuffle gets has been cut to the first 100 of each part.
    _, second, first = plan.split("Exchange hashpartitioning")
    assert re.search(r"Filter \(place#\d+ <= 100\)", second) and "place" not in first
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "title" not in scan and "tags" not in scan and "user_login" not in scan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stream_dedupe_is_a_hash_aggregate(spark, small_dir):
    plan = plan_text(jobs.rollup_streams_job(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_stream_rollup_reads_and_shuffles_the_streams_once(spark, small_dir):
    plan = plan_text(jobs.rollup_streams_job(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    # All rows by category and part, then the first streams of each part by category.
    assert plan.count("Exchange hashpartitioning") == 2


def test_sentiment_shuffles_tokens_once_by_document(spark, small_dir):
    plan = plan_text(jobs.score_sentiment_job(spark, small_dir))
    token_exchanges = [l for l in plan.splitlines() if "Exchange hashpartitioning(file_name" in l]
    assert len(token_exchanges) == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mentions_join_on_grams_not_pairs(spark, small_dir):
    plan = plan_text(jobs.catalog_mentions_job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from gamepulse.sources.landed import Landed

    df = Landed(spark, small_dir).stream_pages.where(F.col("snapshot_id") == 1).select("viewer_count")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id,1)]" in plan


def test_posts_are_cleaned_and_merged_once_for_all_steps(spark, small_dir):
    plan = plan_text(Build(spark, small_dir).posts)
    assert "Aggregate" not in plan and "post_rows" not in plan
