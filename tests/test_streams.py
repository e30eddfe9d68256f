"""Streams give the batch answer whatever the arrival order, batch split or restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gamepulse.operators.audience import audience_rows
from gamepulse.operators.posts import clean_posts, posts_table
from gamepulse.sources.landed import Landed
from gamepulse.sources.warehouse import Warehouse


def _land_in_pieces(df, folder, prefix, pieces, order):
    """Write ``df`` as ``pieces`` files named so that they are listed in ``order``."""
    part = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns[:3]), F.lit(pieces)))
    for rank, p in enumerate(order):
        part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(
            os.path.join(folder, f"tmp-{prefix}-{rank}")
        )
        src = os.path.join(folder, f"tmp-{prefix}-{rank}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, name), os.path.join(folder, f"{prefix}-{rank:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_batches_of_posts_leave_the_table_in_place(spark, small_dir, monkeypatch):
    monkeypatch.setattr("gamepulse.sources.warehouse.CHANGES_SHARE", 0.95)  # files of a few rows are mostly footers
    rows = Landed(spark, small_dir).post_rows
    wh = Warehouse.fresh(spark, "test-post-changes")
    part = F.pmod(F.xxhash64("id", "file_name", "line_no"), F.lit(100))
    wh.merge("stg_reddit", clean_posts(rows.where(part >= 8)))
    version = f"{wh.root}/stg_reddit/v=1"
    assert wh._current_path("stg_reddit") == version
    for batch in (0, 1, 1, 2):  # the second one twice, as after a failure
        wh.merge("stg_reddit", clean_posts(rows.where(part == batch).coalesce(1)))
    assert wh._current_path("stg_reddit") == version
    want = posts_table(rows.where((part >= 8) | (part <= 2)))
    assert _rows(wh.read("stg_reddit").select(*want.columns)) == _rows(want)
    wh.merge("stg_reddit", clean_posts(rows))
    assert wh._current_path("stg_reddit") == f"{wh.root}/stg_reddit/v=2"
    assert _rows(wh.read("stg_reddit").select(*want.columns)) == _rows(posts_table(rows))
    assert wh.truncate("stg_reddit") and wh.read("stg_reddit").isEmpty()


def test_snapshot_fact_stream_equals_batch_facts(spark, small_dir):
    from gamepulse.plans import jobs

    cols = ["snapshot_id", "twitch_game_id", "rawg_id", "twitch_game_name", "snapshot_time",
            "viewer_count", "stream_count", "rank_position"]
    streamed = jobs.snapshot_fact_stream_job(spark, small_dir).select(*cols)
    batch = jobs.load_fact_snapshots_job(spark, small_dir).select(*cols)
    assert _rows(streamed) == _rows(batch)
