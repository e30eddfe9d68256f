"""Round trips through the CSV reader and the envelope writer."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from gamepulse.plans import jobs
from gamepulse.sources.envelope import read_envelope, write_envelope


def test_loading_files_reports_them_and_misses_none(spark, tmp_path):
    from gamepulse.plans.loads import load_files
    from gamepulse.sources.warehouse import Warehouse

    # Made-up posts and comments, and folders without pages.
    (tmp_path / "p.csv").write_text("title,score,id,url,comms_num,created,body\nA,1,p1,u,1,5,text\nB,inf,p2,u,1,5,text\nC,1\n", encoding="utf-8")
    (tmp_path / "c.csv").write_text("comment,sentiment\ngood,Positive\n", encoding="utf-8")
    folders = [str(tmp_path / f) for f in ("games", "categories", "streams")]
    for f in folders:
        spark.createDataFrame([("",)], "v string").limit(0).write.text(f)
    wh = Warehouse.fresh(spark, "test-files")
    rows = load_files(wh, [str(tmp_path / "p.csv")], [str(tmp_path / "c.csv")], *folders).collect()
    assert sorted(tuple(r) for r in rows) == [("comments", "kaggle_sentiment_0", "good", "positive", 1.0), ("posts", "p1", "A", "text", 1.0)]
    assert [tuple(r) for r in wh.read("file_report").collect()] == [("p.csv", 3, 2)]
    assert wh.read("stg_reddit").select("author").first().author is None
    # Nothing reads the pages before the posts are there.
    with pytest.raises(Exception, match="missing.csv"):
        load_files(wh, [str(tmp_path / "missing.csv")], [str(tmp_path / "c.csv")], *folders)


def test_envelope_round_trip(spark, tmp_path):
    df = spark.range(25).select(
        F.col("id").alias("k"), F.concat(F.lit("é\"\n"), F.col("id").cast("string")).alias("v"),
        F.lit("2024-01-01 00:00:00.123456").cast("timestamp_ntz").alias("t"),
    )
    n = write_envelope(df, str(tmp_path / "env"), ["k"], "demo", F.lit("2024-01-02").cast("timestamp_ntz"), shard_rows=10)
    assert n == (25, 3)
    back = read_envelope(spark, str(tmp_path / "env"), df.schema).drop("extracted_at")
    assert sorted(back.collect()) == sorted(df.collect())


def test_envelope_job_round_trips(spark, small_dir):
    assert all(r["roundtrip_equal"] for r in jobs.write_envelope_job(spark, small_dir).collect())
