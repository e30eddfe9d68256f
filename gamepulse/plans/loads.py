"""Loads into the warehouse: each step reads the stored table, merges, and writes.

These are the stateful steps of the weekly run. Upserts write a new version
of the whole table; snapshot tables grow by appends that skip what is already
stored, so a rerun or a restart after a failure adds nothing twice.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators import audience as aud
from gamepulse.operators import catalog as cat
from gamepulse.operators import posts as po
from gamepulse.operators import sentiment, star
from gamepulse.operators.envelopes import loaded_per_document, staged_records
from gamepulse.plans.build import Build, run_clock
from gamepulse.sources.api_pages import read_audience_pages, read_catalog_pages
from gamepulse.sources.csv_files import read_comments_csv, read_posts_csv
from gamepulse.sources.warehouse import Warehouse, stored

log = logging.getLogger(__name__)


def load_catalog(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert landed catalog pages into stg_rawg (latest fetch wins) and write it."""
    stored = wh.read("stg_rawg") if wh.exists("stg_rawg") else None
    return wh.write("stg_rawg", cat.upsert_catalog(stored, cat.stage_catalog(pages)))


def load_audience(wh: Warehouse, categories: DataFrame, streams: DataFrame) -> DataFrame:
    """Append new snapshots to stg_twitch, partitioned by snapshot date.

    Snapshots already stored are skipped, so a restart appends no row twice.
    """
    rows = aud.audience_rows(categories, streams)
    if wh.exists("stg_twitch"):
        rows = rows.join(wh.read("stg_twitch").select("snapshot_id").distinct(), "snapshot_id", "left_anti")
    dated = rows.withColumn("snapshot_date", F.to_date("snapshot_time"))
    table = wh.append("stg_twitch", dated, partition_by="snapshot_date")
    return table.select(
        "snapshot_id", "twitch_game_id", "name", "box_art_url", "viewer_count",
        "stream_count", "rank_position", "snapshot_time",
    )


def quarantine_posts(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Write rejected post rows to the quarantine table and log their count and first reasons."""
    rejects = wh.write("post_rejects", po.post_rejects(rows))
    report = po.reject_report(rejects).first()
    if report is not None and report["rejected"]:
        log.warning("rejected %s post rows; first: %s", report["rejected"], report["first_reasons"])
    return rejects


def _stored_with_load_time(wh: Warehouse, table: str) -> DataFrame | None:
    """The stored staging table, or None; rows that a stream wrote have no load time."""
    if not wh.exists(table):
        return None
    stored = wh.read(table)
    if "loaded_at" in stored.columns:
        return stored
    return stored.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))


def load_posts(wh: Warehouse, rows: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Quarantine rejects, then upsert the clean posts into stg_reddit and write it."""
    quarantine_posts(wh, rows)
    stored = _stored_with_load_time(wh, "stg_reddit")
    merged = po.upsert_posts(stored, po.clean_posts(rows).withColumn("loaded_at", run_clock(run_ts)))
    if stored is not None and "sentiment_score" in stored.columns:
        merged = merged.join(stored.select("post_id", "sentiment_score"), "post_id", "left")
    else:
        merged = merged.withColumn("sentiment_score", F.lit(None).cast("decimal(4,3)"))
    return wh.write("stg_reddit", merged.withColumn("author", F.lit(None).cast("string")))


def load_comments(wh: Warehouse, rows: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Upsert cleaned comments into stg_reddit_comments and write it."""
    stored = _stored_with_load_time(wh, "stg_reddit_comments")
    cleaned = po.clean_comments(rows).withColumn("loaded_at", run_clock(run_ts))
    return wh.write("stg_reddit_comments", po.upsert_comments(stored, cleaned))


def _staged_rows(catalog: DataFrame, snapshots: DataFrame, forum: DataFrame, comments: DataFrame, fields: dict[str, list[str]]) -> DataFrame:
    """The four staging tables in one form: source, and per source the columns that ``fields`` maps to the names of the first."""
    tables = {"catalog": catalog, "snapshots": snapshots, "posts": forum, "comments": comments}
    names = ["record_key", "text", "detail", "value"]
    out = None
    for source, table in tables.items():
        columns = [F.expr(e).cast("double" if n == "value" else "string").alias(n) for n, e in zip(names, fields[source])]
        part = table.select(F.lit(source).alias("source"), *columns)
        out = part if out is None else out.unionByName(part)
    return out


def load_files(
    wh: Warehouse, posts: list[str], comments: list[str], catalog: str, categories: str, streams: str, run_ts: datetime | None = None
) -> DataFrame:
    """Load raw files into the four staging tables and return the staged rows: source, record_key, text, detail, value.

    ``posts`` and ``comments`` name CSV files, one missing is an error; the
    other arguments are folders of page documents. ``file_report`` gets the rows
    read and rejected per file of posts.
    """
    spark = wh.spark
    rows = stored(read_posts_csv(spark, posts), "post-rows")
    rejected = F.count_if(po.reject_reason(rows).isNotNull())
    wh.write("file_report", rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"), rejected.alias("rows_rejected")))
    snapshots = load_audience(wh, read_audience_pages(spark, categories, "category"), read_audience_pages(spark, streams, "stream"))
    return _staged_rows(
        load_catalog(wh, read_catalog_pages(spark, catalog)), snapshots, load_posts(wh, rows, run_ts),
        load_comments(wh, read_comments_csv(spark, comments), run_ts),
        {
            "catalog": ["rawg_id", "name", "tags", "rating"],
            "snapshots": ["concat_ws(':', snapshot_id, twitch_game_id)", "name", "box_art_url", "viewer_count"],
            "posts": ["post_id", "title", "selftext", "score"],
            "comments": ["comment_id", "text", "sentiment_label", "sentiment_score"],
        },
    )


def load_envelopes(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Write the records of landed envelope documents to the four staging tables of a new warehouse.

    Also writes ``envelope_loads``, the number of records found in each
    document. Returns the staged rows of all sources in one common form.
    """
    wh.write("envelope_loads", loaded_per_document(files))
    catalog, snapshots, forum, comments = staged_records(files)
    catalog = wh.write("stg_rawg", catalog)
    snapshots = wh.append(
        "stg_twitch", snapshots.withColumn("snapshot_date", F.to_date("snapshot_time")), partition_by="snapshot_date"
    )
    forum = wh.write("stg_reddit", forum)
    comments = wh.write("stg_reddit_comments", comments)

    def common(source: str, table: DataFrame, key: str, text: str, value: str) -> DataFrame:
        time = F.col("snapshot_time") if source == "snapshots" else F.lit(None).cast("timestamp_ntz")
        return table.select(
            F.lit(source).alias("source"), F.col(key).cast("string").alias("record_key"), F.col(text).alias("text"),
            F.col(value).cast("double").alias("value"), time.alias("snapshot_time"),
        )

    return (
        common("catalog", catalog, "rawg_id", "name", "rating")
        .unionByName(common("snapshots", snapshots, "twitch_game_id", "name", "viewer_count"))
        .unionByName(common("posts", forum, "post_id", "title", "score"))
        .unionByName(common("comments", comments, "comment_id", "text", "sentiment_score"))
    )


def load_post_scores(wh: Warehouse, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score every titled post, write the stored score back to stg_reddit, report the labels."""
    scores = wh.write("post_scores", sentiment.score_posts(posts, lexicon))
    base = posts.drop("sentiment_score") if "sentiment_score" in posts.columns else posts
    wh.write("stg_reddit", base.join(scores.select("post_id", "sentiment_score"), "post_id", "left"))
    for row in sentiment.label_distribution(scores).collect():
        log.info("posts labelled %s: %s (%.1f%%)", row["label"], row["count"], row["percentage"])
    return scores.select("post_id", "compound", "sentiment_score", "sentiment_label")


def load_star(wh: Warehouse, build: Build) -> dict[str, DataFrame]:
    """The ordered star-schema build over ``build``'s landed folder.

    1. upsert the dimension (stable keys, links, sticky flags);
    2. append snapshot facts not loaded before;
    3. score posts, then upsert the post facts;
    4. replace the whole metrics table;
    5. compute the warehouse summary.
    """
    stored_dim = wh.read("dim_games") if wh.exists("dim_games") else None
    dim = wh.write("dim_games", star.build_dim_games(build.catalog, build.matches, build.run_ts, stored_dim))
    loaded = wh.read("fact_twitch_snapshots") if wh.exists("fact_twitch_snapshots") else None
    new_facts = star.snapshot_facts(build.audience, dim, loaded)
    facts = wh.append(
        "fact_twitch_snapshots",
        new_facts.withColumn("snapshot_date", F.to_date("snapshot_time")),
        partition_by="snapshot_date",
    )
    scores = wh.write("post_scores", build.post_scores)
    stored_posts = wh.read("fact_reddit_posts") if wh.exists("fact_reddit_posts") else None
    post_facts = wh.write("fact_reddit_posts", star.upsert_fact_posts(stored_posts, build.posts, scores, build.run_ts))
    metrics = wh.write("agg_game_metrics", star.game_metrics(dim, facts))
    summary = star.warehouse_summary(dim, facts, post_facts)
    return {
        "dim_games": dim,
        "fact_twitch_snapshots": facts,
        "fact_reddit_posts": post_facts,
        "agg_game_metrics": metrics,
        "warehouse_summary": summary,
    }


def table_counts(wh: Warehouse, tables: list[str]) -> DataFrame:
    """Row count of each named table; a table that does not exist counts 0."""
    spark = wh.spark
    parts = []
    for name in tables:
        if wh.exists(name):
            parts.append(wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"))
        else:
            parts.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clear_staging(wh: Warehouse, tables: list[str]) -> DataFrame:
    """Empty the staging tables in place (a missing one is skipped); counts before and after."""
    before = {r["table_name"]: r["row_count"] for r in table_counts(wh, tables).collect()}
    for name in tables:
        wh.truncate(name)
    after = {r["table_name"]: r["row_count"] for r in table_counts(wh, tables).collect()}
    return wh.spark.createDataFrame(
        [(t, int(before[t]), int(after[t])) for t in tables],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def create_tables(wh: Warehouse, tables: dict) -> DataFrame:
    """Create each table empty with its declared schema when missing; list them with their columns."""
    rows = []
    for name, schema in tables.items():
        existed = wh.exists(name)
        wh.create(name)
        rows.append((name, len(schema.fields), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields), not existed))
    return wh.spark.createDataFrame(rows, "table_name string, column_count int, columns string, created boolean")


def load_checked(wh: Warehouse, staged: dict[str, DataFrame]) -> DataFrame:
    """Write the schema-rule violations of the staged rows, and the rows that pass to each target."""
    from gamepulse.operators.quality import keep_valid, violations

    found = wh.write("constraint_violations", violations(staged))
    for table, rows in staged.items():
        wh.write(table, keep_valid(rows, table))
    return found


def load_popularity(wh: Warehouse) -> DataFrame:
    """Fill minimum viewers and the popularity rank in the stored metrics table."""
    metrics = wh.read("agg_game_metrics")
    ranks = star.popularity_rank(metrics)
    filled = metrics.drop("popularity_rank").join(
        ranks.select("rawg_id", "popularity_rank"), "rawg_id", "left"
    )
    return wh.write("agg_game_metrics", filled)


def load_genres(wh: Warehouse, catalog: DataFrame, lookup: DataFrame) -> DataFrame:
    """Write the genre dimension (keys kept stable against the stored one) and the bridge."""
    stored = wh.read("dim_genres") if wh.exists("dim_genres") else None
    bridge = cat.genre_bridge(catalog, lookup, stored)
    written = wh.write("bridge_game_genres", bridge)
    wh.write("dim_genres", cat.genre_dimension(written))
    return written


def load_mentioned_games(wh: Warehouse, lists: DataFrame) -> DataFrame:
    """Write each post's list of mentioned games into the stored post facts."""
    facts = wh.read("fact_reddit_posts")
    filled = facts.drop("mentioned_games").join(lists, "post_id", "left")
    return wh.write("fact_reddit_posts", filled)
