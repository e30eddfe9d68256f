"""Forum posts and labelled comments: cleaning, rejects and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.numbers import epoch_to_timestamp, is_infinite_text, lenient_int
from gamepulse.functions.text import first_nonempty, label_to_score, strip_space
from gamepulse.operators.merge import merge_first_last

POST_FIRST = ["subreddit", "title", "selftext", "created_utc", "url", "data_source"]
POST_LAST = ["score", "num_comments"]
POST_COLUMNS = [
    "post_id", "subreddit", "title", "selftext", "score", "num_comments",
    "created_utc", "url", "data_source",
]
COMMENT_FIRST = ["subreddit", "text", "data_source"]
COMMENT_LAST = ["sentiment_label", "sentiment_score"]
COMMENT_COLUMNS = ["comment_id", "subreddit", "text", "sentiment_label", "sentiment_score", "data_source"]


def reject_reason(rows: DataFrame):
    """Why a post row cannot be loaded, or null when it can."""
    return (
        F.when(F.col("body").isNull(), F.lit("short_row"))
        .when(is_infinite_text(F.col("score")) | is_infinite_text(F.col("comms_num")), F.lit("infinite_number"))
    )


def post_rejects(rows: DataFrame) -> DataFrame:
    """Post rows that cannot be parsed, with the reason and the raw number cells."""
    return rows.withColumn("reason", reject_reason(rows)).where(F.col("reason").isNotNull()).select(
        "file_name",
        "line_no",
        "reason",
        F.col("score").alias("raw_score"),
        F.col("comms_num").alias("raw_comms"),
    )


def reject_report(rejects: DataFrame, first: int = 5) -> DataFrame:
    """One row: the number of rejected rows and the first reasons in source order."""
    total = rejects.agg(F.count(F.lit(1))).scalar()
    firsts = rejects.orderBy("file_name", "line_no").limit(first).agg(
        F.array_sort(F.collect_list(F.struct("file_name", "line_no", "reason"))).alias("first_reasons")
    )
    return firsts.select(total.alias("rejected"), "first_reasons")


def clean_posts(rows: DataFrame) -> DataFrame:
    """Loadable post rows in staging form, each with its source position."""
    pos = F.struct(F.col("file_name").alias("file_name"), F.col("line_no").alias("line_no"))
    return rows.where(reject_reason(rows).isNull()).select(
        strip_space(F.col("id")).alias("post_id"),
        F.lit("gaming").alias("subreddit"),
        strip_space(F.col("title")).alias("title"),
        strip_space(F.col("body")).alias("selftext"),
        lenient_int(F.col("score")).alias("score"),
        lenient_int(F.col("comms_num")).alias("num_comments"),
        epoch_to_timestamp(F.col("created")).alias("created_utc"),
        F.col("url"),
        F.lit("kaggle_gaming").alias("data_source"),
        pos.alias("first_row"),
        pos.alias("last_row"),
    )


def upsert_posts(stored: DataFrame | None, cleaned: DataFrame) -> DataFrame:
    """Merge cleaned posts into the stored ones on post_id.

    Score and comment count come from the latest row in source order, every
    other column from the earliest; replays and arrival order change nothing.
    """
    last = _with_load_time(POST_LAST, cleaned)
    rows = cleaned.select("post_id", *POST_FIRST, *last, "first_row", "last_row")
    if stored is not None:
        rows = rows.unionByName(stored.select(*rows.columns))
    return merge_first_last(rows, ["post_id"], POST_FIRST, last)


def _with_load_time(last: list[str], cleaned: DataFrame) -> list[str]:
    """The columns a later row replaces: the load time is one of them where rows carry it."""
    return last + [c for c in ("loaded_at",) if c in cleaned.columns]


def posts_table(rows: DataFrame) -> DataFrame:
    """The post staging table from landed rows alone."""
    return upsert_posts(None, clean_posts(rows))


def clean_comments(rows: DataFrame) -> DataFrame:
    """Comment rows in staging form, numbered by their record index in the file."""
    pos = F.struct(F.col("file_name").alias("file_name"), F.col("record_no").alias("record_no"))
    label = F.lower(strip_space(F.coalesce(F.nullif(F.col("sentiment"), F.lit("")), F.lit("unknown"))))
    return rows.select(
        F.concat(F.lit("kaggle_sentiment_"), F.col("record_no").cast("string")).alias("comment_id"),
        F.lit("gaming").alias("subreddit"),
        F.coalesce(strip_space(first_nonempty(F.col("comment"), F.col("text"))), F.lit("")).alias("text"),
        label.alias("sentiment_label"),
        label_to_score(label).cast("decimal(4,3)").alias("sentiment_score"),
        F.lit("kaggle_sentiment").alias("data_source"),
        pos.alias("first_row"),
        pos.alias("last_row"),
    )


def upsert_comments(stored: DataFrame | None, cleaned: DataFrame) -> DataFrame:
    """Merge comments on comment_id: label and score from the latest row, the rest from the first."""
    last = _with_load_time(COMMENT_LAST, cleaned)
    rows = cleaned.select("comment_id", *COMMENT_FIRST, *last, "first_row", "last_row")
    if stored is not None:
        rows = rows.unionByName(stored.select(*rows.columns))
    return merge_first_last(rows, ["comment_id"], COMMENT_FIRST, last)


def comments_table(rows: DataFrame) -> DataFrame:
    """The comment staging table from landed rows alone."""
    return upsert_comments(None, clean_comments(rows))


def posts_summary(posts: DataFrame) -> DataFrame:
    """Counts, sums, zero-free means and maximum, and the date range of the posts."""
    score = F.col("score")
    comms = F.col("num_comments")
    return posts.agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum(score.cast("long")), F.lit(0).cast("long")).alias("total_score"),
        F.coalesce(F.avg(F.nullif(score, F.lit(0))), F.lit(0.0)).alias("avg_score"),
        F.coalesce(F.max(F.nullif(score, F.lit(0))).cast("long"), F.lit(0).cast("long")).alias("max_score"),
        F.coalesce(F.sum(comms.cast("long")), F.lit(0).cast("long")).alias("total_comments"),
        F.coalesce(F.avg(F.nullif(comms, F.lit(0))), F.lit(0.0)).alias("avg_comments"),
        F.min("created_utc").alias("earliest"),
        F.max("created_utc").alias("latest"),
    )
