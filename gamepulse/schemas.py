"""Declared schemas of the landed inputs and of the warehouse tables.

Nothing is inferred: readers apply these schemas, and the warehouse creates its
tables from them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- landed inputs

GAME_PAGES = _schema(
    ("id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("page", IntegerType()),
    ("position", IntegerType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("released", StringType()),
    ("metacritic", IntegerType()),
    ("rating", DoubleType()),
    ("playtime", IntegerType()),
    ("genres", StringType()),
    ("tags", StringType()),
    ("platforms", StringType()),
)

LOOKUP_LISTS = _schema(
    ("kind", StringType()),
    ("id", LongType()),
    ("name", StringType()),
    ("slug", StringType()),
)

CATEGORY_PAGES = _schema(
    ("snapshot_id", LongType()),
    ("snapshot_time", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()),
    ("page", IntegerType()),
    ("position", IntegerType()),
    ("id", StringType()),
    ("name", StringType()),
    ("box_art_url", StringType()),
    ("igdb_id", StringType()),
)

STREAM_PAGES = _schema(
    ("snapshot_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("game_id", StringType()),
    ("page", IntegerType()),
    ("position", IntegerType()),
    ("id", StringType()),
    ("user_login", StringType()),
    ("title", StringType()),
    ("language", StringType()),
    ("viewer_count", IntegerType()),
    ("started_at", TimestampNTZType()),
    ("tags", ArrayType(StringType())),
    ("is_mature", BooleanType()),
)

POST_ROWS = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("title", StringType()),
    ("score", StringType()),
    ("id", StringType()),
    ("url", StringType()),
    ("comms_num", StringType()),
    ("created", StringType()),
    ("body", StringType()),
    ("timestamp", StringType()),
)

COMMENT_ROWS = _schema(
    ("file_name", StringType()),
    ("record_no", LongType()),
    ("comment", StringType()),
    ("text", StringType()),
    ("sentiment", StringType()),
)

LEXICON_WORDS = _schema(
    ("token", StringType()),
    ("valence", DoubleType()),
    ("kind", StringType()),
)

ENVELOPE_FILES = _schema(
    ("file_name", StringType()),
    ("landed_at", TimestampNTZType()),
    ("source", StringType()),
    ("body", StringType()),
)

PAGE_LANDINGS = _schema(
    ("landing_id", LongType()),
    ("landed_at", TimestampNTZType()),
    ("kind", StringType()),
    ("snapshot_id", LongType()),
    ("game_id", StringType()),
    ("page", IntegerType()),
    ("fetched_at", TimestampNTZType()),
)

LANDED = {
    "game_pages": GAME_PAGES,
    "lookup_lists": LOOKUP_LISTS,
    "category_pages": CATEGORY_PAGES,
    "stream_pages": STREAM_PAGES,
    "post_rows": POST_ROWS,
    "comment_rows": COMMENT_ROWS,
    "lexicon_words": LEXICON_WORDS,
    "envelope_files": ENVELOPE_FILES,
    "page_landings": PAGE_LANDINGS,
}

# ------------------------------------------------------------- warehouse tables

RATING = DecimalType(3, 2)
SENTIMENT = DecimalType(4, 3)
VIEWERS = DecimalType(12, 2)
TRACTION = DecimalType(5, 2)

_POST_POS = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_no", LongType(), True),
])
_COMMENT_POS = StructType([
    StructField("file_name", StringType(), True),
    StructField("record_no", LongType(), True),
])

STG_RAWG = _schema(
    ("rawg_id", LongType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("released", DateType()),
    ("rating", RATING),
    ("metacritic", IntegerType()),
    ("playtime", IntegerType()),
    ("genres", StringType()),
    ("tags", StringType()),
    ("platforms", StringType()),
    ("created_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
    # Source order of the current record: (fetched_at, page, position).
    ("src", StructType([
        StructField("fetched_at", TimestampNTZType(), True),
        StructField("page", IntegerType(), True),
        StructField("position", IntegerType(), True),
    ])),
)

STG_TWITCH = _schema(
    ("snapshot_id", LongType()),
    ("twitch_game_id", StringType()),
    ("name", StringType()),
    ("box_art_url", StringType()),
    ("viewer_count", LongType()),
    ("stream_count", IntegerType()),
    ("rank_position", IntegerType()),
    ("snapshot_time", TimestampNTZType()),
)

STG_REDDIT = _schema(
    ("post_id", StringType()),
    ("subreddit", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    # The source files do not name the author.
    ("author", StringType()),
    ("score", IntegerType()),
    ("num_comments", IntegerType()),
    ("created_utc", TimestampNTZType()),
    ("url", StringType()),
    ("data_source", StringType()),
    ("sentiment_score", SENTIMENT),
    ("loaded_at", TimestampNTZType()),
    # Source positions (file_name, line_no) of the first and the last row merged.
    ("first_row", _POST_POS),
    ("last_row", _POST_POS),
)

STG_REDDIT_COMMENTS = _schema(
    ("comment_id", StringType()),
    ("subreddit", StringType()),
    ("text", StringType()),
    ("sentiment_label", StringType()),
    ("sentiment_score", SENTIMENT),
    ("data_source", StringType()),
    ("loaded_at", TimestampNTZType()),
    # Source positions (file_name, record_no) of the first and the last row merged.
    ("first_row", _COMMENT_POS),
    ("last_row", _COMMENT_POS),
)

DIM_GAMES = _schema(
    ("game_id", LongType()),
    ("rawg_id", LongType()),
    ("twitch_id", StringType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("release_date", DateType()),
    ("metacritic_score", IntegerType()),
    ("rating", RATING),
    ("playtime_hours", IntegerType()),
    ("is_indie", BooleanType()),
    ("is_live_service", BooleanType()),
    ("esrb_rating", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

DIM_GENRES = _schema(
    ("genre_key", LongType()),
    ("rawg_genre_id", LongType()),
    ("genre_name", StringType()),
    ("genre_slug", StringType()),
)

BRIDGE_GAME_GENRES = _schema(
    ("rawg_id", LongType()),
    ("rawg_genre_id", LongType()),
    ("genre_key", LongType()),
)

FACT_TWITCH_SNAPSHOTS = _schema(
    ("snapshot_id", LongType()),
    ("twitch_game_id", StringType()),
    ("rawg_id", LongType()),
    ("game_id", LongType()),
    ("twitch_game_name", StringType()),
    ("snapshot_time", TimestampNTZType()),
    ("viewer_count", LongType()),
    ("stream_count", IntegerType()),
    ("rank_position", IntegerType()),
)

FACT_REDDIT_POSTS = _schema(
    ("post_id", StringType()),
    ("subreddit", StringType()),
    ("title", StringType()),
    ("selftext", StringType()),
    ("score", IntegerType()),
    ("num_comments", IntegerType()),
    ("created_utc", TimestampNTZType()),
    ("sentiment_score", SENTIMENT),
    ("mentioned_games", ArrayType(StringType())),
    ("data_source", StringType()),
    ("created_at", TimestampNTZType()),
)

AGG_GAME_METRICS = _schema(
    ("rawg_id", LongType()),
    ("avg_twitch_viewers", VIEWERS),
    ("max_twitch_viewers", IntegerType()),
    ("min_twitch_viewers", LongType()),
    ("twitch_snapshot_count", IntegerType()),
    ("reddit_mention_count", IntegerType()),
    ("avg_reddit_sentiment", SENTIMENT),
    ("total_reddit_engagement", IntegerType()),
    ("traction_score", TRACTION),
    ("popularity_rank", IntegerType()),
)

STAGING_TABLES = {
    "stg_rawg": STG_RAWG,
    "stg_twitch": STG_TWITCH,
    "stg_reddit": STG_REDDIT,
    "stg_reddit_comments": STG_REDDIT_COMMENTS,
}

WAREHOUSE_TABLES = {
    **STAGING_TABLES,
    "dim_games": DIM_GAMES,
    "dim_genres": DIM_GENRES,
    "bridge_game_genres": BRIDGE_GAME_GENRES,
    "fact_twitch_snapshots": FACT_TWITCH_SNAPSHOTS,
    "fact_reddit_posts": FACT_REDDIT_POSTS,
    "agg_game_metrics": AGG_GAME_METRICS,
}
