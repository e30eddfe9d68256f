"""The star schema: game dimension, snapshot and post facts, and per-game metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.numbers import decimal_from_units, exact_half_up, traction_hundredths
from gamepulse.functions.text import contains_any_ci
from gamepulse.operators.matching import link_by_game
from gamepulse.operators.merge import assign_keys
from gamepulse.sources.warehouse import stored

INDIE_WORDS = ["indie"]
# Tag words that mark a live-service game, matched anywhere in the tags JSON text.
LIVE_SERVICE_WORDS = ["multiplayer", "mmo", "online", "battle royale", "free to play", "live service"]

DIM_COLUMNS = [
    "game_id", "rawg_id", "twitch_id", "name", "slug", "release_date", "metacritic_score",
    "rating", "playtime_hours", "is_indie", "is_live_service", "esrb_rating",
]
FACT_COLUMNS = [
    "snapshot_id", "twitch_game_id", "rawg_id", "game_id", "twitch_game_name",
    "snapshot_time", "viewer_count", "stream_count", "rank_position",
]


def dim_attributes(catalog: DataFrame, matches: DataFrame) -> DataFrame:
    """Dimension columns that do not depend on stored state: payload, link and flags.

    Reports read these directly; the stored dimension adds keys, sticky flags
    and audit times (``build_dim_games``).
    """
    links = link_by_game(matches)
    return catalog.select(
        "rawg_id",
        "name",
        "slug",
        F.col("released").alias("release_date"),
        F.col("metacritic").alias("metacritic_score"),
        "rating",
        F.col("playtime").alias("playtime_hours"),
        contains_any_ci(F.col("tags"), INDIE_WORDS).alias("is_indie"),
        contains_any_ci(F.col("tags"), LIVE_SERVICE_WORDS).alias("is_live_service"),
    ).join(links, "rawg_id", "left")


def build_dim_games(
    catalog: DataFrame,
    matches: DataFrame,
    run_ts: Column,
    stored: DataFrame | None = None,
) -> DataFrame:
    """The game dimension: one row per staged game, upserted onto ``stored``.

    Payload columns follow the staged catalog; twitch_id is the best current
    match (a link that moved is cleared); the flags search the tags JSON text
    and, once true, stay true; game_id never changes for a rawg_id; created_at
    is set on insert and updated_at on every run that touches the row.
    """
    spark = catalog.sparkSession
    if stored is None:
        stored = spark.createDataFrame(
            [],
            "game_id bigint, rawg_id bigint, is_indie boolean, is_live_service boolean, created_at timestamp_ntz",
        )
    base = catalog.select(
        "rawg_id",
        "name",
        "slug",
        F.col("released").alias("release_date"),
        F.col("metacritic").alias("metacritic_score"),
        "rating",
        F.col("playtime").alias("playtime_hours"),
        contains_any_ci(F.col("tags"), INDIE_WORDS).alias("_indie"),
        contains_any_ci(F.col("tags"), LIVE_SERVICE_WORDS).alias("_live"),
    )
    keys = assign_keys(
        stored.select("rawg_id", "game_id"), base.select("rawg_id"), "rawg_id", "game_id"
    )
    old = stored.select(
        "rawg_id",
        F.col("is_indie").alias("_old_indie"),
        F.col("is_live_service").alias("_old_live"),
        F.col("created_at").alias("_old_created"),
    )
    links = link_by_game(matches)
    joined = base.join(keys, "rawg_id").join(old, "rawg_id", "left").join(links, "rawg_id", "left")
    return joined.select(
        "game_id",
        "rawg_id",
        "twitch_id",
        "name",
        "slug",
        "release_date",
        "metacritic_score",
        "rating",
        "playtime_hours",
        (F.coalesce("_old_indie", F.lit(False)) | F.col("_indie")).alias("is_indie"),
        (F.coalesce("_old_live", F.lit(False)) | F.col("_live")).alias("is_live_service"),
        F.lit(None).cast("string").alias("esrb_rating"),
        F.coalesce(F.col("_old_created"), run_ts).alias("created_at"),
        run_ts.alias("updated_at"),
    )


def snapshot_facts(audience: DataFrame, dim: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """New fact rows: audience rows joined to every game carrying their category id.

    A row with no such game stays once, with null rawg_id and game_id. Rows
    whose (twitch_game_id, snapshot_time) are already in ``loaded`` are skipped.
    """
    if loaded is not None:
        audience = audience.join(
            loaded.select("twitch_game_id", "snapshot_time").distinct(),
            ["twitch_game_id", "snapshot_time"],
            "left_anti",
        )
    games = dim.where(F.col("twitch_id").isNotNull()).select(
        F.col("twitch_id").alias("twitch_game_id"), "rawg_id", "game_id"
    )
    return audience.join(games, "twitch_game_id", "left").select(
        "snapshot_id",
        "twitch_game_id",
        "rawg_id",
        "game_id",
        F.col("name").alias("twitch_game_name"),
        "snapshot_time",
        "viewer_count",
        "stream_count",
        "rank_position",
    )


def game_metrics(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """One metrics row for every game; facts are aggregated per game before the join.

    Averages and the traction score are rounded half up from exact integers.
    """
    per_game = (
        facts.where(F.col("rawg_id").isNotNull())
        .groupBy("rawg_id")
        .agg(
            F.sum(F.col("viewer_count").cast("long")).alias("_sum"),
            F.count(F.col("viewer_count")).alias("_n"),
            F.max("viewer_count").alias("_max"),
            F.min("viewer_count").alias("_min"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    joined = dim.select("rawg_id", "rating", "metacritic_score").join(per_game, "rawg_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    s = F.coalesce(F.col("_sum"), F.lit(0).cast("long"))
    avg_hundredths = F.when(n > 0, exact_half_up(s * 100, n)).otherwise(F.lit(0).cast("long"))
    traction = traction_hundredths(s, n, F.col("rating"), F.col("metacritic_score"))
    return joined.select(
        "rawg_id",
        decimal_from_units(avg_hundredths, 2, "decimal(12,2)").alias("avg_twitch_viewers"),
        F.coalesce(F.col("_max"), F.lit(0)).cast("int").alias("max_twitch_viewers"),
        F.coalesce(F.col("_min"), F.lit(0)).cast("long").alias("min_twitch_viewers"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("int").alias("twitch_snapshot_count"),
        F.lit(0).alias("reddit_mention_count"),
        F.lit(0).cast("decimal(4,3)").alias("avg_reddit_sentiment"),
        F.lit(0).alias("total_reddit_engagement"),
        decimal_from_units(traction, 2, "decimal(5,2)").alias("traction_score"),
    )


def popularity_rank(metrics: DataFrame) -> DataFrame:
    """Minimum viewers and a rank by mean viewers: 1 + games with a strictly greater mean.

    Ties share a rank. Games are first reduced to their distinct means with
    counts (a partial aggregate, so one very common mean, such as the 0 of
    games without snapshots, is counted map-side); the distinct means are then
    ranked by ``rank_descending`` without a single-task window.
    """
    values = metrics.groupBy("avg_twitch_viewers").agg(F.count(F.lit(1)).alias("_n"))
    ranks = rank_descending(values, "avg_twitch_viewers", "_n").select(
        "avg_twitch_viewers", F.col("rank").cast("int").alias("popularity_rank")
    )
    return metrics.join(ranks, "avg_twitch_viewers").select(
        "rawg_id", "min_twitch_viewers", "popularity_rank"
    )


def rank_descending(values: DataFrame, value: str, weight: str, buckets: int = 100) -> DataFrame:
    """1 + the total ``weight`` of rows with a strictly greater ``value``, for distinct values.

    The distinct values are cut into about ``buckets`` ranges at approximate
    quantiles; each range is ranked by its own window, and a small table of
    range totals gives each range its offset.
    """
    # The cut points are a bounded summary (buckets - 1 values), fetched once.
    row = values.agg(
        F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10 * buckets).alias("c")
    ).first()
    points = sorted(set(row["c"] or [])) if row else []
    if points:
        cuts = F.array(*[F.lit(c) for c in points])
        bucket = F.size(F.filter(cuts, lambda c: c > F.col(value)))
    else:
        bucket = F.lit(0)
    tagged = values.withColumn("_r", bucket)
    totals = tagged.groupBy("_r").agg(F.sum(weight).alias("_t"))
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: at most ``buckets`` rows reach this window.
    offsets = totals.select("_r", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_r").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_above", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    return local.join(offsets, "_r").select(
        value, (F.col("_off") + F.col("_above") + 1).alias("rank")
    )


POST_FACT_COLUMNS = [
    "post_id", "subreddit", "title", "selftext", "score", "num_comments", "created_utc",
    "sentiment_score", "mentioned_games", "data_source",
]


def upsert_fact_posts(stored: DataFrame | None, posts: DataFrame, scores: DataFrame, run_ts: Column) -> DataFrame:
    """Post facts: staged posts with their stored sentiment score, upserted on post_id.

    A known post changes only score, comment count and sentiment score; a new
    one is stamped with the run's clock as created_at.
    """
    if "sentiment_score" in posts.columns:
        posts = posts.drop("sentiment_score")
    incoming = posts.where(F.col("post_id").isNotNull()).join(
        scores.select("post_id", "sentiment_score"), "post_id", "left"
    ).select(
        "post_id", "subreddit", "title", "selftext", "score", "num_comments", "created_utc", "sentiment_score",
        F.lit(None).cast("array<string>").alias("mentioned_games"), "data_source", run_ts.alias("created_at"),
    )
    if stored is None:
        return incoming
    s = stored.alias("s")
    i = incoming.alias("i")
    both = s.join(i, F.col("s.post_id") == F.col("i.post_id"), "full_outer")
    new = F.col("i.post_id").isNotNull()
    old = F.col("s.post_id").isNotNull()

    def pick(c: str, update: bool) -> Column:
        if update:
            return F.when(new, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        return F.when(old, F.col(f"s.{c}")).otherwise(F.col(f"i.{c}")).alias(c)

    return both.select(
        F.coalesce(F.col("s.post_id"), F.col("i.post_id")).alias("post_id"),
        *[pick(c, c in ("score", "num_comments", "sentiment_score")) for c in incoming.columns if c != "post_id"],
    )


def warehouse_summary(dim: DataFrame, facts: DataFrame, post_facts: DataFrame) -> DataFrame:
    """Nine headline numbers; empty inputs give zeros."""
    games = dim.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("is_indie")).alias("indie_games"),
        F.count_if(F.col("is_live_service")).alias("live_service_games"),
    )
    snaps = facts.agg(
        F.count(F.lit(1)).alias("total_snapshots"),
        F.coalesce(F.avg("viewer_count"), F.lit(0.0)).alias("avg_viewers"),
        F.coalesce(F.max("viewer_count"), F.lit(0).cast("long")).alias("peak_viewers"),
    )
    posts = post_facts.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("avg_post_score"),
        F.coalesce(F.avg(F.col("sentiment_score").cast("double")), F.lit(0.0)).alias("avg_sentiment"),
    )
    return games.select(
        "*",
        *[snaps.select(c).scalar().alias(c) for c in snaps.columns],
        *[posts.select(c).scalar().alias(c) for c in posts.columns],
    )


def weighted_traction(metrics: DataFrame, dim: DataFrame, mentions: DataFrame) -> DataFrame:
    """The documented weighted score: 100 * (0.4 v + 0.3 m + 0.2 metacritic/100 + 0.1 rating/5).

    v and m are mean viewers and mention counts divided by their maximum over
    all games (0 when that maximum is 0).
    """
    joined = (
        metrics.select("rawg_id", F.col("avg_twitch_viewers").cast("double").alias("_v"))
        .join(dim.select("rawg_id", "metacritic_score", "rating"), "rawg_id")
        .join(mentions.select("rawg_id", F.col("mention_count").cast("double").alias("_m")), "rawg_id", "left")
        .fillna({"_m": 0.0})
    )
    # One row per game, read three times: for both maxima and for the scores.
    joined = stored(joined, "traction-parts")
    vmax = joined.agg(F.max("_v")).scalar()
    mmax = joined.agg(F.max("_m")).scalar()
    v = F.coalesce(F.try_divide(F.col("_v"), vmax), F.lit(0.0))
    m = F.coalesce(F.try_divide(F.col("_m"), mmax), F.lit(0.0))
    score = 100 * (
        0.4 * v
        + 0.3 * m
        + 0.2 * F.coalesce(F.col("metacritic_score"), F.lit(0)) / 100
        + 0.1 * F.coalesce(F.col("rating").cast("double"), F.lit(0.0)) / 5
    )
    return joined.select("rawg_id", score.alias("weighted_score"))
