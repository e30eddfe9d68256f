"""Audience jobs over category and stream pages.

The stream table is the largest input and is skewed: one category can hold a
large share of all rows. The jobs here therefore

* reduce repeated stream rows with a hash aggregate keyed by the stream id,
  which combines map-side and spreads a hot category over many reducers, and
* cut "first n streams per category" with ``row_number() <= n``, which Spark
  plans as a partial ``WindowGroupLimit`` before the shuffle, so a hot category
  ships at most n rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.text import NON_GAME_CATEGORIES, fill_image_url, is_non_game
from gamepulse.sources.warehouse import stored

TOP_CATEGORIES = 100
STREAMS_PER_CATEGORY = 100
# Streams that the source lists on a full page.
PAGE_STREAMS = 100
# Parts among which the streams of one category are dealt out.
STREAM_PARTS = 32


def _order_key(page: str = "page", position: str = "position") -> Column:
    return F.struct(F.col(page).alias("page"), F.col(position).alias("position"))


def exclude_categories(categories: DataFrame, denylist: list[str] | None = None) -> DataFrame:
    """Category rows whose trimmed, lowercased name is not a non-game category.

    One row per (snapshot_id, page, position); retried pages that landed twice
    count once.
    """
    deny = denylist or NON_GAME_CATEGORIES
    return (
        categories.where(~is_non_game(F.col("name"), deny))
        .groupBy("snapshot_id", "page", "position")
        .agg(F.min(F.struct("id", "name")).alias("c"))
        .select("snapshot_id", "page", "position", "c.id", "c.name")
    )


def first_category_rows(categories: DataFrame) -> DataFrame:
    """One row per (snapshot_id, category id): the first listing by (page, position)."""
    return (
        categories.groupBy("snapshot_id", "id")
        .agg(
            F.min_by(
                F.struct("name", "box_art_url", "snapshot_time", "page", "position"),
                _order_key(),
            ).alias("c")
        )
        .select(
            "snapshot_id",
            F.col("id"),
            "c.name",
            "c.box_art_url",
            "c.snapshot_time",
            "c.page",
            "c.position",
        )
    )


def rank_categories(
    categories: DataFrame,
    limit: int = TOP_CATEGORIES,
    include_non_games: bool = False,
    denylist: list[str] | None = None,
) -> DataFrame:
    """Per snapshot, the first ``limit`` categories in source order after the denylist.

    A category listed twice keeps its first place. rank_position is 1-based.
    A snapshot lists a bounded number of categories, so the window partition
    per snapshot stays small.
    """
    firsts = first_category_rows(categories)
    if not include_non_games:
        firsts = firsts.where(~is_non_game(F.col("name"), denylist))
    w = Window.partitionBy("snapshot_id").orderBy("page", "position")
    return (
        firsts.withColumn("rank_position", F.row_number().over(w))
        .where(F.col("rank_position") <= limit)
    )


def _source_slot(page: str = "page", position: str = "position") -> Column:
    """(page, position) packed into one long that sorts in the same order."""
    return F.col(page).cast("long") * F.lit(1 << 32) + F.col(position).cast("long")


def unique_streams(streams: DataFrame) -> DataFrame:
    """One row per (snapshot_id, game_id, stream id): its first listing by (page, position).

    Keyed by the stream id, so a hot category is spread over all reducers and
    exact copies combine before the shuffle.
    """
    return (
        streams.groupBy("snapshot_id", "game_id", "id")
        .agg(
            F.min_by(
                F.struct("page", "position", "user_login", "viewer_count"),
                _order_key(),
            ).alias("s")
        )
        .select(
            "snapshot_id",
            "game_id",
            F.col("id").alias("stream_id"),
            "s.page",
            "s.position",
            "s.user_login",
            "s.viewer_count",
        )
    )


def streams_per_game(streams: DataFrame, n: int = STREAMS_PER_CATEGORY) -> DataFrame:
    """The first n distinct streams of each (snapshot_id, game_id), in source order."""
    w = Window.partitionBy("snapshot_id", "game_id").orderBy("page", "position", "stream_id")
    return (
        unique_streams(streams)
        .withColumn("stream_rank", F.row_number().over(w))
        .where(F.col("stream_rank") <= n)
        .select(
            "snapshot_id",
            "game_id",
            F.col("stream_rank").cast("int").alias("stream_rank"),
            "stream_id",
            "user_login",
            "viewer_count",
        )
    )


def _distinct_streams(streams: DataFrame, group: list[str]) -> DataFrame:
    """Slot and viewers of every stream's first listing within ``group``, whose rows one shuffle brings together."""
    listed = streams.select(
        *group, F.col("id").alias("stream_id"), _source_slot().alias("slot"),
        F.coalesce(F.col("viewer_count"), F.lit(0)).cast("long").alias("viewer_count"),
    ).repartition(*group)
    # Fixed-width values only, so that Spark plans a hash aggregate.
    return listed.groupBy(*group, "stream_id").agg(F.min("slot").alias("slot"), F.min_by("viewer_count", "slot").alias("viewer_count"))


def rollup_streams(streams: DataFrame, n: int = STREAMS_PER_CATEGORY) -> DataFrame:
    """Per (snapshot_id, game_id): viewers and count over the first n streams, plus all streams.

    One pass over the streams. A category's streams are dealt by their ids to
    ``STREAM_PARTS`` parts, which the only shuffle of all rows keeps together.
    Each part drops repeated streams, counts the rest and passes on its first n;
    the category's first n are among these, and its count is the parts' sum.
    """
    part, category = ["snapshot_id", "game_id", "part"], ["snapshot_id", "game_id"]
    uniq = _distinct_streams(streams.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(STREAM_PARTS)).cast("int")), part)
    in_order = Window.partitionBy(*part).orderBy("slot", "stream_id")
    first = (
        uniq.withColumn("in_part", F.count(F.lit(1)).over(Window.partitionBy(*part)))
        .withColumn("place", F.row_number().over(in_order))
        .where(F.col("place") <= n)
    )
    counted = F.col("r") <= n
    return (
        first.withColumn("r", F.row_number().over(Window.partitionBy(*category).orderBy("slot", "stream_id")))
        .groupBy(*category)
        .agg(
            F.sum(F.when(counted, F.col("viewer_count"))).alias("viewers"),
            F.count_if(counted).cast("int").alias("streams"),
            F.sum(F.when(F.col("place") == 1, F.col("in_part"))).alias("all_streams"),
        )
    )


def rollup_first_streams(streams: DataFrame, n: int = STREAMS_PER_CATEGORY) -> DataFrame:
    """Viewers and count over the first n streams, as ``rollup_streams`` gives them, without the count of all streams.

    Later pages cannot change a category that has n distinct streams on its
    first pages, so only these pages are deduplicated and ranked; they are few
    for any category. One that falls short there and goes on is rolled up again
    from all its pages.
    """
    category = ["snapshot_id", "game_id"]
    in_order = Window.partitionBy(*category).orderBy("slot", "stream_id")
    placed = F.col("page").isNotNull() & F.col("position").isNotNull()
    first_pages = F.coalesce(placed & (F.col("page") <= -(-n // PAGE_STREAMS)), F.lit(False))
    first = _distinct_streams(streams.where(first_pages), category).withColumn("r", F.row_number().over(in_order)).where(F.col("r") <= n)
    sums = first.groupBy(*category).agg(F.sum("viewer_count").alias("viewers"), F.count(F.lit(1)).cast("int").alias("streams"))
    rolled = stored(sums, "first-streams")
    # A stream without a place ranks before all others, so its category needs all pages too.
    go_on = streams.where(~first_pages).groupBy(*category).agg((F.count_if(~placed) == 0).alias("placed"))
    full = rolled.where(F.col("streams") >= n).select(*category, F.lit(True).alias("placed"))
    short = stored(go_on.join(full, [*category, "placed"], "left_anti").drop("placed"), "short-categories")
    if short.isEmpty():
        return rolled
    again = rollup_streams(streams.join(short, category, "left_semi"), n).drop("all_streams")
    return rolled.join(short, category, "left_anti").unionByName(again)


def audience_rows(
    categories: DataFrame,
    streams: DataFrame,
    limit: int = TOP_CATEGORIES,
    n: int = STREAMS_PER_CATEGORY,
    include_non_games: bool = False,
) -> DataFrame:
    """Per-snapshot audience rows: ranked top categories with their stream rollup.

    The ranked categories are at most ``limit`` per snapshot, but the number of
    snapshots grows with the data, so no broadcast is forced: the planner
    measures both sides at run time (adaptive execution) and broadcasts only
    the side that turns out small.
    """
    ranked = rank_categories(categories, limit, include_non_games)
    rolled = rollup_first_streams(streams, n).select(
        F.col("snapshot_id").alias("r_snapshot_id"),
        F.col("game_id").alias("r_game_id"),
        "viewers",
        "streams",
    )
    joined = ranked.join(
        rolled,
        (ranked.snapshot_id == rolled.r_snapshot_id) & (ranked.id == rolled.r_game_id),
        "left",
    )
    return staged_audience(joined)


def staged_audience(listed: DataFrame) -> DataFrame:
    """Ranked categories with ``viewers`` and ``streams`` (null without streams) as the staging table holds them."""
    return listed.select(
        "snapshot_id",
        F.col("id").alias("twitch_game_id"),
        "name",
        fill_image_url(F.col("box_art_url")).alias("box_art_url"),
        F.coalesce(F.col("viewers"), F.lit(0).cast("long")).alias("viewer_count"),
        F.coalesce(F.col("streams"), F.lit(0)).cast("int").alias("stream_count"),
        F.col("rank_position").cast("int").alias("rank_position"),
        "snapshot_time",
    )


def search_categories(categories: DataFrame, query: str, limit: int = 100) -> DataFrame:
    """Distinct (id, name) pairs whose lowercased name contains the lowercased query.

    Ordered by name then id; the first ``limit`` are kept (a top-k, planned as
    TakeOrderedAndProject).
    """
    hits = (
        categories.select("id", "name")
        .where(F.col("name").isNotNull() & F.contains(F.lower("name"), F.lit(query.lower())))
        .distinct()
    )
    top = hits.orderBy("name", "id").limit(limit)
    w = Window.orderBy("name", "id")
    # At most ``limit`` rows reach this window.
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "name")
