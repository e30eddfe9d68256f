"""The weekly build as a graph of lazy DataFrames over one landed folder.

``Build`` names each intermediate table once (catalog staging, audience rows,
title matches, dimension, facts, metrics, posts and scores) so that every
report is a short expression over them. Tables that several steps read (the
catalog, the audience rows, the title matches and the posts) are computed once,
when first asked for, and kept in the shared folder.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import audience as aud
from gamepulse.operators import catalog as cat
from gamepulse.operators import matching, mentions, posts, sentiment, star
from gamepulse.sources.landed import Landed
from gamepulse.sources.warehouse import ensure_checkpoint_dir, stored


def run_clock(ts: datetime | None = None) -> Column:
    """The run's clock as a literal timestamp without zone (UTC)."""
    ts = ts or datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(ts).cast("timestamp_ntz")


class Build:
    """Lazily built tables of one run over the landed folder ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, run_ts: datetime | None = None):
        self.spark = spark
        self.landed = Landed(spark, folder)
        self.run_ts = run_clock(run_ts)

    # ---------------------------------------------------------------- catalog
    @cached_property
    def catalog(self) -> DataFrame:
        """One current row per game; small next to its input and read by several
        steps, so it is checkpointed once."""
        ensure_checkpoint_dir(self.spark)
        return cat.catalog_table(self.landed.game_pages).checkpoint()

    @cached_property
    def catalog_names(self) -> DataFrame:
        return cat.distinct_catalog_names(self.catalog)

    # --------------------------------------------------------------- audience
    @cached_property
    def audience(self) -> DataFrame:
        """At most 100 rows per snapshot, distilled from the largest input and
        read by the matcher and the facts, so it is checkpointed once."""
        ensure_checkpoint_dir(self.spark)
        return aud.audience_rows(self.landed.category_pages, self.landed.stream_pages).checkpoint()

    @cached_property
    def matches(self) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        return matching.match_titles(self.audience, self.catalog_names).checkpoint()

    # ------------------------------------------------------------ star schema
    @cached_property
    def dim(self) -> DataFrame:
        """Dimension attributes for reports (no stored keys needed)."""
        return star.dim_attributes(self.catalog, self.matches)

    @cached_property
    def keyed_dim(self) -> DataFrame:
        """The full dimension row of a first load, with surrogate keys and audit times."""
        return star.build_dim_games(self.catalog, self.matches, self.run_ts)

    @cached_property
    def facts(self) -> DataFrame:
        return star.snapshot_facts(self.audience, self.dim.withColumn("game_id", F.lit(None).cast("bigint")))

    @cached_property
    def metrics(self) -> DataFrame:
        return star.game_metrics(self.dim, self.facts)

    # ------------------------------------------------------------------ posts
    @cached_property
    def posts(self) -> DataFrame:
        """One row per post. Searching, scoring and reports each read it, so the
        rows are cleaned and merged once and stored by column."""
        return stored(posts.posts_table(self.landed.post_rows), "posts")

    @cached_property
    def comments(self) -> DataFrame:
        return posts.comments_table(self.landed.comment_rows)

    @cached_property
    def post_scores(self) -> DataFrame:
        return sentiment.score_posts(self.posts, self.landed.lexicon_words)

    @cached_property
    def post_facts(self) -> DataFrame:
        return star.upsert_fact_posts(None, self.posts, self.post_scores, self.run_ts)

    @cached_property
    def named_games(self) -> DataFrame:
        return mentions.named_games(self.catalog)

    @cached_property
    def name_mentions(self) -> DataFrame:
        return mentions.name_mentions(self.posts, self.named_games)

    @cached_property
    def mentions(self) -> DataFrame:
        return mentions.catalog_mentions(self.name_mentions, self.named_games)
