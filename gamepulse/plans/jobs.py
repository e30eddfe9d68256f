"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every function reads the landed Parquet tables of ``folder`` (or tables Spark
derives from them) and returns a DataFrame. Jobs whose purpose is to load a
table write it into a fresh warehouse in the session's shared checkpoint
folder and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators import audience as aud
from gamepulse.operators import catalog as cat
from gamepulse.operators import matching, mentions, posts, reports, sentiment, star
from gamepulse.plans.build import Build
from gamepulse.sources.landed import Landed

# --------------------------------------------------------------------- catalog


def ingest_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog staging table: one current row per game, written to the warehouse."""
    from gamepulse.plans.loads import load_catalog
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "catalog")
    table = load_catalog(wh, Landed(spark, folder).game_pages)
    return table.select(
        "rawg_id", "name", "slug", "released", "rating", "metacritic", "playtime",
        "genres", "tags", "platforms", "created_at", "loaded_at",
    )


def filter_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Games released since 2019 with Metacritic 70+ in the action or RPG genres."""
    b = Build(spark, folder)
    picked = cat.filter_catalog(
        b.catalog,
        dates_from="2019-01-01",
        dates_to=cat.latest_fetch_date(b.landed.game_pages),
        metacritic_min=70,
        genres="action,rpg",
    )
    return picked.select("rawg_id", "name", "released", "metacritic")


def top_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly catalog extract: released since 2019, best rated first, 400 at most."""
    b = Build(spark, folder)
    recent = cat.filter_catalog(
        b.catalog, dates_from="2019-01-01", dates_to=cat.latest_fetch_date(b.landed.game_pages)
    )
    return cat.top_catalog(recent).select("rank", "rawg_id", "name", "rating", "released")


def read_lookup_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The genre and platform lists as one lookup table, one row per (kind, id)."""
    lookup = Landed(spark, folder).lookup_lists
    return lookup.groupBy("kind", "id").agg(F.min(F.struct("name", "slug")).alias("v")).select(
        "kind", "id", "v.name", "v.slug"
    )


def lookup_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full catalog records of every game a stream category matched."""
    b = Build(spark, folder)
    return cat.lookup_games(b.catalog, b.matches.select("rawg_id")).select(
        "rawg_id", "name", "slug", "released", "rating", "metacritic", "playtime",
        "genres", "tags", "platforms",
    )


def assign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys per catalog game, assigned run by run over fetch dates."""
    return cat.first_run_keys(Landed(spark, folder).game_pages)


def genre_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Game-to-genre bridge with stable genre keys; writes the genre dimension and the bridge."""
    from gamepulse.plans.loads import load_genres
    from gamepulse.sources.warehouse import Warehouse

    b = Build(spark, folder)
    return load_genres(Warehouse.fresh(spark, "genres"), b.catalog, b.landed.lookup_lists).select(
        "rawg_id", "rawg_genre_id", "genre_key", "genre_name", "genre_slug"
    )


# -------------------------------------------------------------------- audience


def exclude_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category rows without the non-game categories."""
    return aud.exclude_categories(Landed(spark, folder).category_pages)


def streams_per_game_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 streams of each category in each snapshot."""
    return aud.streams_per_game(Landed(spark, folder).stream_pages)


def rollup_streams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers and stream counts over the first 100 streams of every streamed category."""
    return aud.rollup_streams(Landed(spark, folder).stream_pages)


def ingest_audience_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-snapshot audience rows, appended to the snapshot staging table."""
    from gamepulse.plans.loads import load_audience
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "audience")
    land = Landed(spark, folder)
    return load_audience(wh, land.category_pages, land.stream_pages)


def incremental_audience_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audience rows that each weekly run added, changed or removed, as page files landed."""
    from gamepulse.plans.incremental import load_new_audience
    from gamepulse.sources.warehouse import Warehouse

    land = Landed(spark, folder)
    changes = load_new_audience(Warehouse.fresh(spark, "weekly-audience"), land.category_pages, land.stream_pages, land.page_landings)
    return changes.select(
        "run_time", "snapshot_id", "twitch_game_id", "change", "name", "viewer_count", "stream_count", "rank_position"
    )


def search_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose name contains 'legends', at most 100."""
    return aud.search_categories(Landed(spark, folder).category_pages, "legends", 100)


# -------------------------------------------------------------------- matching


def normalize_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct game and category title with its comparison form."""
    from gamepulse.functions.text import normalize_title

    land = Landed(spark, folder)
    names = land.game_pages.select("name").unionByName(land.category_pages.select("name"))
    return (
        names.where(F.col("name").isNotNull())
        .distinct()
        .select("name", normalize_title(F.col("name")).alias("normalized"))
    )


def fuzzy_best_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Best catalog title for every category name seen, threshold 85."""
    land = Landed(spark, folder)
    catalog_names = land.game_pages.select(F.col("id").alias("rawg_id"), "name").where(
        F.col("name").isNotNull()
    ).distinct()
    return matching.fuzzy_best_match(land.category_pages.select("name"), catalog_names)


def match_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each stream category linked to its best catalog game at threshold 80."""
    return Build(spark, folder).matches.select(
        "twitch_game_id", "twitch_name", "rawg_id", "rawg_name", "match_score", "matched"
    )


def plain_ratio_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documented simpler matcher on lowercased names only."""
    b = Build(spark, folder)
    return matching.plain_ratio_match(b.audience, b.catalog_names)


def match_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches and the first ten misses."""
    return matching.match_report(Build(spark, folder).matches)


def title_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of catalog games whose titles match directly or through a chain."""
    return matching.title_clusters(Build(spark, folder).catalog)


# ----------------------------------------------------------------- star schema


def upsert_dim_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """The game dimension with stream links and flags, written to the warehouse."""
    from gamepulse.plans.loads import load_star
    from gamepulse.sources.warehouse import Warehouse

    tables = load_star(Warehouse.fresh(spark, "star"), Build(spark, folder))
    return tables["dim_games"].select(*star.DIM_COLUMNS)


def load_fact_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot facts, appended once per (category, snapshot time)."""
    from gamepulse.plans.loads import load_star
    from gamepulse.sources.warehouse import Warehouse

    tables = load_star(Warehouse.fresh(spark, "star"), Build(spark, folder))
    return tables["fact_twitch_snapshots"].select(*star.FACT_COLUMNS)


def build_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered build of dimension, facts and metrics; returns the metrics table."""
    from gamepulse.plans.loads import load_star
    from gamepulse.sources.warehouse import Warehouse

    tables = load_star(Warehouse.fresh(spark, "star"), Build(spark, folder))
    return tables["agg_game_metrics"].select(
        "rawg_id", "avg_twitch_viewers", "max_twitch_viewers", "twitch_snapshot_count",
        "reddit_mention_count", "avg_reddit_sentiment", "total_reddit_engagement", "traction_score",
    )


def top_by_traction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: the 20 games with the most traction, with audience, rating and flags."""
    b = Build(spark, folder)
    return reports.top_by_traction(b.metrics, b.dim, 20)


def popularity_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum viewers and rank by mean viewers for every game, written into the metrics table."""
    from gamepulse.plans.loads import load_popularity, load_star
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "popularity")
    load_star(wh, Build(spark, folder))
    return load_popularity(wh).select("rawg_id", "min_twitch_viewers", "popularity_rank")


def warehouse_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nine headline numbers over the dimension and both fact tables."""
    b = Build(spark, folder)
    return star.warehouse_summary(b.dim, b.facts, b.post_facts)


def upsert_fact_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Post facts with their stored sentiment score, written to the warehouse."""
    from gamepulse.sources.warehouse import Warehouse

    facts = Warehouse.fresh(spark, "post-facts").write("fact_reddit_posts", Build(spark, folder).post_facts)
    return facts.select(*star.POST_FACT_COLUMNS)


# ----------------------------------------------------------------------- posts


def ingest_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Post staging table, upserted from the cleaned rows, written to the warehouse."""
    from gamepulse.plans.loads import load_posts
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "posts")
    return load_posts(wh, Landed(spark, folder).post_rows).select(*posts.POST_COLUMNS)


def post_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Post rows that cannot be loaded, with the reason, written to a quarantine table."""
    from gamepulse.plans.loads import quarantine_posts
    from gamepulse.sources.warehouse import Warehouse

    return quarantine_posts(Warehouse.fresh(spark, "rejects"), Landed(spark, folder).post_rows)


def ingest_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comment staging table, upserted and written to the warehouse."""
    from gamepulse.plans.loads import load_comments
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "comments")
    return load_comments(wh, Landed(spark, folder).comment_rows).select(*posts.COMMENT_COLUMNS)


def posts_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the staged posts."""
    return posts.posts_summary(posts.posts_table(Landed(spark, folder).post_rows))


# ------------------------------------------------------------------- sentiment


def _comment_docs(land: Landed) -> DataFrame:
    rows = land.comment_rows
    return rows.select("file_name", "record_no", sentiment.comment_text(rows).alias("_text"))


def token_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-token lexicon scores of every comment text."""
    land = Landed(spark, folder)
    return sentiment.token_scores(_comment_docs(land), ["file_name", "record_no"], "_text", land.lexicon_words)


def score_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compound and shares of every comment text."""
    land = Landed(spark, folder)
    return sentiment.score_texts(_comment_docs(land), ["file_name", "record_no"], "_text", land.lexicon_words)


def score_and_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comment scores with their three-way label."""
    return sentiment.score_and_label(score_sentiment_job(spark, folder))


def score_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every titled post; the stored score is written back to staging."""
    from gamepulse.plans.loads import load_post_scores
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "scores")
    b = Build(spark, folder)
    return load_post_scores(wh, b.posts, b.landed.lexicon_words)


def explain_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readable sentiment explanation per post."""
    b = Build(spark, folder)
    return sentiment.explain_sentiment(b.posts, b.landed.lexicon_words)


def post_sentiment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and buckets of the stored post scores."""
    return sentiment.post_sentiment_summary(Build(spark, folder).post_scores)


def comment_sentiment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and label counts of the staged comments."""
    return sentiment.comment_sentiment_summary(Build(spark, folder).comments)


def label_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each label among scored posts."""
    return sentiment.label_distribution(Build(spark, folder).post_scores)


# -------------------------------------------------------------------- mentions


def catalog_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every (post, game) pair where the game's name occurs in the post."""
    return Build(spark, folder).mentions


def keyword_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the catalog names it contains, in keyword-list order."""
    b = Build(spark, folder)
    return mentions.keyword_mentions(b.posts, mentions.catalog_keywords(b.catalog))


def mentioned_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the sorted names of the games it mentions, written into the post facts."""
    from gamepulse.plans.loads import load_mentioned_games
    from gamepulse.sources.warehouse import Warehouse, stored

    b = Build(spark, folder)
    wh = Warehouse.fresh(spark, "mentions")
    wh.write("fact_reddit_posts", b.post_facts)
    lists = stored(mentions.mentioned_games(b.posts, b.name_mentions, b.named_games), "mentioned-games")
    load_mentioned_games(wh, lists)
    return lists


def mention_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per game: mentioning posts, their mean sentiment and engagement."""
    b = Build(spark, folder)
    return mentions.mention_metrics(b.catalog, b.name_mentions, b.named_games, b.posts, b.post_scores)


def weighted_traction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documented weighted traction score per game."""
    b = Build(spark, folder)
    m = mentions.mention_metrics(b.catalog, b.name_mentions, b.named_games, b.posts, b.post_scores)
    return star.weighted_traction(b.metrics, b.dim, m)


# --------------------------------------------------------------------- reports


def kpi_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline cards."""
    b = Build(spark, folder)
    return reports.kpi_cards(b.dim, b.facts, sentiment.label_distribution(b.post_scores))


def top_by_viewers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten games with the most summed viewers."""
    b = Build(spark, folder)
    return reports.top_by_viewers(b.facts, b.dim)


def rating_vs_viewers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of rating and Metacritic with mean viewers."""
    b = Build(spark, folder)
    return reports.rating_vs_viewers(b.metrics, b.dim)


def market_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live-service against other games, overall and in the top ten."""
    b = Build(spark, folder)
    return reports.market_mix(b.dim, reports.top_by_viewers(b.facts, b.dim))


def scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every game's catalog facts and audience metrics."""
    b = Build(spark, folder)
    return reports.scorecard(b.metrics, b.dim)


def genre_traction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: games, games with an audience, mean traction."""
    b = Build(spark, folder)
    bridge = cat.genre_bridge(b.catalog, b.landed.lookup_lists)
    return reports.genre_traction(bridge, b.metrics)


# ----------------------------------------------------------- sketches, ML


def approx_viewer_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of viewers per category."""
    from gamepulse.operators.sketches import viewer_quantiles

    return viewer_quantiles(Landed(spark, folder).stream_pages)


def approx_unique_streamers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct streamers per category."""
    from gamepulse.operators.sketches import unique_streamers

    return unique_streamers(Landed(spark, folder).stream_pages)


def approx_title_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fast fuzzy matching of category names to catalog titles at threshold 80."""
    land = Landed(spark, folder)
    catalog_names = land.game_pages.select(F.col("id").alias("rawg_id"), "name").where(
        F.col("name").isNotNull()
    ).distinct()
    return matching.approx_title_candidates(land.category_pages.select("name"), catalog_names)


def _saved_model(spark: SparkSession, comments: DataFrame):
    """The stored comment classifier of these rows, or None, and where it belongs."""
    from pyspark.ml import PipelineModel

    from gamepulse.operators import classifier
    from gamepulse.sources.warehouse import ensure_checkpoint_dir, path_exists

    path = classifier.model_path(comments, f"{ensure_checkpoint_dir(spark)}/gamepulse")
    return (PipelineModel.load(path) if path_exists(spark, path) else None), path


def _train_and_save(spark: SparkSession, comments: DataFrame, path: str):
    from gamepulse.operators import classifier
    from gamepulse.sources.warehouse import publish

    model, report = classifier.train(posts.clean_comments(comments))
    publish(spark, path, lambda draft: model.write().save(draft))
    return model, report


def train_comment_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the comment sentiment classifier; report its held-out quality per class."""
    comments = Landed(spark, folder).comment_rows
    _, path = _saved_model(spark, comments)
    return _train_and_save(spark, comments, path)[1]


def predict_post_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label every staged post with the saved comment classifier, trained first where there is none."""
    from gamepulse.operators import classifier

    b = Build(spark, folder)
    model, path = _saved_model(spark, b.landed.comment_rows)
    model = model or _train_and_save(spark, b.landed.comment_rows, path)[0]
    docs = b.posts.select("post_id", mentions.mention_text(b.posts).alias("text"))
    return classifier.predict(model, docs)


def lexicon_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the labelled comments with their labels and their lexicon valence."""
    from gamepulse.operators.classifier import labelled_examples
    from gamepulse.operators.lexicon import lexicon_audit

    land = Landed(spark, folder)
    return lexicon_audit(labelled_examples(posts.clean_comments(land.comment_rows)), land.lexicon_words)


# --------------------------------------------------------------------- trends


def attention_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audience, mentions and sentiment of every game month by month."""
    from gamepulse.operators.trends import attention_trends

    b = Build(spark, folder)
    return attention_trends(b.facts, b.name_mentions, b.named_games, b.posts, b.post_scores)


def launch_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and sentiment about every game in the years before and after its release."""
    from gamepulse.operators.trends import launch_impact

    b = Build(spark, folder)
    return launch_impact(b.catalog, b.name_mentions, b.named_games, b.posts, b.post_scores)


def streamer_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of game categories that share streamers."""
    from gamepulse.operators.overlap import streamer_overlap

    land = Landed(spark, folder)
    return streamer_overlap(aud.exclude_categories(land.category_pages), land.stream_pages)


def load_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed envelope documents, loaded into the four staging tables."""
    from gamepulse.plans.loads import load_envelopes
    from gamepulse.sources.warehouse import Warehouse

    return load_envelopes(Warehouse.fresh(spark, "landed-envelopes"), Landed(spark, folder).envelope_files)


# ------------------------------------------------------- warehouse upkeep


def _staged_warehouse(spark: SparkSession, folder: str, label: str):
    from gamepulse.plans.loads import load_audience, load_catalog, load_comments, load_posts
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, label)
    land = Landed(spark, folder)
    load_catalog(wh, land.game_pages)
    load_audience(wh, land.category_pages, land.stream_pages)
    load_posts(wh, land.post_rows)
    load_comments(wh, land.comment_rows)
    return wh


def table_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four staging tables after loading the landed files."""
    from gamepulse.plans.loads import table_counts
    from gamepulse.schemas import STAGING_TABLES

    return table_counts(_staged_warehouse(spark, folder, "counts"), list(STAGING_TABLES))


def clear_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four staging tables, then empty them in place."""
    from gamepulse.plans.loads import clear_staging
    from gamepulse.schemas import STAGING_TABLES

    return clear_staging(_staged_warehouse(spark, folder, "clear"), list(STAGING_TABLES))


def check_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that break a not-null or length rule, written to a violations table."""
    from gamepulse.plans.loads import load_checked
    from gamepulse.sources.warehouse import Warehouse

    land = Landed(spark, folder)
    staged = {
        "stg_rawg": cat.stage_catalog(land.game_pages),
        "stg_twitch": aud.audience_rows(land.category_pages, land.stream_pages),
        "stg_reddit": posts.clean_posts(land.post_rows),
        "stg_reddit_comments": posts.clean_comments(land.comment_rows),
    }
    return load_checked(Warehouse.fresh(spark, "checks"), staged)


def quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null rates, duplicates, repeated keys and orphan stream rows of the landed tables."""
    from gamepulse.operators.quality import quality_profile

    land = Landed(spark, folder)
    tables = {
        "game_pages": land.game_pages,
        "category_pages": land.category_pages,
        "stream_pages": land.stream_pages,
        "post_rows": land.post_rows,
        "comment_rows": land.comment_rows,
    }
    keys = {"game_pages": ["id"], "stream_pages": ["snapshot_id", "id"], "post_rows": ["id"]}
    return quality_profile(tables, keys, land.stream_pages, land.category_pages)


def quality_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five data-quality checks over a fresh star-schema build."""
    from gamepulse.operators.quality import enforce_gate, quality_gate
    from gamepulse.plans.loads import load_post_scores, load_posts, load_star
    from gamepulse.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "gate")
    b = Build(spark, folder)
    tables = load_star(wh, b)
    staged = load_posts(wh, b.landed.post_rows)
    load_post_scores(wh, staged, b.landed.lexicon_words)
    report = quality_gate(
        tables["dim_games"], tables["fact_twitch_snapshots"], tables["fact_reddit_posts"],
        wh.read("stg_reddit"), tables["agg_game_metrics"],
    )
    enforce_gate(report)
    return report


def weekly_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole weekly run from landed files to the one-row run report."""
    from gamepulse.plans.weekly import weekly_refresh
    from gamepulse.sources.warehouse import Warehouse

    return weekly_refresh(Warehouse.fresh(spark, "weekly"), folder)


def write_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged record sets as envelope JSON and read them back; one row per set."""
    from gamepulse.plans.weekly import envelope_round_trip

    return envelope_round_trip(spark, folder)


# ------------------------------------------------------------------ streams


def audience_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audience rows ingested as a stream of landed page files."""
    from gamepulse.sources.warehouse import Warehouse
    from gamepulse.streaming.audience import AudienceStream

    wh = Warehouse.fresh(spark, "audience-stream")
    stream = AudienceStream(
        spark, wh.root, folder, folder, "category_pages.parquet", "stream_pages.parquet"
    )
    stream.run_available(f"{wh.root}/_checkpoint")
    return stream.audience()


def post_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The post staging table kept current from a stream of landed post files."""
    from gamepulse.sources.warehouse import Warehouse
    from gamepulse.streaming.posts import PostStream

    wh = Warehouse.fresh(spark, "post-stream")
    stream = PostStream(spark, wh, folder, "post_rows.parquet")
    stream.run_available(f"{wh.root}/_checkpoint")
    return stream.table()


def snapshot_fact_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot facts appended from the audience stream joined to the game dimension."""
    from gamepulse.sources.warehouse import Warehouse
    from gamepulse.streaming.audience import AudienceStream

    wh = Warehouse.fresh(spark, "fact-stream")
    dim = wh.write("dim_games", Build(spark, folder).keyed_dim)
    stream = AudienceStream(
        spark, wh.root, folder, folder, "category_pages.parquet", "stream_pages.parquet", dim=dim
    )
    stream.run_available(f"{wh.root}/_checkpoint")
    return stream.facts()
