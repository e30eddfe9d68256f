"""Each job equals its DuckDB statement on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from gamepulse.plans import duckdb_sql as S
from gamepulse.plans import jobs
from helpers import compare

# (job, statement, run on the odd tables too)
PAIRS = [
    (jobs.ingest_catalog_job, S.CATALOG_STAGING, True),
    (jobs.filter_catalog_job, S.CATALOG_FILTER, True),
    (jobs.top_catalog_job, S.CATALOG_TOP, True),
    (jobs.read_lookup_pages_job, S.LOOKUP_TABLE, True),
    (jobs.exclude_categories_job, S.GAME_CATEGORIES, True),
    (jobs.rollup_streams_job, S.STREAM_ROLLUP, True),
    (jobs.streams_per_game_job, S.FIRST_STREAMS, True),
    (jobs.ingest_audience_job, S.AUDIENCE_ROWS, True),
    (jobs.search_categories_job, S.CATEGORY_SEARCH, True),
    (jobs.normalize_titles_job, S.TITLE_FORMS, True),
    (jobs.post_rejects_job, S.POST_QUARANTINE, True),
    (jobs.ingest_posts_job, S.POST_STAGING, True),
    (jobs.ingest_comments_job, S.COMMENT_STAGING, True),
    (jobs.posts_summary_job, S.POST_STATISTICS, True),
    (jobs.comment_sentiment_summary_job, S.COMMENT_LABEL_SUMMARY, True),
    (jobs.token_sentiment_job, S.TOKEN_SCORES, True),
    (jobs.score_sentiment_job, S.TEXT_SCORES, True),
    (jobs.score_and_label_job, S.LABELLED_TEXT_SCORES, True),
    (jobs.score_posts_job, S.POST_SCORES, True),
    (jobs.explain_sentiment_job, S.EXPLAINED_POSTS, True),
    (jobs.post_sentiment_summary_job, S.POST_SCORE_SUMMARY, True),
    (jobs.label_distribution_job, S.POST_LABEL_SHARES, True),
    (jobs.catalog_mentions_job, S.POST_CATALOG_MENTIONS, True),
    (jobs.keyword_mentions_job, S.POST_KEYWORDS, True),
    (jobs.mentioned_games_job, S.POST_GAME_LISTS, True),
    (jobs.mention_metrics_job, S.GAME_MENTION_METRICS, True),
    (jobs.streamer_overlap_job, S.STREAMER_PAIRS, True),
    (jobs.lexicon_audit_job, S.WORD_LABELS, True),
    (jobs.load_envelopes_job, S.ENVELOPE_RECORDS, True),
    (jobs.quality_profile_job, S.QUALITY_PROFILE, True),
    (jobs.check_constraints_job, S.CONSTRAINT_VIOLATIONS, True),
    (jobs.table_counts_job, S.TABLE_COUNTS, False),
    (jobs.clear_staging_job, S.STAGING_CLEARED, False),
    (jobs.audience_stream_job, S.AUDIENCE_ROWS, False),
    (jobs.post_stream_job, S.POST_STAGING, False),
    # These statements compute LCS with a recursive query: small tables only.
    (jobs.fuzzy_best_match_job, S.FUZZY_BEST, False),
    (jobs.match_titles_job, S.TITLE_MATCHES, False),
    (jobs.plain_ratio_match_job, S.PLAIN_TITLE_MATCHES, False),
    (jobs.match_report_job, S.MATCH_REVIEW, False),
    (jobs.lookup_games_job, S.MATCHED_GAME_RECORDS, False),
    (jobs.build_star_schema_job, S.GAME_METRICS, False),
    (jobs.top_by_traction_job, S.TOP_TRACTION, False),
    (jobs.popularity_rank_job, S.POPULARITY, False),
    (jobs.top_by_viewers_job, S.TOP_VIEWERS, False),
    (jobs.market_mix_job, S.MARKET_MIX, False),
    (jobs.rating_vs_viewers_job, S.RATING_CORRELATION, False),
    (jobs.scorecard_job, S.GAME_SCORECARD, False),
    (jobs.kpi_cards_job, S.HEADLINE_CARDS, False),
    (jobs.genre_traction_job, S.GENRE_TRACTION, False),
]


@pytest.mark.parametrize("job,sql,odd", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_small_tables(spark, small_dir, job, sql, odd):
    problems = compare(job(spark, small_dir), small_dir, sql, tol=1e-6)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize(
    "job,sql", [(j, s) for j, s, o in PAIRS if o], ids=[p[0].__name__ for p in PAIRS if p[2]]
)
def test_odd_tables(spark, odd_dir, job, sql):
    problems = compare(job(spark, odd_dir), odd_dir, sql, tol=1e-6)
    assert not problems, "\n".join(problems)
