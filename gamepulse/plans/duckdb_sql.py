"""DuckDB SQL that states what the jobs return, for checking the Spark results.

Each constant is a complete query over the landed tables registered as views
under their own names (game_pages, category_pages, ...). The statements are
written for clarity, not speed: windows over whole tables, plain theta joins.
They are used by the tests, which compare them with the Spark jobs on small
inputs.
"""

from __future__ import annotations

import string

from gamepulse.functions.text import NON_GAME_CATEGORIES, ROMAN_NUMERALS, TITLE_STOP_WORDS

# White space as Python's str.split/str.strip understand it.
_WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"
_PUNCT = "[" + "".join("\\" + ch for ch in string.punctuation) + "]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_q('^' + _WS + '+|' + _WS + '+$')}, '', 'g')"


def _lenient_int(expr: str) -> str:
    t = _trim(expr)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, {_q(_NUMBER)}) "
        f"THEN try_cast(trunc(try_cast({t} AS DOUBLE)) AS INTEGER) END, 0)"
    )


def _is_inf(expr: str) -> str:
    return f"coalesce(regexp_full_match({_trim(expr)}, '(?i)[+-]?(inf|infinity)'), false)"


def _epoch(expr: str) -> str:
    t = _trim(expr)
    d = f"try_cast({t} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({t}, {_q(_NUMBER)}) AND abs({d}) < 253402300800 "
        f"THEN make_timestamp(CAST(round({d} * 1000000) AS BIGINT)) END"
    )


_DENY = ", ".join(_q(n) for n in NON_GAME_CATEGORIES)
_GAME_CATEGORY = f"lower({_trim('name')}) NOT IN ({_DENY})"

CATALOG_STAGING = f"""
WITH r AS (SELECT DISTINCT * FROM game_pages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, position DESC) AS rn,
         min(fetched_at) OVER (PARTITION BY id) AS first_fetch
  FROM r)
SELECT id AS rawg_id, name, slug,
  CASE WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(released AS DATE) END AS released,
  CAST(rating AS DECIMAL(3,2)) AS rating, metacritic, playtime,
  coalesce(genres, '[]') AS genres, coalesce(tags, '[]') AS tags, coalesce(platforms, '[]') AS platforms,
  first_fetch AS created_at, fetched_at AS loaded_at
FROM ranked WHERE rn = 1
"""

LATEST_FETCH_DATE = "(SELECT CAST(max(fetched_at) AS DATE) FROM game_pages)"

CATALOG_FILTER = f"""
WITH c AS ({CATALOG_STAGING})
SELECT rawg_id, name, released, metacritic FROM c
WHERE released BETWEEN DATE '2019-01-01' AND {LATEST_FETCH_DATE}
  AND metacritic BETWEEN 70 AND 100
  AND len(list_filter(CAST(try_cast(json(genres) AS JSON[]) AS JSON[]),
                      lambda g: json_extract_string(g, '$.slug') IN ('action', 'rpg'))) > 0
"""

CATALOG_TOP = f"""
WITH c AS ({CATALOG_STAGING})
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, rawg_id) AS INTEGER) AS rank,
       rawg_id, name, rating, released
FROM c WHERE released BETWEEN DATE '2019-01-01' AND {LATEST_FETCH_DATE}
QUALIFY rank <= 400
"""

LOOKUP_TABLE = """
SELECT DISTINCT kind, id, name, slug FROM lookup_lists
"""

GAME_CATEGORIES = f"""
SELECT DISTINCT snapshot_id, page, position, id, name FROM category_pages WHERE {_GAME_CATEGORY}
"""

_UNIQUE_STREAMS = """
u AS (
  SELECT * FROM (
    SELECT snapshot_id, game_id, id, page, position, user_login, viewer_count,
           row_number() OVER (PARTITION BY snapshot_id, game_id, id ORDER BY page, position) AS rn
    FROM stream_pages) WHERE rn = 1),
k AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, game_id ORDER BY page, position, id) AS rk FROM u)
"""

STREAM_ROLLUP = f"""
WITH {_UNIQUE_STREAMS}
SELECT snapshot_id, game_id,
  CAST(coalesce(sum(CASE WHEN rk <= 100 THEN coalesce(viewer_count, 0) ELSE 0 END), 0) AS BIGINT) AS viewers,
  CAST(count(*) FILTER (WHERE rk <= 100) AS INTEGER) AS streams,
  CAST(count(*) AS BIGINT) AS all_streams
FROM k GROUP BY snapshot_id, game_id
"""

FIRST_STREAMS = f"""
WITH {_UNIQUE_STREAMS}
SELECT snapshot_id, game_id, CAST(rk AS INTEGER) AS stream_rank, id AS stream_id, user_login, viewer_count
FROM k WHERE rk <= 100
"""

AUDIENCE_ROWS = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, id ORDER BY page, position) AS rn FROM category_pages),
f AS (SELECT * FROM c WHERE rn = 1 AND {_GAME_CATEGORY}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY page, position) AS rank_position FROM f),
top AS (SELECT * FROM ranked WHERE rank_position <= 100),
roll AS ({STREAM_ROLLUP})
SELECT t.snapshot_id, t.id AS twitch_game_id, t.name,
  replace(replace(coalesce(t.box_art_url, ''), '{{width}}', '285'), '{{height}}', '380') AS box_art_url,
  CAST(coalesce(r.viewers, 0) AS BIGINT) AS viewer_count,
  CAST(coalesce(r.streams, 0) AS INTEGER) AS stream_count,
  CAST(t.rank_position AS INTEGER) AS rank_position, t.snapshot_time
FROM top t LEFT JOIN roll r ON r.snapshot_id = t.snapshot_id AND r.game_id = t.id
"""

CATEGORY_SEARCH = """
WITH d AS (SELECT DISTINCT id, name FROM category_pages WHERE contains(lower(name), 'legends'))
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position, id, name FROM d
QUALIFY position <= 100
"""

_NUMERAL_CASE = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in ROMAN_NUMERALS.items())
_STOP = "[" + ", ".join(_q(w) for w in TITLE_STOP_WORDS) + "]"


def _title_tokens(expr: str) -> str:
    toks = (
        f"list_transform(regexp_extract_all(lower(coalesce({expr}, '')), '[\\pL\\pN_]+'), "
        f"lambda x: CASE x {_NUMERAL_CASE} ELSE x END)"
    )
    return f"(CASE WHEN len({toks}) > 1 THEN list_filter({toks}, lambda x: NOT list_contains({_STOP}, x)) ELSE {toks} END)"


def title_form(expr: str) -> str:
    """The comparison form of a title, in DuckDB SQL."""
    return f"array_to_string({_title_tokens(expr)}, ' ')"


def sorted_title_form(expr: str) -> str:
    """The comparison form with tokens sorted, in DuckDB SQL."""
    return f"array_to_string(list_sort({_title_tokens(expr)}), ' ')"


TITLE_FORMS = f"""
WITH n AS (SELECT name FROM game_pages WHERE name IS NOT NULL
           UNION SELECT name FROM category_pages WHERE name IS NOT NULL)
SELECT name, {title_form('name')} AS normalized FROM n
"""

POST_QUARANTINE = f"""
SELECT file_name, line_no,
  CASE WHEN body IS NULL THEN 'short_row' ELSE 'infinite_number' END AS reason,
  score AS raw_score, comms_num AS raw_comms
FROM post_rows
WHERE body IS NULL OR {_is_inf('score')} OR {_is_inf('comms_num')}
"""

POST_STAGING = f"""
WITH ok AS (
  SELECT * FROM post_rows
  WHERE body IS NOT NULL AND NOT {_is_inf('score')} AND NOT {_is_inf('comms_num')}),
c AS (
  SELECT {_trim('id')} AS post_id, {_trim('title')} AS title, {_trim('body')} AS selftext,
         {_lenient_int('score')} AS score, {_lenient_int('comms_num')} AS num_comments,
         {_epoch('created')} AS created_utc, url, file_name, line_no
  FROM ok),
f AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY file_name, line_no) AS rf,
            row_number() OVER (PARTITION BY post_id ORDER BY file_name DESC, line_no DESC) AS rl
  FROM c)
SELECT a.post_id, 'gaming' AS subreddit, a.title, a.selftext, b.score, b.num_comments,
       a.created_utc, a.url, 'kaggle_gaming' AS data_source
FROM f a JOIN f b ON a.post_id = b.post_id AND a.rf = 1 AND b.rl = 1
"""

COMMENT_STAGING = f"""
WITH c AS (
  SELECT file_name, record_no, 'kaggle_sentiment_' || CAST(record_no AS VARCHAR) AS comment_id,
         coalesce({_trim("coalesce(nullif(comment, ''), nullif(text, ''))")}, '') AS text,
         lower({_trim("coalesce(nullif(sentiment, ''), 'unknown')")}) AS label
  FROM comment_rows),
f AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY file_name, record_no) AS rf,
            row_number() OVER (PARTITION BY comment_id ORDER BY file_name DESC, record_no DESC) AS rl
  FROM c)
SELECT a.comment_id, 'gaming' AS subreddit, a.text, b.label AS sentiment_label,
  CAST(CASE b.label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS DECIMAL(4,3)) AS sentiment_score,
  'kaggle_sentiment' AS data_source
FROM f a JOIN f b ON a.comment_id = b.comment_id AND a.rf = 1 AND b.rl = 1
"""

POST_STATISTICS = f"""
WITH p AS ({POST_STAGING})
SELECT CAST(count(*) AS BIGINT) AS count,
  CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
  coalesce(avg(nullif(score, 0)), 0) AS avg_score,
  CAST(coalesce(max(nullif(score, 0)), 0) AS BIGINT) AS max_score,
  CAST(coalesce(sum(num_comments), 0) AS BIGINT) AS total_comments,
  coalesce(avg(nullif(num_comments, 0)), 0) AS avg_comments,
  min(created_utc) AS earliest, max(created_utc) AS latest
FROM p
"""

COMMENT_LABEL_SUMMARY = f"""
WITH c AS ({COMMENT_STAGING})
SELECT CAST(count(*) AS BIGINT) AS total,
  coalesce(avg(CAST(sentiment_score AS DOUBLE)), 0) AS avg_score,
  CAST(count(*) FILTER (WHERE sentiment_label = 'positive') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE sentiment_label = 'negative') AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE sentiment_label = 'neutral') AS BIGINT) AS neutral
FROM c
"""

TABLE_COUNTS = f"""
SELECT 'stg_rawg' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({CATALOG_STAGING})
UNION ALL SELECT 'stg_twitch', CAST(count(*) AS BIGINT) FROM ({AUDIENCE_ROWS})
UNION ALL SELECT 'stg_reddit', CAST(count(*) AS BIGINT) FROM ({POST_STAGING})
UNION ALL SELECT 'stg_reddit_comments', CAST(count(*) AS BIGINT) FROM ({COMMENT_STAGING})
"""

STAGING_CLEARED = f"""
SELECT table_name, row_count AS rows_before, CAST(0 AS BIGINT) AS rows_after FROM ({TABLE_COUNTS})
"""


def _token_scores(docs: str, keys: list[str]) -> str:
    """Token scores of ``docs`` (keys..., txt) by the lexicon method."""
    k = ", ".join(keys)
    part = ", ".join(f"t.{c}" for c in keys)
    strip = _q("^" + _PUNCT + "+|" + _PUNCT + "+$")
    return f"""
d AS ({docs}),
pieces AS (
  SELECT {k}, txt, coalesce(regexp_matches(txt, '\\p{{Ll}}'), false) AS has_lower,
         list_filter(regexp_split_to_array(txt, {_q(_WS + '+')}), lambda x: x <> '') AS toks
  FROM d WHERE txt IS NOT NULL),
raw AS (
  SELECT {k}, has_lower, unnest(toks) AS piece, unnest(range(0, len(toks))) AS raw_no FROM pieces),
r1 AS (
  SELECT raw.*, l1.kind AS kind1, l1.valence AS val1,
    CASE WHEN l1.token IS NOT NULL THEN raw.piece ELSE regexp_replace(raw.piece, {strip}, '', 'g') END AS token
  FROM raw LEFT JOIN lexicon_words l1 ON l1.token = lower(raw.piece)),
t AS (
  SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY raw_no) - 1 AS token_no
  FROM r1 WHERE kind1 IS NOT NULL OR token <> ''),
l AS (
  SELECT {part}, t.token_no, t.token, t.has_lower,
    CASE WHEN t.kind1 IS NOT NULL THEN t.kind1 ELSE l2.kind END AS kind,
    CASE WHEN t.kind1 IS NOT NULL THEN t.val1 ELSE l2.valence END AS val,
    lower(t.token) = 'but' AS is_but
  FROM t LEFT JOIN lexicon_words l2 ON l2.token = lower(t.token)),
w AS (
  SELECT *,
    lag(kind, 1) OVER o AS k1, lag(kind, 2) OVER o AS k2, lag(kind, 3) OVER o AS k3,
    lag(val, 1) OVER o AS v1, lag(val, 2) OVER o AS v2, lag(val, 3) OVER o AS v3,
    min(CASE WHEN is_but THEN token_no END) OVER (PARTITION BY {k}) AS but_at
  FROM l WINDOW o AS (PARTITION BY {k} ORDER BY token_no)),
s0 AS (
  SELECT *, CASE WHEN regexp_matches(token, '\\p{{Lu}}') AND NOT regexp_matches(token, '\\p{{Ll}}') AND has_lower
                 THEN val + CASE WHEN val < 0 THEN -0.733 ELSE 0.733 END ELSE val END AS a0 FROM w),
s1 AS (SELECT *, CASE WHEN k1 IN ('booster', 'dampener') THEN a0 + CASE WHEN a0 < 0 THEN -v1 ELSE v1 END ELSE a0 END AS a1 FROM s0),
s2 AS (SELECT *, CASE WHEN k2 IN ('booster', 'dampener') THEN a1 + CASE WHEN a1 < 0 THEN -v2 * 0.95 ELSE v2 * 0.95 END ELSE a1 END AS a2 FROM s1),
s3 AS (SELECT *, CASE WHEN k3 IN ('booster', 'dampener') THEN a2 + CASE WHEN a2 < 0 THEN -v3 * 0.9 ELSE v3 * 0.9 END ELSE a2 END AS a3 FROM s2),
s4 AS (SELECT *, CASE WHEN coalesce(CASE WHEN k1 = 'negation' THEN v1 END, CASE WHEN k2 = 'negation' THEN v2 END, CASE WHEN k3 = 'negation' THEN v3 END) IS NOT NULL
                      THEN a3 * coalesce(CASE WHEN k1 = 'negation' THEN v1 END, CASE WHEN k2 = 'negation' THEN v2 END, CASE WHEN k3 = 'negation' THEN v3 END)
                      ELSE a3 END AS a4 FROM s3),
tok AS (
  SELECT {k}, CAST(token_no AS INTEGER) AS token_no, token,
    CAST(CASE WHEN kind = 'valence' THEN
      CASE WHEN but_at IS NOT NULL AND token_no < but_at THEN a4 * 0.5
           WHEN but_at IS NOT NULL AND token_no > but_at THEN a4 * 1.5 ELSE a4 END
    ELSE 0.0 END AS DOUBLE) AS score
  FROM s4)"""


def _text_scores(docs: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in keys)
    sel = ", ".join(f"a.{c}" for c in keys)
    return f"""{_token_scores(docs, keys)},
sums AS (
  SELECT {k}, sum(score) AS s, sum(CASE WHEN score > 0 THEN score + 1 END) AS p,
         sum(CASE WHEN score < 0 THEN 1 - score END) AS n, count(*) FILTER (WHERE score = 0) AS z
  FROM tok GROUP BY {k}),
j AS (
  SELECT {sel}, coalesce(b.s, 0) AS s, coalesce(b.p, 0) AS p, coalesce(b.n, 0) AS n, coalesce(b.z, 0) AS z,
    least(length(coalesce(a.txt, '')) - length(replace(coalesce(a.txt, ''), '!', '')), 4) AS bangs
  FROM d a LEFT JOIN sums b ON {on}),
e AS (
  SELECT *, CASE WHEN s > 0 THEN s + bangs * 0.292 WHEN s < 0 THEN s - bangs * 0.292 ELSE s END AS sb,
         p + n + z AS tt FROM j),
scored AS (
  SELECT {k},
    CASE WHEN tt <= 0 THEN 0.0 ELSE round(sb / sqrt(sb * sb + 15), 4) END AS compound,
    CASE WHEN tt <= 0 THEN 0.0 ELSE round(p / tt, 3) END AS pos,
    CASE WHEN tt <= 0 THEN 0.0 ELSE round(n / tt, 3) END AS neg,
    CASE WHEN tt <= 0 THEN 1.0 ELSE round(z / tt, 3) END AS neu
  FROM e)"""


_COMMENT_DOCS = "SELECT file_name, record_no, coalesce(nullif(comment, ''), nullif(text, '')) AS txt FROM comment_rows"

TOKEN_SCORES = f"""
WITH {_token_scores(_COMMENT_DOCS, ['file_name', 'record_no'])}
SELECT * FROM tok
"""

TEXT_SCORES = f"""
WITH {_text_scores(_COMMENT_DOCS, ['file_name', 'record_no'])}
SELECT file_name, record_no, compound, pos, neg, neu FROM scored
"""


def _label(expr: str) -> str:
    return f"CASE WHEN {expr} >= 0.05 THEN 'positive' WHEN {expr} <= -0.05 THEN 'negative' ELSE 'neutral' END"


LABELLED_TEXT_SCORES = f"""
WITH {_text_scores(_COMMENT_DOCS, ['file_name', 'record_no'])}
SELECT file_name, record_no, compound, pos, neg, neu, {_label('compound')} AS label FROM scored
"""

_POST_DOCS = f"""
SELECT post_id, CASE WHEN selftext <> '' THEN title || ' ' || selftext ELSE title END AS txt
FROM ({POST_STAGING}) WHERE title IS NOT NULL
"""

_POST_SCORES = f"""{_text_scores(_POST_DOCS, ['post_id'])},
ps AS (
  SELECT post_id, compound, CAST(compound AS DECIMAL(4,3)) AS sentiment_score,
         {_label('compound')} AS sentiment_label, pos, neg, neu FROM scored)"""

POST_SCORES = f"""
WITH {_POST_SCORES}
SELECT post_id, compound, sentiment_score, sentiment_label FROM ps
"""

EXPLAINED_POSTS = f"""
WITH {_POST_SCORES}
SELECT ps.post_id,
  CASE WHEN length(d.txt) > 100 THEN substr(d.txt, 1, 100) || '...' ELSE d.txt END AS text,
  ps.compound AS compound_score, ps.sentiment_label AS label,
  ps.pos AS positive_ratio, ps.neg AS negative_ratio, ps.neu AS neutral_ratio,
  CASE WHEN ps.compound >= 0.5 THEN 'Strongly positive' WHEN ps.compound >= 0.05 THEN 'Slightly positive'
       WHEN ps.compound <= -0.5 THEN 'Strongly negative' WHEN ps.compound <= -0.05 THEN 'Slightly negative'
       ELSE 'Neutral' END AS interpretation
FROM ps JOIN d ON d.post_id = ps.post_id
"""

POST_SCORE_SUMMARY = f"""
WITH {_POST_SCORES}
SELECT CAST(count(*) AS BIGINT) AS total,
  coalesce(avg(CAST(sentiment_score AS DOUBLE)), 0) AS avg_score,
  CAST(count(*) FILTER (WHERE sentiment_score >= 0.05) AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE sentiment_score <= -0.05) AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE sentiment_score > -0.05 AND sentiment_score < 0.05) AS BIGINT) AS neutral
FROM ps WHERE sentiment_score IS NOT NULL
"""

POST_LABEL_SHARES = f"""
WITH {_POST_SCORES},
labels(label) AS (VALUES ('positive'), ('negative'), ('neutral')),
tot AS (SELECT count(*) AS n FROM ps)
SELECT labels.label, CAST(count(ps.post_id) AS BIGINT) AS count,
  CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE 100.0 * count(ps.post_id) / (SELECT n FROM tot) END AS percentage
FROM labels LEFT JOIN ps ON ps.sentiment_label = labels.label GROUP BY labels.label
"""

_MENTION_TEXT = "lower(p.title || ' ' || p.selftext)"

POST_CATALOG_MENTIONS = f"""
WITH p AS ({POST_STAGING}), g AS ({CATALOG_STAGING})
SELECT DISTINCT p.post_id, g.rawg_id, g.name, 'exact' AS match_type, 100 AS confidence
FROM p JOIN g ON length(g.name) >= 4 AND contains({_MENTION_TEXT}, lower(g.name))
"""

POST_KEYWORDS = f"""
WITH p AS ({POST_STAGING}),
kw AS (SELECT name, min(rawg_id) AS ord FROM ({CATALOG_STAGING}) WHERE name IS NOT NULL GROUP BY name),
hits AS (SELECT p.post_id, kw.name, kw.ord FROM p JOIN kw ON contains({_MENTION_TEXT}, lower(kw.name)))
SELECT p.post_id, coalesce(list(h.name ORDER BY h.ord) FILTER (WHERE h.name IS NOT NULL), []) AS names
FROM p LEFT JOIN hits h ON h.post_id = p.post_id GROUP BY p.post_id
"""

POST_GAME_LISTS = f"""
WITH p AS ({POST_STAGING}), m AS ({POST_CATALOG_MENTIONS})
SELECT p.post_id, coalesce(list(DISTINCT m.name ORDER BY m.name) FILTER (WHERE m.name IS NOT NULL), []) AS mentioned_games
FROM p LEFT JOIN m ON m.post_id = p.post_id GROUP BY p.post_id
"""

GAME_MENTION_METRICS = f"""
WITH {_POST_SCORES},
p AS ({POST_STAGING}), g AS ({CATALOG_STAGING}), m AS ({POST_CATALOG_MENTIONS}),
per AS (
  SELECT m.rawg_id, count(*) AS mention_count,
    sum(CAST(ps.sentiment_score * 1000 AS BIGINT)) AS units, count(ps.sentiment_score) AS scored,
    sum(CAST(p.score AS BIGINT) + CAST(p.num_comments AS BIGINT)) AS engagement
  FROM m JOIN p ON p.post_id = m.post_id LEFT JOIN ps ON ps.post_id = m.post_id GROUP BY m.rawg_id)
SELECT g.rawg_id, CAST(coalesce(per.mention_count, 0) AS BIGINT) AS mention_count,
  CAST(CASE WHEN coalesce(per.scored, 0) = 0 THEN 0
       ELSE sign(per.units) * floor((2 * abs(per.units) + per.scored) / (2 * per.scored)) / 1000 END AS DECIMAL(4,3)) AS avg_sentiment,
  CAST(coalesce(per.engagement, 0) AS BIGINT) AS total_engagement
FROM g LEFT JOIN per ON per.rawg_id = g.rawg_id
"""


def _lcs_pairs(pairs: str) -> str:
    """LCS length of each (a, b) row of ``pairs`` by a recursive row-by-row recurrence.

    Row i of the table holds L(b[1..i], a[1..j]) for j = 0..len(a);
    L(i, j) = max(L(i-1, j), L(i-1, k-1) + 1 for the last k <= j with a[k] = b[i]).
    """
    return f"""
p AS ({pairs}),
pl AS (SELECT a, b, length(a) AS la, length(b) AS lb FROM p),
dp(a, b, i, r) AS (
  SELECT a, b, 0, list_transform(range(0, la + 1), lambda j: 0) FROM pl
  UNION ALL
  SELECT d.a, d.b, d.i + 1,
    list_transform(range(0, q.la + 1), lambda j: CASE WHEN j = 0 THEN 0 ELSE greatest(d.r[j + 1],
      coalesce(list_max(list_transform(
        list_filter(range(1, j + 1), lambda k: substr(d.a, k, 1) = substr(d.b, d.i + 1, 1)),
        lambda k: d.r[k] + 1)), 0)) END)
  FROM dp d JOIN pl q ON q.a = d.a AND q.b = d.b WHERE d.i < q.lb),
lcs AS (
  SELECT q.a, q.b, q.la, q.lb, d.r[q.la + 1] AS l
  FROM pl q JOIN dp d ON d.a = q.a AND d.b = q.b AND d.i = q.lb)"""


def _score_sql(lcs: str, la: str, lb: str) -> str:
    return f"CASE WHEN {la} > 0 AND {lb} > 0 THEN 200.0 * {lcs} / ({la} + {lb}) ELSE 0.0 END"


def _best_match(probes: str, probe_key, cands: str, threshold: float, cand_key=None) -> str:
    """Best candidate per probe row; ``probes`` has (pk..., pname), ``cands`` (cid, cname)."""
    cand_key = cand_key or probe_key
    return f"""
pr AS (SELECT *, {probe_key('pname')} AS ps FROM ({probes})),
ca AS (SELECT *, {cand_key('cname')} AS cs FROM ({cands})),
{_lcs_pairs('SELECT DISTINCT pr.ps AS a, ca.cs AS b FROM pr, ca')},
sc AS (
  SELECT pr.*, ca.cid, ca.cname, {_score_sql('lcs.l', 'lcs.la', 'lcs.lb')} AS score
  FROM pr JOIN ca ON true JOIN lcs ON lcs.a = pr.ps AND lcs.b = ca.cs),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pr_key ORDER BY score DESC, cid) AS rn FROM sc) WHERE rn = 1)"""


FUZZY_BEST = f"""
WITH RECURSIVE {_best_match(
    "SELECT DISTINCT name AS pname, name AS pr_key FROM category_pages WHERE name IS NOT NULL",
    sorted_title_form,
    "SELECT DISTINCT id AS cid, name AS cname FROM game_pages WHERE name IS NOT NULL",
    85.0,
)}
SELECT pr.pname AS category_name, b.cid AS best_id, b.cname AS best_name,
       coalesce(b.score, 0.0) AS score, coalesce(b.score, 0.0) >= 85 AS matched
FROM pr LEFT JOIN best b ON b.pr_key = pr.pr_key
"""


def _matches(probe_key, threshold: float = 80.0) -> str:
    return f"""{_best_match(
        f"SELECT DISTINCT twitch_game_id, name AS pname, twitch_game_id || chr(0) || coalesce(name, '') AS pr_key FROM ({AUDIENCE_ROWS})",
        probe_key,
        f"SELECT DISTINCT rawg_id AS cid, name AS cname FROM ({CATALOG_STAGING}) WHERE name IS NOT NULL",
        threshold,
    )},
mt AS (
  SELECT pr.twitch_game_id, pr.pname AS twitch_name,
    CASE WHEN coalesce(b.score, 0) >= {threshold} THEN b.cid END AS rawg_id,
    CASE WHEN coalesce(b.score, 0) >= {threshold} THEN b.cname END AS rawg_name,
    coalesce(b.score, 0.0) AS match_score, coalesce(b.score, 0.0) >= {threshold} AS matched
  FROM pr LEFT JOIN best b ON b.pr_key = pr.pr_key)"""


def _lower_only(expr: str) -> str:
    return f"lower(coalesce({expr}, ''))"


TITLE_MATCHES = f"""
WITH RECURSIVE {_matches(sorted_title_form)}
SELECT * FROM mt
"""

PLAIN_TITLE_MATCHES = f"""
WITH RECURSIVE {_matches(_lower_only)}
SELECT * FROM mt
"""

MATCH_REVIEW = f"""
WITH RECURSIVE {_matches(sorted_title_form)},
b AS (SELECT 'best' AS section, row_number() OVER (ORDER BY match_score DESC, twitch_game_id, twitch_name) AS position, *
      FROM mt WHERE matched),
m AS (SELECT 'miss' AS section, row_number() OVER (ORDER BY twitch_game_id, twitch_name) AS position, *
      FROM mt WHERE NOT matched)
SELECT section, CAST(position AS INTEGER) AS position, twitch_game_id, twitch_name, rawg_name, match_score
FROM (SELECT * FROM b WHERE position <= 10 UNION ALL SELECT * FROM m WHERE position <= 10)
"""

MATCHED_GAME_RECORDS = f"""
WITH RECURSIVE {_matches(sorted_title_form)}
SELECT rawg_id, name, slug, released, rating, metacritic, playtime, genres, tags, platforms
FROM ({CATALOG_STAGING}) WHERE rawg_id IN (SELECT rawg_id FROM mt WHERE rawg_id IS NOT NULL)
"""

_LIVE = " OR ".join(
    f"contains(lower(tags), {_q(w)})"
    for w in ["multiplayer", "mmo", "online", "battle royale", "free to play", "live service"]
)

_STAR = f"""{_matches(sorted_title_form)},
link AS (
  SELECT rawg_id, twitch_game_id AS twitch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY rawg_id ORDER BY match_score DESC, twitch_game_id) AS rn
    FROM mt WHERE matched) WHERE rn = 1),
dim AS (
  SELECT c.rawg_id, l.twitch_id, c.name, c.slug, c.released AS release_date, c.metacritic AS metacritic_score,
    c.rating, c.playtime AS playtime_hours, contains(lower(c.tags), 'indie') AS is_indie,
    ({_LIVE}) AS is_live_service
  FROM ({CATALOG_STAGING}) c LEFT JOIN link l ON l.rawg_id = c.rawg_id),
facts AS (
  SELECT a.snapshot_id, a.twitch_game_id, d.rawg_id, a.name AS twitch_game_name, a.snapshot_time,
         a.viewer_count, a.stream_count, a.rank_position
  FROM ({AUDIENCE_ROWS}) a LEFT JOIN dim d ON d.twitch_id = a.twitch_game_id),
agg AS (
  SELECT rawg_id, sum(viewer_count) AS s, count(viewer_count) AS n, max(viewer_count) AS mx,
         min(viewer_count) AS mn, count(*) AS rows
  FROM facts WHERE rawg_id IS NOT NULL GROUP BY rawg_id),
met AS (
  SELECT d.rawg_id,
    CAST(CASE WHEN coalesce(g.n, 0) = 0 THEN 0 ELSE floor((200 * g.s + g.n) / (2 * g.n)) / 100 END AS DECIMAL(12,2)) AS avg_twitch_viewers,
    CAST(coalesce(g.mx, 0) AS INTEGER) AS max_twitch_viewers,
    CAST(coalesce(g.mn, 0) AS BIGINT) AS min_twitch_viewers,
    CAST(coalesce(g.rows, 0) AS INTEGER) AS twitch_snapshot_count,
    0 AS reddit_mention_count, CAST(0 AS DECIMAL(4,3)) AS avg_reddit_sentiment, 0 AS total_reddit_engagement,
    CAST(floor((2 * (coalesce(g.s, 0) + greatest(coalesce(g.n, 0), 1) *
           (2000 * coalesce(CAST(round(d.rating * 100) AS BIGINT), 0) + 10000 * coalesce(d.metacritic_score, 0)))
          + 300 * greatest(coalesce(g.n, 0), 1)) / (600 * greatest(coalesce(g.n, 0), 1))) / 100 AS DECIMAL(5,2)) AS traction_score
  FROM dim d LEFT JOIN agg g ON g.rawg_id = d.rawg_id)"""

GAME_METRICS = f"""
WITH RECURSIVE {_STAR}
SELECT rawg_id, avg_twitch_viewers, max_twitch_viewers, twitch_snapshot_count, reddit_mention_count,
       avg_reddit_sentiment, total_reddit_engagement, traction_score FROM met
"""

TOP_TRACTION = f"""
WITH RECURSIVE {_STAR}
SELECT CAST(row_number() OVER (ORDER BY m.traction_score DESC, m.rawg_id) AS INTEGER) AS rank,
  m.rawg_id, d.name, m.traction_score, m.avg_twitch_viewers, m.max_twitch_viewers,
  d.rating, d.metacritic_score, d.is_indie, d.is_live_service
FROM met m JOIN dim d ON d.rawg_id = m.rawg_id
QUALIFY rank <= 20
"""

POPULARITY = f"""
WITH RECURSIVE {_STAR}
SELECT rawg_id, min_twitch_viewers,
  CAST(rank() OVER (ORDER BY avg_twitch_viewers DESC) AS INTEGER) AS popularity_rank
FROM met
"""

_TOP_VIEWERS = """
tv AS (
  SELECT rawg_id, sum(viewer_count) AS total_viewers FROM facts WHERE rawg_id IS NOT NULL GROUP BY rawg_id),
tot AS (SELECT sum(viewer_count) AS t FROM facts WHERE rawg_id IS NOT NULL),
top10 AS (
  SELECT CAST(row_number() OVER (ORDER BY tv.total_viewers DESC, tv.rawg_id) AS INTEGER) AS rank,
    tv.rawg_id, d.name, CAST(tv.total_viewers AS BIGINT) AS total_viewers,
    CASE WHEN d.is_live_service THEN 'Live-Service' ELSE 'Single-Player' END AS game_type,
    CASE WHEN coalesce((SELECT t FROM tot), 0) = 0 THEN 0.0 ELSE 100.0 * tv.total_viewers / (SELECT t FROM tot) END AS share_pct
  FROM tv LEFT JOIN dim d ON d.rawg_id = tv.rawg_id
  QUALIFY rank <= 10)"""

TOP_VIEWERS = f"""
WITH RECURSIVE {_STAR},{_TOP_VIEWERS}
SELECT * FROM top10
"""

MARKET_MIX = f"""
WITH RECURSIVE {_STAR},{_TOP_VIEWERS},
kinds(game_type) AS (VALUES ('Live-Service'), ('Single-Player')),
g AS (SELECT CASE WHEN is_live_service THEN 'Live-Service' ELSE 'Single-Player' END AS game_type, count(*) AS n FROM dim GROUP BY 1),
t AS (SELECT game_type, count(*) AS n FROM top10 GROUP BY 1)
SELECT k.game_type, CAST(coalesce(g.n, 0) AS BIGINT) AS games,
  CASE WHEN (SELECT count(*) FROM dim) = 0 THEN 0.0 ELSE 100.0 * coalesce(g.n, 0) / (SELECT count(*) FROM dim) END AS games_pct,
  CAST(coalesce(t.n, 0) AS BIGINT) AS top10,
  CASE WHEN (SELECT count(*) FROM top10) = 0 THEN 0.0 ELSE 100.0 * coalesce(t.n, 0) / (SELECT count(*) FROM top10) END AS top10_pct
FROM kinds k LEFT JOIN g ON g.game_type = k.game_type LEFT JOIN t ON t.game_type = k.game_type
"""

RATING_CORRELATION = f"""
WITH RECURSIVE {_STAR},
gm AS (SELECT CAST(m.avg_twitch_viewers AS DOUBLE) AS v, CAST(d.rating AS DOUBLE) AS r, CAST(d.metacritic_score AS DOUBLE) AS mc
       FROM met m JOIN dim d ON d.rawg_id = m.rawg_id WHERE m.twitch_snapshot_count > 0)
SELECT
  CASE WHEN count(r) >= 2 AND NOT isnan(corr(v, r)) THEN corr(v, r) END AS rating_r,
  CAST(count(r) AS BIGINT) AS rating_n,
  CASE WHEN count(mc) >= 2 AND NOT isnan(corr(v, mc)) THEN corr(v, mc) END AS metacritic_r,
  CAST(count(mc) AS BIGINT) AS metacritic_n
FROM gm
"""

GAME_SCORECARD = f"""
WITH RECURSIVE {_STAR}
SELECT d.rawg_id, d.name, d.release_date, d.rating, d.metacritic_score, d.is_indie, d.is_live_service,
  m.avg_twitch_viewers, m.max_twitch_viewers, m.twitch_snapshot_count, m.traction_score
FROM dim d JOIN met m ON m.rawg_id = d.rawg_id
"""

HEADLINE_CARDS = f"""
WITH RECURSIVE {_STAR}, {_POST_SCORES},
lab AS (SELECT count(*) AS n, count(*) FILTER (WHERE sentiment_label = 'positive') AS p,
               count(*) FILTER (WHERE sentiment_label = 'negative') AS ng FROM ps)
SELECT CAST((SELECT count(*) FROM dim) AS BIGINT) AS games,
  CAST(coalesce((SELECT sum(viewer_count) FROM facts WHERE rawg_id IS NOT NULL), 0) AS BIGINT) AS total_viewers,
  CASE WHEN lab.n = 0 THEN 0.0 ELSE 100.0 * lab.p / lab.n END AS positive_pct,
  CASE WHEN lab.n = 0 THEN 0.0 ELSE 100.0 * lab.ng / lab.n END AS negative_pct
FROM lab
"""


def _profile_sql() -> str:
    from gamepulse import schemas

    keys = {"game_pages": ["id"], "stream_pages": ["snapshot_id", "id"], "post_rows": ["id"]}
    parts = []
    for table in ["game_pages", "category_pages", "stream_pages", "post_rows", "comment_rows"]:
        cols = schemas.LANDED[table].fieldNames()
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, 'null_rate' AS metric, '{c}' AS column_name, "
                f"CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / count(*) END AS value FROM {table}"
            )
        parts.append(f"SELECT '{table}', 'rows', '*', CAST(count(*) AS DOUBLE) FROM {table}")
        parts.append(
            f"SELECT '{table}', 'duplicate_rows', '*', CAST((SELECT count(*) FROM {table}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS DOUBLE)"
        )
        if table in keys:
            k = ", ".join(keys[table])
            parts.append(
                f"SELECT '{table}', 'repeated_keys', '{','.join(keys[table])}', CAST(count(*) AS DOUBLE) FROM "
                f"(SELECT {k} FROM {table} GROUP BY {k} HAVING count(*) > 1)"
            )
    parts.append(
        "SELECT 'stream_pages', 'orphan_rows', '*', CAST(count(*) AS DOUBLE) FROM stream_pages s "
        "WHERE NOT EXISTS (SELECT 1 FROM category_pages c WHERE c.snapshot_id = s.snapshot_id AND c.id = s.game_id)"
    )
    return "\nUNION ALL ".join(parts)


QUALITY_PROFILE = _profile_sql()

CONSTRAINT_VIOLATIONS = f"""
WITH cat AS (SELECT id AS rawg_id, name, slug FROM game_pages),
aud AS ({AUDIENCE_ROWS}),
pst AS (
  SELECT {_trim('id')} AS post_id, 'gaming' AS subreddit FROM post_rows
  WHERE body IS NOT NULL AND NOT {_is_inf('score')} AND NOT {_is_inf('comms_num')}),
com AS (
  SELECT 'kaggle_sentiment_' || CAST(record_no AS VARCHAR) AS comment_id,
         lower({_trim("coalesce(nullif(sentiment, ''), 'unknown')")}) AS sentiment_label FROM comment_rows),
v AS (
  SELECT 'stg_rawg' AS table_name, 'rawg_id' AS column_name, 'not_null' AS rule, CAST(rawg_id AS VARCHAR) AS key_value, CAST(NULL AS INTEGER) AS length FROM cat WHERE rawg_id IS NULL
  UNION ALL SELECT 'stg_rawg', 'name', 'max_length', CAST(rawg_id AS VARCHAR), length(name) FROM cat WHERE length(name) > 255
  UNION ALL SELECT 'stg_rawg', 'slug', 'max_length', CAST(rawg_id AS VARCHAR), length(slug) FROM cat WHERE length(slug) > 255
  UNION ALL SELECT 'stg_twitch', 'twitch_game_id', 'max_length', snapshot_id || ':' || twitch_game_id, length(twitch_game_id) FROM aud WHERE length(twitch_game_id) > 50
  UNION ALL SELECT 'stg_twitch', 'name', 'max_length', snapshot_id || ':' || twitch_game_id, length(name) FROM aud WHERE length(name) > 255
  UNION ALL SELECT 'stg_reddit', 'post_id', 'not_null', post_id, NULL FROM pst WHERE post_id IS NULL
  UNION ALL SELECT 'stg_reddit', 'post_id', 'max_length', post_id, length(post_id) FROM pst WHERE length(post_id) > 20
  UNION ALL SELECT 'stg_reddit', 'subreddit', 'max_length', post_id, length(subreddit) FROM pst WHERE length(subreddit) > 50
  UNION ALL SELECT 'stg_reddit_comments', 'comment_id', 'max_length', comment_id, length(comment_id) FROM com WHERE length(comment_id) > 50
  UNION ALL SELECT 'stg_reddit_comments', 'sentiment_label', 'max_length', comment_id, length(sentiment_label) FROM com WHERE length(sentiment_label) > 20)
SELECT table_name, column_name, rule, key_value, CAST(max(length) AS INTEGER) AS length
FROM v GROUP BY table_name, column_name, rule, key_value
"""

GENRE_TRACTION = f"""
WITH RECURSIVE {_STAR},
c AS ({CATALOG_STAGING}),
el AS (
  SELECT c.rawg_id, unnest(CAST(try_cast(json(c.genres) AS JSON[]) AS JSON[])) AS e FROM c),
pairs AS (
  SELECT rawg_id, CAST(json_extract(e, '$.id') AS BIGINT) AS gid,
         min(json_extract_string(e, '$.name')) AS ename FROM el
  WHERE json_extract(e, '$.id') IS NOT NULL GROUP BY 1, 2),
named AS (
  SELECT p.rawg_id, p.gid, coalesce(l.name, p.ename) AS genre_name
  FROM pairs p LEFT JOIN (SELECT DISTINCT id, name FROM lookup_lists WHERE kind = 'genre') l ON l.id = p.gid)
SELECT n.gid AS rawg_genre_id, min(n.genre_name) AS genre_name, CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE m.twitch_snapshot_count > 0) AS BIGINT) AS games_with_audience,
  avg(CAST(m.traction_score AS DOUBLE)) AS avg_traction,
  CAST(sum(m.avg_twitch_viewers) AS DECIMAL(22,2)) AS total_avg_viewers
FROM named n JOIN met m ON m.rawg_id = n.rawg_id GROUP BY n.gid
"""

STREAMER_PAIRS = f"""
WITH shown AS (
  SELECT DISTINCT game_id, user_login FROM stream_pages
  WHERE game_id IN (SELECT id FROM category_pages WHERE {_GAME_CATEGORY})),
sizes AS (SELECT game_id, count(*) AS n FROM shown GROUP BY ALL)
SELECT a.game_id AS game_a, b.game_id AS game_b, any_value(x.n) AS streamers_a, any_value(y.n) AS streamers_b,
  count(*) AS shared, count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS jaccard
FROM shown a JOIN shown b ON a.user_login = b.user_login AND a.game_id < b.game_id
JOIN sizes x ON x.game_id = a.game_id JOIN sizes y ON y.game_id = b.game_id
GROUP BY a.game_id, b.game_id"""

WORD_LABELS = rf"""
WITH examples AS (
  SELECT row_number() OVER () AS example, coalesce(nullif(comment, ''), nullif("text", '')) AS body,
    lower({_trim('sentiment')}) AS label
  FROM comment_rows),
words AS (
  SELECT DISTINCT example, label, regexp_replace(piece, '^[^\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+$', '', 'g') AS word
  FROM (SELECT example, label, unnest(regexp_split_to_array(lower(body), {_q(_WS + '+')})) AS piece
        FROM examples WHERE label IN ('positive', 'negative', 'neutral'))),
counts AS (
  SELECT word, count(*) AS comments, count_if(label = 'positive') AS positive,
    count_if(label = 'negative') AS negative, count_if(label = 'neutral') AS neutral
  FROM words WHERE word <> '' GROUP BY word)
SELECT c.*, (positive - negative) / comments AS mean_label, valence,
  CASE WHEN valence IS NOT NULL THEN valence * (positive - negative) < 0 END AS opposed
FROM counts c LEFT JOIN lexicon_words l ON l.token = c.word AND l.kind = 'valence'"""

ENVELOPE_RECORDS = """
WITH records AS (
  SELECT source, body, landed_at, file_name, generate_subscripts(items, 1) AS place, unnest(items) AS r
  FROM (SELECT *, coalesce(json_extract(body, '$.games[*]'), []) || coalesce(json_extract(body, '$.data[*]'), []) AS items
        FROM envelope_files)),
keyed AS (
  SELECT *, coalesce(r->>'rawg_id', r->>'twitch_game_id', r->>'post_id', r->>'comment_id') AS record_key,
    CASE source WHEN 'comments' THEN r->>'text' WHEN 'posts' THEN r->>'title' ELSE r->>'name' END AS "text",
    CASE source WHEN 'catalog' THEN CAST(r->>'rating' AS DOUBLE) WHEN 'comments' THEN CAST(r->>'sentiment_score' AS DOUBLE)
      WHEN 'posts' THEN coalesce(CAST(r->>'score' AS DOUBLE), 0) ELSE coalesce(CAST(r->>'viewer_count' AS DOUBLE), 0) END AS value
  FROM records),
ranked AS (
  SELECT *, row_number() OVER w AS nth, row_number() OVER (PARTITION BY source, record_key ORDER BY landed_at DESC, file_name DESC, place DESC) AS back,
    first_value("text") OVER w AS first_text
  FROM keyed WINDOW w AS (PARTITION BY source, record_key ORDER BY landed_at, file_name, place))
SELECT source, record_key, CASE WHEN source IN ('posts', 'comments') THEN first_text ELSE "text" END AS "text", value,
  CASE WHEN source = 'snapshots' THEN coalesce(
    CAST(rtrim(r->>'snapshot_time', 'Z') AS TIMESTAMP), CAST(rtrim(body->>'snapshot_time', 'Z') AS TIMESTAMP), landed_at)
  END AS snapshot_time
FROM ranked WHERE source = 'snapshots' OR (back = 1 AND record_key IS NOT NULL)"""
