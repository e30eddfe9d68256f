"""Game mentions in forum text: substring joins between post texts and catalog names.

A name can only occur in a text if every one of its q-grams does. Each name is
given one *key gram* (its rarest q-gram among all names, or the whole name
when it is shorter than any q), each text is cut into its distinct grams, and
the two are equi-joined on the gram; every candidate pair is then confirmed with
a plain ``contains``. This finds exactly the pairs of the naive theta join
without comparing every post with every name. Names of eight characters or more
have a key of eight, which few other names and texts share; with keys of four,
every text would meet a share of all names. The key-gram table has one row per
name and is stored first, so that its true size is known; it is broadcast behind
a size check, and the exploded text grams are filtered in the same stage without
a shuffle; only the candidates travel to the confirming join.

Many games share a name, and each is mentioned wherever the name is. Reports
therefore work on (post, name) pairs and go over to games once these are summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.numbers import decimal_from_units, exact_half_up
from gamepulse.operators.util import checked_broadcast, spread_texts
from gamepulse.sources.warehouse import stored

# Lengths of key grams; a name takes the longest that fits.
GRAMS = (8, 4)
MIN_NAME_LENGTH = 4


def mention_text(posts: DataFrame) -> Column:
    """The searched text of a post: title, a space, then the body."""
    return F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("selftext"), F.lit("")))


def searched_texts(posts: DataFrame) -> DataFrame:
    """(post_id, ltext): the lowercased texts of posts, spread over tasks by their ids."""
    return spread_texts(posts.select("post_id", F.lower(mention_text(posts)).alias("ltext")), "post_id")


def _grams(text: Column, q: int) -> Column:
    """The distinct q-grams of a text, in one linear regular-expression pass.

    A zero-width look-ahead matches at every position and captures the q
    characters that follow, so long texts cost time in proportion to their
    length (cutting them with per-position substrings would be quadratic).
    """
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{q}}}))"), 1))


def _key_grams(names: DataFrame) -> DataFrame:
    """One key gram per lowercased name: its rarest q-gram among all names."""
    size = F.char_length("lname")
    short = names.where(size < min(GRAMS)).select("lname", F.col("lname").alias("gram"))
    long_names = names.where(size >= min(GRAMS)).select("lname").distinct()
    cut = F.coalesce(*[F.when(size >= q, _grams(F.col("lname"), q)) for q in GRAMS])
    grams = long_names.select("lname", F.explode(cut).alias("gram"))
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_f"))
    keyed = (
        grams.join(freq, "gram")
        .groupBy("lname")
        .agg(F.min_by("gram", F.struct("_f", "gram")).alias("gram"))
    )
    return keyed.unionByName(short.distinct())


def candidate_pairs(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs (post_id, lname) where ``ltext`` has the key gram of ``lname``; every real mention is among them."""
    keys = stored(_key_grams(names.where(F.col("lname") != "")), "name-keys")
    lengths = sorted(int(r[0]) for r in keys.select(F.char_length("gram")).distinct().collect())
    if not lengths:
        return texts.sparkSession.createDataFrame([], "post_id string, lname string")
    key_side = checked_broadcast(keys)
    all_grams = F.flatten(F.array(*[_grams(F.col("ltext"), q) for q in lengths]))
    text_grams = texts.select("post_id", F.explode(all_grams).alias("gram"))
    return text_grams.join(key_side, "gram").select("post_id", "lname").distinct()


def substring_pairs(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs (post_id, lname) where the non-empty ``lname`` occurs in the lowercased ``ltext``.

    ``texts``: (post_id, ltext); ``names``: (lname), lowercased.
    """
    return (
        candidate_pairs(texts, names).join(texts, "post_id")
        .where(F.contains(F.col("ltext"), F.col("lname")))
        .select("post_id", "lname")
    )


def named_games(catalog: DataFrame, min_length: int = MIN_NAME_LENGTH) -> DataFrame:
    """(rawg_id, name, lname): the games that texts are searched for, with their lowercased names.

    Names shorter than ``min_length`` characters (as given) are skipped.
    """
    return catalog.where(F.char_length("name") >= min_length).select("rawg_id", "name", F.lower("name").alias("lname")).distinct()


def name_mentions(posts: DataFrame, games: DataFrame) -> DataFrame:
    """Every (post_id, lname) where the lowercased name of some of the ``games`` is a substring of the post text.

    There is no word-boundary rule.
    """
    texts = searched_texts(posts)
    return substring_pairs(texts, games.select("lname").distinct()).distinct()


def catalog_mentions(named: DataFrame, games: DataFrame) -> DataFrame:
    """Every (post, game) of the ``name_mentions``: a post mentions all games of a name it contains."""
    return named.join(games, "lname").select(
        "post_id",
        "rawg_id",
        "name",
        F.lit("exact").alias("match_type"),
        F.lit(100).alias("confidence"),
    )


def keyword_mentions(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per post, the keywords its text contains, in list order (``keywords``: name, ord).

    No length rule: short names match inside words too. Every post gets a row,
    with an empty list when it names none.
    """
    texts = searched_texts(posts)
    kw = keywords.select("name", "ord", F.lower("name").alias("lname"))
    pairs = substring_pairs(texts, kw.select("lname").distinct())
    found = pairs.join(kw, "lname").groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("ord", "name"))).alias("_hits")
    )
    hits = F.coalesce(F.col("_hits"), F.array().cast("array<struct<ord:bigint,name:string>>"))
    # The empty name is inside every text; there is at most one such keyword.
    empty = kw.where(F.col("lname") == "").agg(F.min(F.struct("ord", "name")).alias("e")).first()
    if empty is not None and empty["e"] is not None:
        hit = F.struct(F.lit(empty["e"]["ord"]).cast("bigint").alias("ord"), F.lit(empty["e"]["name"]).alias("name"))
        hits = F.array_sort(F.array_union(hits, F.array(hit)))
    listed = texts.join(found, "post_id", "left").select("post_id", hits.alias("_all"))
    return listed.select("post_id", F.transform("_all", lambda h: h["name"]).alias("names"))


def catalog_keywords(catalog: DataFrame) -> DataFrame:
    """The keyword list: distinct catalog names ordered by their smallest rawg_id."""
    return catalog.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("rawg_id").cast("bigint").alias("ord")
    )


def mentioned_games(posts: DataFrame, named: DataFrame, games: DataFrame) -> DataFrame:
    """Per post, the sorted distinct names of the games it mentions (empty when none)."""
    spelled = named.join(games.select("lname", "name").distinct(), "lname")
    names = spelled.groupBy("post_id").agg(F.array_sort(F.collect_set("name")).alias("_names"))
    return posts.select("post_id").join(names, "post_id", "left").select(
        "post_id", F.coalesce(F.col("_names"), F.array().cast("array<string>")).alias("mentioned_games")
    )


def mention_metrics(catalog: DataFrame, named: DataFrame, games: DataFrame, posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Per game: posts that mention it, their mean stored sentiment and total engagement.

    Aggregated per name with partial (map-side) sums, so a name found in a large
    share of posts does not gather them in one task; games take the sums of their name.
    """
    enriched = named.join(
        posts.select("post_id", "score", "num_comments"), "post_id", "left"
    ).join(scores.select("post_id", "sentiment_score"), "post_id", "left")
    units = (F.col("sentiment_score") * 1000).cast("long")
    per_name = enriched.groupBy("lname").agg(
        F.count(F.lit(1)).alias("mention_count"),
        F.sum(units).alias("_units"),
        F.count(units).alias("_scored"),
        F.sum(F.coalesce(F.col("score"), F.lit(0)).cast("long") + F.coalesce(F.col("num_comments"), F.lit(0)).cast("long")).alias("total_engagement"),
    )
    per_game = games.select("rawg_id", "lname").join(per_name, "lname")
    out = catalog.select("rawg_id").distinct().join(per_game, "rawg_id", "left")
    avg_units = F.when(F.col("_scored") > 0, exact_half_up(F.col("_units"), F.col("_scored"))).otherwise(
        F.lit(0).cast("long")
    )
    return out.select(
        "rawg_id",
        F.coalesce(F.col("mention_count"), F.lit(0)).cast("long").alias("mention_count"),
        decimal_from_units(avg_units, 3, "decimal(4,3)").alias("avg_sentiment"),
        F.coalesce(F.col("total_engagement"), F.lit(0)).cast("long").alias("total_engagement"),
    )
