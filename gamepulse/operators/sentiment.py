"""Lexicon sentiment (the rule-based method of Hutto and Gilbert, ICWSM 2014) as a Spark job.

Tokens are exploded with their positions, looked up in the lexicon with a
broadcast hash join (the lexicon has a fixed, checked size), and the modifier
rules read the three preceding tokens through ``lag`` windows partitioned by
document. Texts are dealt to tasks by document before they are cut, and windows
and the per-document aggregate keep that partitioning, so tokens are never
shuffled; a long document is one window partition of its own tokens only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.text import first_nonempty, score_to_band, score_to_label, preview_text, split_space
from gamepulse.operators.util import checked_broadcast, spread_texts

# Emphasis constants of the method.
CAPS_BOOST = 0.733
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
NORMALIZE_ALPHA = 15.0

_PUNCT_CLASS = "[" + "".join("\\" + ch for ch in string.punctuation) + "]"
_STRIP_PUNCT = f"^{_PUNCT_CLASS}+|{_PUNCT_CLASS}+$"


def _lexicon_side(lexicon: DataFrame, suffix: str) -> DataFrame:
    return lexicon.select(
        F.col("token").alias(f"lk{suffix}"),
        F.col("kind").alias(f"kind{suffix}"),
        F.col("valence").alias(f"val{suffix}"),
    )


def token_scores(docs: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """One row per token of each document: keys, token_no, token and its score."""
    scored = _scored_tokens(docs, keys, text, lexicon, [])
    return scored.where(F.col("token").isNotNull()).select(*keys, "token_no", "token", "score")


def _scored_tokens(docs: DataFrame, keys: list[str], text: str, lexicon: DataFrame, carry: list) -> DataFrame:
    """Token rows with scores; a document without tokens keeps one row with a null token.

    ``carry`` names per-document columns of ``docs`` kept on every token row.

    Tokens are the white-space separated pieces of the text. A piece found in
    the lexicon as it is (lowercased) is a token as it is, so emoticons such as
    ':)' are kept; any other piece loses its leading and trailing punctuation,
    is dropped when nothing is left, and is looked up again. Valence words are
    adjusted by capitals, by boosters and dampeners among the three preceding
    tokens, by a negation among them, and by the word 'but'; every other token
    scores 0.
    """
    lex = checked_broadcast(lexicon.select("token", "kind", "valence"))
    # Lexicon entries made only of punctuation (emoticons).
    emoticons = lexicon.where(F.regexp_replace("token", _STRIP_PUNCT, "") == "").agg(F.collect_set("token")).scalar()

    def keep(piece: Column) -> Column:
        return (F.regexp_replace(piece, _STRIP_PUNCT, "") != "") | F.array_contains("_emoticons", F.lower(piece))

    pieces = F.filter(split_space(F.col(text)), keep)
    # What is asked of the whole text is settled before it is cut, or every token would carry the text and ask again.
    cut = docs.withColumn("_emoticons", emoticons).select(
        *keys,
        *carry,
        F.coalesce(F.col(text).rlike(r"\p{Ll}"), F.lit(False)).alias("_has_lower"),
        pieces.alias("_pieces"),
    )
    base = cut.select(*keys, *carry, "_has_lower", F.posexplode_outer("_pieces").alias("token_no", "_raw"))
    found = base.withColumn("lk1", F.lower("_raw")).join(_lexicon_side(lex, "1"), "lk1", "left")
    token = F.when(F.col("kind1").isNotNull(), F.col("_raw")).otherwise(F.regexp_replace("_raw", _STRIP_PUNCT, ""))
    looked = (
        found.withColumn("token", token)
        .withColumn("lk2", F.lower("token"))
        .join(_lexicon_side(lex, "2"), "lk2", "left")
        .select(
            *keys,
            *carry,
            "token_no",
            "token",
            "_has_lower",
            F.when(F.col("kind1").isNotNull(), F.col("kind1")).otherwise(F.col("kind2")).alias("kind"),
            F.when(F.col("kind1").isNotNull(), F.col("val1")).otherwise(F.col("val2")).alias("val"),
            (F.col("lk2") == "but").alias("_is_but"),
        )
    )
    ordered = Window.partitionBy(*keys).orderBy("token_no")
    whole = Window.partitionBy(*keys)
    with_ctx = looked.select(
        "*",
        *[F.lag("kind", d).over(ordered).alias(f"k{d}") for d in (1, 2, 3)],
        *[F.lag("val", d).over(ordered).alias(f"v{d}") for d in (1, 2, 3)],
        F.min(F.when(F.col("_is_but"), F.col("token_no"))).over(whole).alias("_but"),
    )
    # Each rule is its own projection step, so every step reads the previous
    # value as a column instead of copying its whole expression.
    caps = F.col("token").rlike(r"\p{Lu}") & ~F.col("token").rlike(r"\p{Ll}") & F.col("_has_lower")

    def away(v: Column, step: Column) -> Column:
        return v + F.when(v < 0, -step).otherwise(step)

    steps = with_ctx.withColumn(
        "_v", F.when(caps, away(F.col("val"), F.lit(CAPS_BOOST))).otherwise(F.col("val"))
    )
    for d, factor in zip((1, 2, 3), DISTANCE_FACTORS):
        modifier = F.col(f"k{d}").isin("booster", "dampener")
        steps = steps.withColumn(
            "_v", F.when(modifier, away(F.col("_v"), F.col(f"v{d}") * factor)).otherwise(F.col("_v"))
        )
    neg_factor = F.coalesce(
        *[F.when(F.col(f"k{d}") == "negation", F.col(f"v{d}")) for d in (1, 2, 3)]
    )
    steps = steps.withColumn("_neg", neg_factor).withColumn(
        "_v", F.when(F.col("_neg").isNotNull(), F.col("_v") * F.col("_neg")).otherwise(F.col("_v"))
    )
    but = F.col("_but")
    v = F.col("_v")
    v = (
        F.when(but.isNotNull() & (F.col("token_no") < but), v * BUT_BEFORE)
        .when(but.isNotNull() & (F.col("token_no") > but), v * BUT_AFTER)
        .otherwise(v)
    )
    score = F.when(F.col("kind") == "valence", v).otherwise(F.lit(0.0))
    return steps.select(
        *keys,
        *carry,
        F.col("token_no").cast("int").alias("token_no"),
        "token",
        F.when(F.col("token").isNotNull(), score.cast("double")).alias("score"),
    )



def _round(col: Column, digits: int) -> Column:
    return F.round(col, digits)


def score_texts(docs: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """Per document: compound in (-1, 1) and the pos, neg, neu shares.

    Null, empty or blank text gives 0, 0, 0, 1. Documents keep their input
    rows (one output row per input row, keys assumed unique).
    """
    bangs = F.least(
        F.char_length(F.coalesce(F.col(text), F.lit(""))) - F.char_length(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("!"), F.lit(""))),
        F.lit(MAX_EXCLAMATIONS),
    ).alias("_bangs")
    # Documents without tokens keep a row, so one aggregate over the token
    # shuffle gives every document: no join back to the documents.
    tokens = _scored_tokens(spread_texts(docs, *keys).select("*", bangs), keys, text, lexicon, ["_bangs"])
    s = F.col("score")
    joined = tokens.groupBy(*keys).agg(
        F.max("_bangs").alias("_bangs"),
        F.sum(s).alias("_s"),
        F.sum(F.when(s > 0, s + 1)).alias("_p"),
        F.sum(F.when(s < 0, 1 - s)).alias("_n"),
        F.count_if(s == 0).alias("_z"),
    )
    raw = F.coalesce(F.col("_s"), F.lit(0.0))
    emph = F.col("_bangs") * EXCLAMATION_BOOST
    boosted = F.when(raw > 0, raw + emph).when(raw < 0, raw - emph).otherwise(raw)
    p = F.coalesce(F.col("_p"), F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0.0))
    z = F.coalesce(F.col("_z"), F.lit(0)).cast("double")
    t = p + n + z
    empty = t <= 0
    compound = boosted / F.sqrt(boosted * boosted + NORMALIZE_ALPHA)
    return joined.select(
        *keys,
        F.when(empty, F.lit(0.0)).otherwise(_round(compound, 4)).alias("compound"),
        F.when(empty, F.lit(0.0)).otherwise(_round(p / t, 3)).alias("pos"),
        F.when(empty, F.lit(0.0)).otherwise(_round(n / t, 3)).alias("neg"),
        F.when(empty, F.lit(1.0)).otherwise(_round(z / t, 3)).alias("neu"),
    )


def comment_text(comments: DataFrame) -> Column:
    """A comment's text: the first of comment and text that is neither null nor ''."""
    return first_nonempty(F.col("comment"), F.col("text"))


def post_text(posts: DataFrame) -> Column:
    """A post's scored text: the title, then a space and the body when it is not ''."""
    return F.concat_ws(" ", F.col("title"), F.nullif(F.col("selftext"), F.lit("")))


def score_and_label(scored: DataFrame) -> DataFrame:
    """Add the three-way label of the compound score."""
    return scored.withColumn("label", score_to_label(F.col("compound")))


def score_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scores of every titled post: raw compound, stored 3-decimal score and label.

    The label comes from the raw compound; the stored score is rounded half up,
    so a raw 0.0495 is stored as 0.050 but labelled neutral.
    """
    titled = posts.where(F.col("title").isNotNull()).select("post_id", post_text(posts).alias("_text"))
    scored = score_texts(titled, ["post_id"], "_text", lexicon)
    return scored.select(
        "post_id",
        "compound",
        F.col("compound").cast("decimal(4,3)").alias("sentiment_score"),
        score_to_label(F.col("compound")).alias("sentiment_label"),
        "pos",
        "neg",
        "neu",
    )


def explain_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per titled post: text preview, compound, label, shares and a five-band reading."""
    titled = posts.where(F.col("title").isNotNull()).select("post_id", post_text(posts).alias("_text"))
    scored = score_texts(titled, ["post_id"], "_text", lexicon)
    return titled.join(scored, "post_id").select(
        "post_id",
        preview_text(F.col("_text")).alias("text"),
        F.col("compound").alias("compound_score"),
        score_to_label(F.col("compound")).alias("label"),
        F.col("pos").alias("positive_ratio"),
        F.col("neg").alias("negative_ratio"),
        F.col("neu").alias("neutral_ratio"),
        score_to_band(F.col("compound")).alias("interpretation"),
    )


def post_sentiment_summary(stored: DataFrame) -> DataFrame:
    """Count, mean and label buckets of the stored (3-decimal) post scores."""
    s = F.col("sentiment_score")
    rows = stored.where(s.isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.avg(s.cast("double")), F.lit(0.0)).alias("avg_score"),
        F.count_if(s >= 0.05).alias("positive"),
        F.count_if(s <= -0.05).alias("negative"),
        F.count_if((s > -0.05) & (s < 0.05)).alias("neutral"),
    )


def comment_sentiment_summary(comments: DataFrame) -> DataFrame:
    """Count and mean score of all comments, with counts of the three known labels."""
    lab = F.col("sentiment_label")
    return comments.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.avg(F.col("sentiment_score").cast("double")), F.lit(0.0)).alias("avg_score"),
        F.count_if(lab == "positive").alias("positive"),
        F.count_if(lab == "negative").alias("negative"),
        F.count_if(lab == "neutral").alias("neutral"),
    )


def label_distribution(scored: DataFrame, label_col: str = "sentiment_label") -> DataFrame:
    """Count and percentage of each of the three labels; zeros included."""
    lab = F.col(label_col)
    one = scored.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(lab == "positive").alias("positive"),
        F.count_if(lab == "negative").alias("negative"),
        F.count_if(lab == "neutral").alias("neutral"),
    )
    long = one.select(
        "_total",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("label"), F.col(name).alias("count"))
                    for name in ("positive", "negative", "neutral")
                ]
            )
        ).alias("x"),
    )
    return long.select(
        F.col("x.label").alias("label"),
        F.col("x.count").alias("count"),
        F.coalesce(F.try_divide(F.col("x.count") * 100.0, F.col("_total")), F.lit(0.0)).alias("percentage"),
    )
