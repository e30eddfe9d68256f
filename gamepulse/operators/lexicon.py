"""How well the sentiment lexicon agrees with human labels, word by word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.text import split_space

# What surrounds a word: neither letters nor digits.
EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def lexicon_audit(examples: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every word of the labelled ``examples`` (text, sentiment_label) with its labels and its lexicon valence.

    An example counts once for each distinct word. ``opposed`` marks words whose
    valence and mean label (positive 1, negative -1) have opposite signs.
    """
    words = F.transform(split_space(F.lower("text")), lambda piece: F.regexp_replace(piece, EDGES, ""))
    found = examples.select(F.explode(F.array_distinct(words)).alias("word"), "sentiment_label").where("word <> ''")
    label = F.col("sentiment_label")
    counts = found.groupBy("word").agg(
        F.count(F.lit(1)).alias("comments"),
        *[F.count_if(label == name).alias(name) for name in ("positive", "negative", "neutral")],
    )
    valences = lexicon.where("kind = 'valence'").select(F.col("token").alias("word"), "valence")
    return (
        counts.withColumn("mean_label", (F.col("positive") - F.col("negative")) / F.col("comments"))
        .join(valences, "word", "left")
        .withColumn("opposed", F.signum("valence") * F.signum("mean_label") < 0)
    )
