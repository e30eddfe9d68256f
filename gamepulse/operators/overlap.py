"""Which game categories share streamers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.sources.warehouse import stored


def streamer_overlap(categories: DataFrame, streams: DataFrame) -> DataFrame:
    """Every pair of ``categories`` (id) with common streamers, and the Jaccard share of the two groups.

    Streamers are first counted by the set of categories they appear in. A pair
    is then formed once per distinct set instead of once per streamer.
    """
    shown = streams.select(F.col("game_id").alias("id"), "user_login").where(F.col("user_login").isNotNull())
    sets = stored(
        shown.join(categories.select("id").distinct(), "id", "left_semi")
        .groupBy("user_login").agg(F.array_sort(F.collect_set("id")).alias("ids"))
        .groupBy("ids").agg(F.count(F.lit(1)).alias("n")),
        "streamer-sets",
    )
    sizes = sets.select(F.explode("ids").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("streamers"))
    pairs = (
        sets.where(F.size("ids") > 1)
        .select("ids", "n", F.explode("ids").alias("game_a"))
        .select("game_a", "n", F.explode(F.filter("ids", lambda other: other > F.col("game_a"))).alias("game_b"))
        .groupBy("game_a", "game_b").agg(F.sum("n").alias("shared"))
    )
    a = sizes.select(F.col("id").alias("game_a"), F.col("streamers").alias("streamers_a"))
    b = sizes.select(F.col("id").alias("game_b"), F.col("streamers").alias("streamers_b"))
    return pairs.join(a, "game_a").join(b, "game_b").select(
        "game_a", "game_b", "streamers_a", "streamers_b", "shared",
        (F.col("shared") / (F.col("streamers_a") + F.col("streamers_b") - F.col("shared"))).alias("jaccard"),
    )
