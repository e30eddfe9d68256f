"""Audience statistics per category: quantiles of viewers and distinct streamers.

Quantiles use mergeable Greenwald-Khanna summaries, which Spark combines
map-side, so a category holding a large share of all rows is summarised in
every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile accuracy: the rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000


def viewer_quantiles(streams: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per game_id: number of non-null viewer counts and approximate p50, p90, p99."""
    vals = streams.where(F.col("viewer_count").isNotNull())
    q = F.percentile_approx("viewer_count", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "game_id",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def unique_streamers(streams: DataFrame) -> DataFrame:
    """Per game_id: row count and number of distinct user_login values.

    Rows are first combined per (game_id, user_login), which spreads a category
    with a large share of the rows over all tasks; one scan gives both numbers.
    """
    return streams.groupBy("game_id", "user_login").agg(F.count(F.lit(1)).alias("_n")).groupBy("game_id").agg(
        F.sum("_n").alias("rows"), F.count("user_login").alias("streamers")
    )
