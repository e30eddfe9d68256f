"""Small planning helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a table broadcast by an explicit hint.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Estimated size of the texts that one task cuts into pieces. Estimates follow compressed files; the texts are several times as large.
TEXT_BYTES = 256 * 1024
MAX_TEXT_TASKS = 4096
# Spark gives rows that it knows nothing about an estimate far above any real one.
UNKNOWN_BYTES = 1 << 50


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and column widths; no job runs)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread_texts(texts: DataFrame, *keys: str) -> DataFrame:
    """``texts`` dealt by their ``keys`` to tasks of a bounded size.

    Cutting texts into tokens or substrings multiplies their bytes. Adaptive
    execution sees only the texts and would join them into a few long tasks; it
    leaves partitions alone whose number is given. Rows of unknown size are dealt
    as Spark sees fit.
    """
    size = estimated_bytes(texts)
    if size >= UNKNOWN_BYTES:
        return texts.repartition(*keys)
    least = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(min(max(least, -(-size // TEXT_BYTES)), MAX_TEXT_TASKS), *keys)


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is at most ``max_bytes``.

    The estimate is the one Spark's planner uses for its own broadcast
    threshold; a table above the bound is returned unhinted and the planner
    joins it with a shuffle (or broadcasts it at run time if adaptive execution
    finds it small after all).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
