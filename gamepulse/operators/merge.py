"""Keyed merges and surrogate keys, as pure DataFrame transforms.

An upsert here is an aggregate over the union of the stored rows and the new
batch, keyed by the business key. Each stored row carries the source order of
the rows it was built from, so "first" and "last" are decided by source order,
not by arrival: replaying rows already read changes nothing, and batches may
arrive in any order. The aggregates (``min_by`` / ``max_by``) combine map-side,
so a key repeated many times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 256


def merge_first_last(
    rows: DataFrame,
    keys: list[str],
    first_cols: list[str],
    last_cols: list[str],
    first_order: str = "first_row",
    last_order: str = "last_row",
) -> DataFrame:
    """One row per key: ``first_cols`` from the earliest row, ``last_cols`` from the latest.

    ``rows`` holds struct columns ``first_order`` and ``last_order`` with each
    row's source position; for raw rows both are the same position.
    """
    agg = [
        F.min_by(F.struct(*first_cols), F.col(first_order)).alias("_f"),
        F.min(first_order).alias(first_order),
        F.max(last_order).alias(last_order),
    ]
    if last_cols:
        agg.insert(1, F.max_by(F.struct(*last_cols), F.col(last_order)).alias("_l"))
    out = rows.groupBy(*keys).agg(*agg)
    cols = [F.col(k) for k in keys] + [F.col(f"_f.{c}").alias(c) for c in first_cols]
    cols += [F.col(f"_l.{c}").alias(c) for c in last_cols]
    return out.select(*cols, first_order, last_order)


def latest_per_key(rows: DataFrame, keys: list[str], order: Column, value_cols: list[str]) -> DataFrame:
    """One row per key with ``value_cols`` taken from the row with the greatest ``order``."""
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


def number_rows(
    rows: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | None = None,
    buckets: int = KEY_BUCKETS,
    out: str = "ordinal",
) -> DataFrame:
    """A dense 1-based ordinal over ``rows``, ordered by ``group_cols`` first.

    Rows are spread over hash buckets of the order columns; each bucket is
    numbered by a window of its own, and a small table of bucket sizes gives
    each bucket its offset. No step puts all rows in one task, and the result
    does not depend on partitioning. Ordinals of one group are contiguous and
    groups come in the order of ``group_cols``; within a group the order is by
    bucket, then by ``order_cols``.
    """
    group_cols = group_cols or []
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets)).alias("_b")
    tagged = rows.withColumn("_b", bucket)
    part = group_cols + ["_b"]
    within = Window.partitionBy(*part).orderBy(*order_cols)
    numbered = tagged.withColumn("_i", F.row_number().over(within))
    sizes = tagged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    # The size table has one row per (group, bucket): small, and numbered in one pass.
    running = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    return (
        numbered.join(offsets.drop("_n"), part)
        .withColumn(out, (F.col("_off") + F.col("_i")).cast("long"))
        .drop("_b", "_i", "_off")
    )


def assign_keys(
    existing: DataFrame,
    ids: DataFrame,
    id_col: str,
    key_col: str,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Keep the stored key of every known id; give new ids distinct keys above all stored ones.

    ``existing`` has (id_col, key_col); ``ids`` has id_col (and ``group_cols``,
    which order the new keys: earlier groups get smaller keys). Returns one row
    per id of ``ids`` with its key.
    """
    ids = ids.dropDuplicates([id_col])
    known = ids.join(existing.select(id_col, key_col), id_col, "inner")
    new = ids.join(existing.select(id_col), id_col, "left_anti")
    base = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).scalar()
    numbered = number_rows(new, [id_col], group_cols)
    fresh = numbered.select(*ids.columns, (base + F.col("ordinal")).alias(key_col))
    return known.select(*ids.columns, key_col).unionByName(fresh)
