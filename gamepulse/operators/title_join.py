"""Similarity joins of comparison strings by the score 200 * LCS(a, b) / (len(a) + len(b)).

Titles are short and made of common words, so no key separates the similar ones
from the rest: joins on shared bigrams let most pairs through. Instead, both
sides are dealt to blocks of a bounded size, and every pair of blocks meets in a
group of its own, spread over all tasks. There, one matrix product bounds the
score of all pairs from above by their shared characters, and only those that
can still count are computed (see ``similarity``). The results are exact.

The number of pairs grows with the product of both sides. Memory does not grow:
a task holds two blocks at a time. Blocks are small next to the work they cause,
so the number of tasks follows the pairs of blocks, not their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import similarity as sim

# The comparison helpers travel with the tasks by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sim)

# Strings of one block, on average.
BLOCK_STRINGS = 4000
# Tasks that share the pairs of blocks at most; beyond that, each takes several pairs in turn.
MAX_TASKS = 4096


def _blocks(strings: DataFrame, number: int) -> DataFrame:
    """(block, rows): the rows of ``strings``, dealt to ``number`` blocks by their first column."""
    block = F.pmod(F.xxhash64(strings.columns[0]), F.lit(number)).cast("int")
    return strings.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*strings.columns)).alias("rows"))


def _number_of_blocks(strings: DataFrame) -> int:
    return max(1, -(-strings.count() // BLOCK_STRINGS))


def _column(rows: pa.Table, place: int) -> pa.Array:
    """A column of the rows packed in the blocks of ``rows``."""
    return pa.chunked_array([c.flatten().field(place) for c in rows["rows"].chunks]).combine_chunks()


def _compare_blocks(
    left: DataFrame, right: DataFrame, pairs: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``compare`` for every (a, b) that both ``left`` and ``right`` (a, b, rows) have, ``pairs`` in number."""
    # Both may come from one table; under new names Spark tells their columns apart.
    right = right.select(F.col("a").alias("a"), F.col("b").alias("b"), F.col("rows").alias("rows"))
    # With a number given, Spark does not join these small partitions into a few long tasks.
    left, right = (side.repartition(min(pairs, MAX_TASKS), "a", "b") for side in (left, right))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(compare, schema)


def _every(number: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))


def _scored_pairs(threshold: float, ordered: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Pairs (a, b, score) of two blocks from ``threshold`` up; ``ordered``: only pairs of different strings, the smaller one first."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            one_block = ordered and left["a"][0] == left["b"][0]
            mine, others = _column(left, 0).to_pylist(), _column(right, 0).to_pylist()
            for i, j, scores in sim.similar_places(mine, others, threshold):
                for a, b, score in zip(i, j, scores):
                    a, b = mine[a], others[b]
                    if not ordered or a < b:
                        found.append((a, b, score))
                    elif not one_block:
                        found.append((b, a, score))
        a, b, score = zip(*found) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "score": pa.array(score, pa.float64())})

    return compare


def similar_strings(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """(a, b, score): every pair from ``threshold`` up of a string of ``left`` and one of ``right``.

    Both have one column of distinct strings. A string on both sides is its own partner too.
    """
    rows, columns = _number_of_blocks(left), _number_of_blocks(right)
    return _compare_blocks(
        _blocks(left, rows).select(F.col("block").alias("a"), _every(columns).alias("b"), "rows"),
        _blocks(right, columns).select(_every(rows).alias("a"), F.col("block").alias("b"), "rows"),
        rows * columns, _scored_pairs(threshold, ordered=False), "a string, b string, score double",
    )


def similar_pairs(strings: DataFrame, threshold: float) -> DataFrame:
    """(a, b, score): every pair a < b from ``threshold`` up among the distinct strings of a column."""
    number = _number_of_blocks(strings)
    blocks = _blocks(strings, number)
    return _compare_blocks(
        blocks.select(F.col("block").alias("a"), F.explode(F.sequence("block", F.lit(number - 1))).alias("b"), "rows"),
        blocks.select(F.explode(F.sequence(F.lit(0), "block")).alias("a"), F.col("block").alias("b"), "rows"),
        number * (number + 1) // 2, _scored_pairs(threshold, ordered=True), "a string, b string, score double",
    )


def nearest_strings(probes: DataFrame, cands: DataFrame) -> DataFrame:
    """(probe, cand, score): the best candidate of every ``probe``: highest score, then smallest id.

    Each pair of blocks of ``probes`` (probe) and ``cands`` (cand, cand_id) gives
    one best candidate for each probe; the best of those wins.
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names, strings, ids = [], [], np.zeros(0, "int64")
        best, scores = np.zeros(0, "int64"), np.zeros(0)
        if left.num_rows and right.num_rows:
            names, strings, ids = _column(left, 0).to_pylist(), _column(right, 0).to_pylist(), _column(right, 1).to_numpy(zero_copy_only=False)
            best, scores = sim.best_places(names, strings, ids)
        return pa.table({
            "probe": pa.array(names, pa.string()), "cand": pa.array([strings[b] for b in best], pa.string()),
            "cand_id": pa.array(ids[best], pa.int64()), "score": pa.array(scores, pa.float64()),
        })

    rows, columns = _number_of_blocks(probes), _number_of_blocks(cands)
    found = _compare_blocks(
        _blocks(probes.select("probe"), rows).select(F.col("block").alias("a"), _every(columns).alias("b"), "rows"),
        _blocks(cands.select("cand", F.col("cand_id").cast("long").alias("cand_id")), columns).select(_every(rows).alias("a"), F.col("block").alias("b"), "rows"),
        rows * columns, compare, "probe string, cand string, cand_id long, score double",
    )
    best = F.min(F.struct((-F.col("score")).alias("s"), "cand_id", "cand")).alias("m")
    return found.groupBy("probe").agg(best).select("probe", F.col("m.cand").alias("cand"), (-F.col("m.s")).alias("score"))
