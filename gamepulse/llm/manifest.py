"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Every group of rows has a tree of its own over the rows in key order, and the
roots of the groups are the leaves of a last tree. Only every eighth level of
the trees is stored. A proof needs nodes from all levels: the missing ones are
made again, one aligned subtree at a time, from the stored nodes below, and
are forgotten once the siblings have been read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.util import checked_broadcast
from gamepulse.sources.warehouse import stored

# Levels of a tree between two that are stored; a subtree has two to this power leaves at most.
STORED_EVERY = 8
ROW_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 in hex over the values of a row, each as its length in UTF-8 bytes, a colon and itself; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def grow(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the ``levels`` levels above them; a parent hashes two nodes, the last one what is left."""
    made = [nodes]
    for _ in range(levels):
        below = made[-1]
        made.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return made


@dataclass
class Forest:
    """Stored levels of one tree per value of ``tree``: (tree, place, digest, rise), leaves first, roots last.

    ``rise`` is the number of levels still above a node.
    """

    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", F.col("digest").alias("root"))


def _subtrees(level: DataFrame, *payload: str) -> DataFrame:
    """The aligned subtrees of ``level``: (tree, place, rise, nodes), where ``place`` is that of the subtree's root."""
    node = F.struct("place", "digest", *payload)
    return (
        level.groupBy("tree", F.shiftright("place", STORED_EVERY).alias("place"))
        .agg(F.first("rise").alias("rise"), F.sort_array(F.collect_list(node)).alias("nodes"))
    )


def _roots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rises = batch.column("rise").to_pylist()
        steps = [min(STORED_EVERY, r) for r in rises]
        tops = [grow(nodes, n)[-1][0] for nodes, n in zip(batch.column("digests").to_pylist(), steps)]
        rest = pa.array([r - n for r, n in zip(rises, steps)], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("place"), pa.array(tops, pa.string()), rest], ["tree", "place", "digest", "rise"]
        )


def plant(leaves: DataFrame, order: list[str]) -> Forest:
    """A tree per value of ``tree`` (not null) over ``leaves`` (tree, digest, ...), in the order of the columns ``order``.

    Leaves that tie in all of these are placed by their digest. Rows are sorted
    in ranges and numbered inside them, so that a tree of any size is spread
    over all tasks.
    """
    spark = leaves.sparkSession
    keys = ["tree", *order, "digest"]
    at = F.monotonically_increasing_id()  # the task above the 33rd bit, the row in it below
    rows = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", at), "manifest-rows")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each tree and task.
    size = F.sum("n").over(Window.partitionBy("tree"))
    parts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.when(size == 1, 0).otherwise(F.length(F.bin(size - 1))).alias("rise"),
    )
    parts = stored(parts, "manifest-parts")
    level = rows.join(checked_broadcast(parts), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")
    levels = [stored(level, "manifest-leaves")]
    highest = parts.agg(F.coalesce(F.max("rise"), F.lit(0)).alias("n")).first()["n"]
    for _ in range(0, highest, STORED_EVERY):
        subtrees = _subtrees(levels[-1]).select("tree", "place", "rise", F.col("nodes.digest").alias("digests"))
        levels.append(stored(subtrees.mapInArrow(_roots_of, "tree string, place long, digest string, rise int"), "manifest-level"))
    return Forest(levels)


def _paths_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every node of every subtree: the siblings inside, then those of the subtree's root."""
    for batch in batches:
        for i in range(batch.num_rows):
            nodes = batch.column("nodes")[i].values
            rise = min(STORED_EVERY, batch.column("rise")[i].as_py())
            levels = grow(nodes.field("digest").to_pylist(), rise)
            above = [batch.column(side)[i].as_py() for side in ("before", "after")]
            before, after = [], []
            for at in range(len(nodes)):
                ups = [(level, at >> up) for up, level in enumerate(levels[:-1])]
                before.append([level[p - 1] if p & 1 else "" for level, p in ups] + above[0])
                after.append(["" if p & 1 else "".join(level[p + 1:p + 2]) for level, p in ups] + above[1])
            side = pa.list_(pa.string())
            columns = [pa.repeat(batch.column("tree")[i], len(nodes)), *nodes.flatten(), pa.array(before, side), pa.array(after, side)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", *[f.name for f in nodes.type], "before", "after"])


def paths(forest: Forest, above: DataFrame, *payload: str) -> DataFrame:
    """The way from every leaf up: (tree, place, digest, payload, before, after).

    ``before`` and ``after`` hold, level by level, the sibling to the left and to
    the right, empty where there is none. ``above`` (tree, before, after) is the
    way on from each root.
    """
    found = forest.levels[-1].select("tree", "place", *([] if len(forest.levels) > 1 else ["digest", *payload])).join(above, "tree")
    for i in range(len(forest.levels) - 2, -1, -1):
        level, extra = forest.levels[i], payload if i == 0 else ()
        subtrees = _subtrees(level, *extra).join(found.select("tree", "place", "before", "after"), ["tree", "place"])
        kinds = ", ".join(f"{c} {level.schema[c].dataType.simpleString()}" for c in ("tree", "place", "digest", *extra))
        found = subtrees.mapInArrow(_paths_in, f"{kinds}, before array<string>, after array<string>")
    return found


@dataclass
class Manifest:
    """The trees of all groups, and the tree over their roots."""

    groups: Forest
    top: Forest
    payload: tuple[str, ...]

    def root(self) -> str | None:
        """The digest of the whole dataset; None for an empty one."""
        row = self.top.roots.first()
        return row["root"] if row else None

    def proofs(self) -> DataFrame:
        """(payload, leaf, subroot, root, before, after): for every row the siblings that lead from its leaf to the root."""
        nothing = F.array().cast("array<string>")
        top = paths(self.top, self.top.roots.select("tree", nothing.alias("before"), nothing.alias("after")), "group")
        above = top.select(F.col("group").alias("tree"), "before", "after")
        roots = self.groups.roots.withColumnRenamed("root", "subroot").crossJoin(F.broadcast(self.top.roots.select("root")))
        return (
            paths(self.groups, above, *self.payload).join(checked_broadcast(roots), "tree")
            .select(*self.payload, F.col("digest").alias("leaf"), "subroot", "root", "before", "after")
        )


def build_manifest(rows: DataFrame, leaf: Column, order: str = "doc_id", group: str = "lang", carry: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``rows``: a tree per value of ``group`` with the leaves in the order of ``order``, and one over the groups.

    Groups come in the order of their UTF-8 bytes, null first as a group of its
    own; null keys come first in a group, and equal keys in the order of their
    leaves, so repeated rows have a leaf each. ``carry`` names further columns
    that the proofs are to show beside ``order``. An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), rows[group].cast("string")), F.lit(""))
    extra = {k: v for k, v in (carry or {}).items()}
    leaves = rows.select(tree.alias("tree"), leaf.alias("digest"), rows[order].alias(order), *[v.alias(k) for k, v in extra.items()])
    groups = plant(leaves, [order])
    tops = groups.roots.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("group"))
    return Manifest(groups, plant(tops, ["group"]), (order, *extra))


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of a proof."""
    return F.aggregate(F.arrays_zip(before.alias("b"), after.alias("a")), leaf, lambda node, s: F.sha2(F.concat(s["b"], node, s["a"]), 256))
