"""Connected components by contracting an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.sources.warehouse import stored


def _ranked(column: str) -> Column:
    """The node with its rank in front, so that the smallest rank wins."""
    return F.struct(F.xxhash64(column).alias("h"), F.col(column).alias("n"))


def connected_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every node the smallest initial label of its connected component.

    ``labels``: (s, label) with one row per node; ``edges``: (a, b), undirected,
    between nodes of ``labels``. In each round every node joins the
    smallest-ranked node among itself and its neighbours, and the edges are
    rewritten between the joined nodes; edges inside one joined node vanish.
    Ranks are hashes, so a constant share of the nodes of any shape disappears
    per round and a long chain takes logarithmically many rounds, not one per
    link. Each round is written to the shared folder.

    A node with very many neighbours is only ever the repeated key of a partial
    aggregate or of a join whose other side has one row per node, which
    adaptive execution splits.
    """
    live = stored(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "edges")
    roots = stored(
        live.select(F.col("a").alias("s")).union(live.select("b")).distinct().withColumn("root", F.col("s")),
        "roots",
    )
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        best = both.groupBy("a").agg(F.min(_ranked("b")).alias("m"))
        parent = stored(best.select("a", F.least("m", _ranked("a"))["n"].alias("p")), "parents")
        roots = stored(
            roots.join(parent.withColumnRenamed("a", "root"), "root", "left")
            .select("s", F.coalesce("p", "root").alias("root")),
            "roots",
        )
        onto = parent.select(F.col("a").alias("b"), F.col("p").alias("q"))
        live = stored(
            live.join(parent, "a").join(onto, "b").where(F.col("p") != F.col("q"))
            .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct(),
            "edges",
        )
    named = labels.join(roots, "s", "left").withColumn("root", F.coalesce("root", "s"))
    least = named.groupBy("root").agg(F.min("label").alias("label"))
    return named.select("s", "root").join(least, "root").select("s", "label")
