"""K-d tree sharding: documents are split at weighted medians until every leaf holds its share of bytes.

Each level splits all nodes at once, each along the metadata dimension in which
it is widest. The medians are found from histograms that Spark sums; only those
and the tree itself, whose sizes depend on the number of shards alone, reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.sources.warehouse import stored

SHARDS = 8
# Bits of a place along a dimension: its value, then a tie-breaking hash.
VALUE_BITS = 24
TIE_BITS = 39
# Bins of one histogram round, as bits.
BIN_BITS = 9
# A median may be off by this share of its node's bytes.
TOLERANCE = 0.0005
# Groups of equal texts above this share of a shard get their shard before the others are split around them.
HEAVY_SHARE = 0.02
# Hash buckets in which the rows of a shard are numbered.
SLOT_BUCKETS = 1024


def _hash_bits(bits: int, *columns: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)


def _settle(groups: list[tuple[int, int]], room: list[float]) -> dict[int, int]:
    """The shard of every group (name, bytes) that fits whole in one, largest first; takes their bytes from ``room``."""
    homes = {}
    for name, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        shard = max(range(len(room)), key=room.__getitem__)
        if size <= room[shard]:
            homes[name] = shard
            room[shard] -= size
    return homes


def _places(docs: DataFrame, dimensions: tuple[str, ...], shards: int) -> tuple[DataFrame, list[float]]:
    """Per document its size, text checksum, and its place along every dimension (the text's size is the first).

    Documents of heavy groups have their shard as ``home``. Also returns the
    bytes that each shard has room for besides them.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    scaled = F.least(F.lit(2**VALUE_BITS - 1), F.floor(F.log2(size) * 2 ** (VALUE_BITS - 5))).cast("long")
    names = [F.when(docs[d].isNull(), F.lit(0).cast("long")).otherwise(_hash_bits(VALUE_BITS, docs[d])) for d in dimensions]
    rows = stored(
        docs.select(
            docs["doc_id"], size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("same"), F.array(scaled, *names).alias("values"),
        ),
        "shard-rows",
    )
    # Copies take the metadata of one of them, so that they lie in the same place.
    copies = rows.groupBy("same").agg(F.count(F.lit(1)).alias("n"), F.min("values").alias("common")).where("n > 1")
    rows = rows.join(copies.drop("n"), "same", "left").withColumn("values", F.coalesce("common", "values")).drop("common")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    # Fewer than shards / HEAVY_SHARE groups can be this heavy.
    heavy = rows.groupBy("same").agg(F.sum("size").alias("n")).where(F.col("n") > HEAVY_SHARE * total / shards).collect()
    room = [total / shards] * shards
    homes = _settle([(r["same"], r["n"]) for r in heavy], room)
    found = docs.sparkSession.createDataFrame([(r["same"], True, homes.get(r["same"])) for r in heavy], "same long, heavy boolean, home int")
    rows = rows.join(F.broadcast(found), "same", "left")
    # Only a group that fits in no shard is scattered.
    scattered = F.col("heavy") & F.col("home").isNull()
    tie = F.when(scattered, _hash_bits(TIE_BITS, "doc_id", "same")).otherwise(_hash_bits(TIE_BITS, "same"))
    return rows.select(
        "doc_id", "size", "text_crc32", "home",
        F.transform("values", lambda v: F.shiftleft(v, TIE_BITS).bitwiseOR(tie)).alias("places"),
        F.lit(0).alias("node"),
    ), room


def _medians(rows: DataFrame, nodes: dict[int, tuple[int, float]]) -> dict[int, int]:
    """The place at which each node is to be cut, given its dimension and the share of bytes wanted below.

    Each round sums the bytes per bin of the range that still holds the cut and
    goes on in one bin, until a bin is lighter than the tolerance or one place wide.
    """
    spark = rows.sparkSession
    bits = VALUE_BITS + TIE_BITS
    low = dict.fromkeys(nodes, 0)
    need: dict[int, float] = {}
    total: dict[int, int] = {}
    cuts: dict[int, int] = {}
    while len(cuts) < len(nodes):
        step = max(0, bits - BIN_BITS)
        ask = [(n, nodes[n][0], low[n], min(2**63 - 1, low[n] + (1 << bits))) for n in nodes if n not in cuts]
        wanted = F.broadcast(spark.createDataFrame(ask, "node int, dim int, low long, high long"))
        place = F.col("places")[F.col("dim")]
        bins: dict[int, dict[int, int]] = {a[0]: {} for a in ask}
        for r in (
            rows.join(wanted, "node").where((place >= F.col("low")) & (place < F.col("high")))
            .groupBy("node", F.shiftright(place - F.col("low"), step).alias("bin")).agg(F.sum("size").alias("n")).collect()
        ):
            bins[r["node"]][r["bin"]] = r["n"]
        for node, sums in bins.items():
            if node not in total:
                total[node] = sum(sums.values())
                need[node] = total[node] * nodes[node][1]
            for at in sorted(sums):
                if need[node] > sums[at]:
                    need[node] -= sums[at]
                    continue
                low[node] += at << step
                if step == 0 or sums[at] <= TOLERANCE * total[node]:
                    cuts[node] = low[node] + (1 << step if 2 * need[node] > sums[at] else 0)
                break
            else:
                cuts[node] = low[node]
        bits = step
    return cuts


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = ("lang", "source"), target_bytes: int | None = None
) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus one; shards have nearly equal sums
    of it. ``slot`` numbers a shard's rows from 0 without gaps.
    ``target_bytes``, when given, sets the number of shards instead. Null texts
    are empty and null metadata is a value of its own. Equal texts lie in one
    shard unless no shard has room for them all; repeated rows are placed like
    copies. An empty table gives no rows.
    """
    if target_bytes:
        size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n")).first()["n"]
        shards = max(1, math.ceil((size or 0) / target_bytes))
    placed, room = _places(docs, dimensions, shards)
    placed = stored(placed, "shard-places")
    rows = placed.where("home IS NULL").drop("home")
    count = len(dimensions) + 1
    leaves = {0: (0, shards)}  # node: its first shard and how many it will hold
    whole: list[int] | None = None
    while any(n > 1 for _, n in leaves.values()):
        if whole:
            rows = stored(rows, "shard-level")
        value = lambda i: F.shiftright(F.col("places")[i], TIE_BITS)
        spans = rows.groupBy("node").agg(*[(F.max(value(i)) - F.min(value(i))).alias(f"w{i}") for i in range(count)]).collect()
        width = {r["node"]: [r[f"w{i}"] for i in range(count)] for r in spans}
        whole = whole or width.get(0, [0] * count)
        widest = lambda node: max(range(count), key=lambda i: width.get(node, whole)[i] / max(1, whole[i]))
        below_share = lambda first, n: sum(room[first:first + n // 2]) / max(1.0, sum(room[first:first + n]))
        split = {node: (widest(node), below_share(*leaf)) for node, leaf in leaves.items() if leaf[1] > 1}
        cuts = _medians(rows, split)
        grown: dict[int, tuple[int, int]] = {}
        moves = []
        for node, (first, n) in leaves.items():
            below, above = 2 * node + 1, 2 * node + 2
            if n == 1:
                grown[below] = first, 1
                moves.append((node, 0, 2**63 - 1, below, below))
            else:
                grown[below], grown[above] = (first, n // 2), (first + n // 2, n - n // 2)
                moves.append((node, split[node][0], cuts[node], below, above))
        tree = F.broadcast(rows.sparkSession.createDataFrame(moves, "node int, dim int, cut long, below int, above int"))
        side = F.when(F.col("places")[F.col("dim")] < F.col("cut"), F.col("below")).otherwise(F.col("above"))
        rows = rows.join(tree, "node").select("doc_id", "size", "text_crc32", "places", side.alias("node"))
        leaves = grown
    final = F.broadcast(rows.sparkSession.createDataFrame([(n, s) for n, (s, _) in leaves.items()], "node int, shard int"))
    columns = ["doc_id", "size", "text_crc32", "shard"]
    settled = placed.where("home IS NOT NULL").withColumnRenamed("home", "shard").select(*columns)
    everyone = rows.join(final, "node").select(*columns).unionByName(settled)
    placed = stored(everyone.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS))), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return placed.withColumn("i", F.row_number().over(within) - 1).join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("i")).alias("slot")
    )
