"""Exact deduplication through an extendible-hash index on shared files, in DataFrame operations only.

Every text is reduced to a 64-bit hash of its normal form. The hashes form an
extendible-hash index: a directory addressed by leading hash bits doubles until
no bucket is overfull, and a bucket that fits keeps fewer bits than the
directory has. The index is written to shared files, each bucket whole in the
file of its owner task. Texts are moved only for chains, that is hashes held by
several documents; there the bytes themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.tables import named_by_text, only, texts, without
from gamepulse.operators.util import checked_broadcast
from gamepulse.sources.warehouse import stored

# Chains a bucket holds before it is split.
BUCKET_CHAINS = 4096
# Most leading hash bits the directory uses; it has at most 2 ** 16 entries and is safe to broadcast.
DIRECTORY_BITS = 16


def normal_form(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space.

    The pattern leaves single spaces alone, which are already right.
    """
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _slot(hashed: Column, depth: int) -> Column:
    """The first ``depth`` bits of a hash, as a number."""
    return F.shiftrightunsigned(hashed, 64 - depth) if depth else F.lit(0).cast("long")


def directory(chains: DataFrame, bucket_chains: int = BUCKET_CHAINS) -> DataFrame:
    """(slot, bucket): the bucket of every used slot of the directory, for ``chains`` with one row per hash ``h``.

    Slots are counted once at the finest depth; doubling then works on those
    counts. A bucket is named by its depth and leading bits. One that is
    overfull at the last depth stays so and is still handled whole.
    """
    fine = stored(
        chains.groupBy(_slot(F.col("h"), DIRECTORY_BITS).alias("slot")).agg(F.count(F.lit(1)).alias("n")), "slots"
    )
    at = lambda depth: F.shiftrightunsigned("slot", DIRECTORY_BITS - depth)
    depth = 0
    while depth < DIRECTORY_BITS and not (
        fine.groupBy(at(depth)).agg(F.sum("n").alias("n")).where(F.col("n") > bucket_chains).isEmpty()
    ):
        depth += 1
    levels = fine.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftrightunsigned(slot, {DIRECTORY_BITS} - depth)"))
    fits = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("n")).where(
        (F.col("n") <= bucket_chains) | (F.col("depth") == depth)
    )
    return (
        levels.select("slot", "depth", "prefix").join(fits, ["depth", "prefix"])
        .groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("bucket"))
    )


def build_index(keys: DataFrame, bucket_chains: int = BUCKET_CHAINS) -> DataFrame:
    """Write and return the index of ``keys`` (doc_id, h): one row per chain with its bucket and length.

    Repeated hashes are combined before the shuffle, so a text held by a third
    of all documents is one row per task.
    """
    chains = stored(keys.groupBy("h").agg(F.count(F.lit(1)).alias("chain")), "chains")
    slots = F.broadcast(directory(chains, bucket_chains))
    owned = chains.withColumn("slot", _slot(F.col("h"), DIRECTORY_BITS)).join(slots, "slot").drop("slot")
    return stored(owned.repartition("bucket").sortWithinPartitions("bucket", "h"), "index")


def exact_duplicates(docs: DataFrame, bucket_chains: int = BUCKET_CHAINS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their normal forms are. ``keep_id`` is the smallest
    doc_id among equal texts and that document is ``kept``. A null text is the
    empty one, so null, empty and (after normalising) equal texts group as any
    other. Rows that repeat a doc_id are one document: they stay or go
    together, and each counts in ``group_size``. A null doc_id is never the one
    kept unless its whole group has none.
    """
    text = normal_form(F.col("text"))
    keys = stored(
        texts(docs).select("doc_id", text.alias("text"))
        .select("doc_id", F.xxhash64("text").alias("h"), F.unhex(F.sha2("text", 256)).alias("digest")),
        "keys",
    )
    index = build_index(keys, bucket_chains)
    # Members of chains longer than one fetch their texts, which are compared byte by byte in the grouping.
    members = keys.join(index.where("chain > 1"), "h").select(
        F.col("doc_id").alias("id"), "bucket", "h", "digest"
    )
    members = stored(members, "members")
    wanted = checked_broadcast(members.select("id").distinct())
    full = texts(docs).join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    full = full.select("doc_id", text.alias("text"))
    equal = full.groupBy(F.xxhash64("text").alias("h"), "text").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("size")
    )
    # A class is addressed by hash and digest. Should two different texts ever share both, fail rather than merge them.
    classes = equal.groupBy("h", F.unhex(F.sha2("text", 256)).alias("digest")).agg(
        F.min("least").alias("least"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts")
    ).select(
        "h", "digest", "least",
        F.when(F.col("texts") == 1, F.col("size")).otherwise(
            F.raise_error(F.lit("two different texts share a hash and a digest")).cast("long")
        ).alias("size"),
    )
    found = keys.join(classes, ["h", "digest"], "left")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    That is the row with the smallest doc_id. Of rows that repeat both doc_id
    and text one stays; rows that share a doc_id only are different documents.
    """
    found = stored(exact_duplicates(named_by_text(docs)).select("doc_id", "kept"), "exact-duplicates")
    rest = without(docs, found.where("NOT kept"))
    again = stored(found.where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-rows")
    if again.isEmpty():
        return rest
    return without(rest, again).unionByName(only(rest, again).dropDuplicates(["doc_id", "text"]))
