"""Near-duplicate detection on SimHash fingerprints through a table of pivot distances.

A pivot is a reference fingerprint. The table holds, for many pivots, the
fingerprints close to each and their Hamming distance. For links at two bits
the pivots are all words within one bit of some fingerprint: two fingerprints at
most two bits apart are both within one bit of a common pivot, and two that are
further apart differ by more than two at the pivot that equals one of them, so
they never meet in the table and are discarded without a pair being formed.

A pivot has at most 65 fingerprints within one bit, however many near copies the
corpus holds. The table therefore grows in proportion to the distinct
fingerprints, and no group of near copies is ever paired with itself.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gamepulse.llm.tables import map_texts, named_by_text, texts, without
from gamepulse.operators.graph import connected_components
from gamepulse.sources.warehouse import stored

SHINGLE_WORDS = 3
HASH_SEED = 42


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero for a text without words."""
    found = text.encode().lower().split()
    if not found:
        return 0
    parts = [found[i:] for i in range(words)] if len(found) >= words else [[b" ".join(found)]]
    shingles = map(b" ".join, zip(*parts))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document; ``fp`` holds the fingerprint's bits as a signed long."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(texts(docs), work, f"doc_id {kind}, fp long")


def pivot_distances(distinct: DataFrame) -> DataFrame:
    """(pivot, fp, distance): every word within one bit of a fingerprint, with that fingerprint."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    near = distinct.select("fp", F.explode(flips).alias("flip"))
    return near.select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("pivot"), "fp", (F.col("flip") != 0).cast("int").alias("distance")
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): links that connect exactly the fingerprints at most ``max_bits`` (0 to 2) apart.

    At each pivot every fingerprint is linked with the smallest one there, after
    their distance is checked. All fingerprints at a pivot are within two bits of
    each other, so these links join the same groups as all pairs would.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("pivots within one bit find links of at most two bits")
    at = Window.partitionBy("pivot").orderBy("fp")
    if max_bits == 1:  # a link of one bit joins a fingerprint with a pivot that is itself a fingerprint
        own = distinct.select(F.col("fp").alias("pivot"))
        met = pivot_distances(distinct).where("distance = 1").join(own, "pivot")
        return met.select(F.col("pivot").alias("a"), F.col("fp").alias("b"))
    met = pivot_distances(distinct).select("pivot", "fp", F.first("fp").over(at).alias("least"))
    bits = F.bit_count(F.col("fp").bitwiseXOR(F.col("least")))
    return met.where((F.col("fp") != F.col("least")) & (bits <= max_bits)).select(
        F.col("least").alias("a"), F.col("fp").alias("b")
    )


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart. Texts without words (null, empty, white space) have the
    fingerprint zero and are linked like any other. Rows that repeat a doc_id
    give one output row each.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(
        prints.groupBy("fp").agg(F.min("doc_id").alias("label")), "distinct-fingerprints"
    )
    links = linked_fingerprints(distinct.select("fp"), max_bits)
    groups = connected_components(distinct.select(F.col("fp").alias("s"), "label"), links)
    return prints.join(groups.withColumnRenamed("s", "fp"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("label").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = 2) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each group, all columns unchanged.

    Rows that share a doc_id only are different documents; rows that repeat both
    doc_id and text stay or go together.
    """
    return without(docs, simhash_groups(named_by_text(docs), words, max_bits).where("doc_id != component_id"))
