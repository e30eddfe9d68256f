"""Removal of passages that repeat across documents, by MinHash banding of their paragraphs.

Running text seldom marks where a copied passage begins, so the paragraphs
compared here are its smallest closed parts: sentences and lines, of which
neighbouring ones under five words are joined. Each paragraph of five words or
more gets MinHash bands tuned for high recall.
Paragraphs that collide in a band are verified by the exact Jaccard similarity
of their word shingles, similar ones are joined to components, and of each
component the first paragraph stays. Only runs of repeated paragraphs that
reach ``min_words`` are taken out, so a stock phrase does not cost a document
its sentence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gamepulse.llm.tables import slices, texts, unused_name
from gamepulse.operators.graph import connected_components
from gamepulse.operators.util import checked_broadcast
from gamepulse.sources.warehouse import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
MIN_WORDS = 16
# Paragraphs of a bucket up to which comparing each with the first and the previous one compares all.
SMALL_BUCKET = 3
PARAGRAPH = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")


def band_count(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Bands of one MinHash each that let pairs of ``similarity`` collide with at least ``recall``."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def _joined(run: list[str]) -> list[str]:
    """Neighbouring short parts as paragraphs of at least ``SHINGLE_WORDS`` words, if they have that many in all.

    A paragraph begins where the hash of the next words is smaller than at any
    part less than ``SHINGLE_WORDS`` words away. Borders so depend on nearby
    words only, and copies of a passage are split alike whatever surrounds them.
    """
    words, starts = [], []
    for part in run:
        starts.append(len(words))
        words += part.lower().split()
    last = len(words) - SHINGLE_WORDS
    if last < SHINGLE_WORDS:
        return ["".join(run)]
    marks = [xxh3_64_intdigest(" ".join(words[at: at + SHINGLE_WORDS])) for at in starts]
    out, begin = [], 0
    for i, at in enumerate(starts):
        if SHINGLE_WORDS <= at <= last:
            low, high = i, i + 1
            while at - starts[low - 1] < SHINGLE_WORDS:  # ends at the first part, which is far enough away
                low -= 1
            while high < len(starts) and starts[high] - at < SHINGLE_WORDS:
                high += 1
            if all(marks[i] < marks[j] for j in range(low, high) if j != i):
                out.append("".join(run[begin:i]))
                begin = i
    return [*out, "".join(run[begin:])]


def paragraphs(text: str) -> list[str]:
    """The sentences and lines of ``text``, neighbouring short ones joined; together they give it back."""
    out: list[str] = []
    short: list[str] = []
    for part in PARAGRAPH.findall(text):
        if len(part.split(None, SHINGLE_WORDS - 1)) < SHINGLE_WORDS:
            short.append(part)
            continue
        if short:
            out += _joined(short) if len(short) > 1 else short
            short = []
        out.append(part)
    return out + (_joined(short) if short else [])


def _signatures(hashes: np.ndarray, sizes: np.ndarray, bands: int) -> np.ndarray:
    """One MinHash per band over the word shingles of each paragraph of ``sizes`` words."""
    n = len(hashes) - SHINGLE_WORDS + 1
    shingles = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i: i + n]
        shingles ^= shingles >> np.uint64(31)
    starts = np.cumsum(sizes) - sizes
    edges = np.stack([starts, starts + sizes - SHINGLE_WORDS + 1], axis=1).ravel()
    out = np.empty((len(sizes), bands), np.uint64)
    for band in range(bands):
        mixed = (shingles ^ np.uint64((band + 1) * 0xA24BAED4963EE407 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(30)
        mixed *= np.uint64(0x94D049BB133111EB)
        mixed = np.append(mixed, np.uint64(2**64 - 1))  # the last edge may be the end
        out[:, band] = np.minimum.reduceat(mixed, edges)[::2]
    return out


def paragraph_table(docs: DataFrame, bands: int) -> DataFrame:
    """(doc_id, tag, place, h, bands, words) of every paragraph with at least one word shingle.

    ``h`` hashes the paragraph's lower-case words; ``tag`` hashes the whole text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, places, words, sizes, hashes = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for place, part in enumerate(paragraphs(text)):
                    own = part.lower().split()
                    if len(own) >= SHINGLE_WORDS:
                        rows.append(row)
                        places.append(place)
                        words.append(" ".join(own))
                        sizes.append(len(own))
                        hashes += own
            if rows:
                each = np.fromiter(map(xxh3_64_intdigest, hashes), np.uint64, len(hashes))
                made = _signatures(each, np.array(sizes), bands)
                whole = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(at), "tag": batch.column("tag").take(at),
                    "place": pa.array(places, pa.int32()), "h": whole.view(np.int64),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(rows) + 1) * bands, pa.int32()), pa.array(made.ravel().view(np.int64))
                    ),
                    "words": words,
                })

    return texts(docs).withColumn("tag", F.xxhash64("text")).mapInArrow(
        find, f"doc_id {kind}, tag long, place int, h long, bands array<long>, words string"
    )


def bucket_neighbours(table: DataFrame, bands: int) -> DataFrame:
    """(h, before, first, size): the different paragraphs of every band's bucket with two or more of them.

    ``before`` and ``first`` are paragraphs of the same bucket, in the order of
    the other bands, where similar paragraphs tend to stand together. In a
    bucket of up to ``SMALL_BUCKET`` paragraphs these are all its pairs.
    """
    turned = F.array(*[
        F.struct(F.lit(i).alias("band"), *[F.col("bands")[(i + j) % bands].alias(f"k{j}") for j in range(bands)])
        for i in range(bands)
    ])
    keyed = table.select("h", F.explode(turned).alias("k")).select("h", "k.*")
    # Most paragraphs are alone in their buckets; those leave here, after a map-side combine.
    crowded = keyed.groupBy("band", "k0").agg(F.min("h").alias("x"), F.max("h").alias("y")).where("x < y")
    crowded = stored(crowded.select("band", "k0"), "crowded-buckets")
    met = keyed.join(checked_broadcast(crowded), ["band", "k0"]).distinct()
    bucket = Window.partitionBy("band", "k0")
    order = bucket.orderBy(*[f"k{j}" for j in range(1, bands)], "h")
    return met.select(
        "h", F.lag("h").over(order).alias("before"), F.first("h").over(order).alias("first"),
        F.count(F.lit(1)).over(bucket).alias("size"),
    )


def _shingles(words: str) -> set[str]:
    """The different word shingles of a paragraph."""
    parts = words.split(" ")
    return {" ".join(parts[i: i + SHINGLE_WORDS]) for i in range(len(parts) - SHINGLE_WORDS + 1)}


def verified(pairs: DataFrame, table: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of paragraphs of ``table`` whose shingles have a Jaccard similarity of ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "s"):
            keep = []
            for one, other in zip(batch.column("s").to_pylist(), batch.column("t").to_pylist()):
                s, t = _shingles(one), _shingles(other)
                common = len(s & t)
                keep.append(common >= similarity * (len(s) + len(t) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    used = pairs.select(F.col("a").alias("h")).union(pairs.select("b")).distinct()
    words = stored(table.join(checked_broadcast(used), "h").groupBy("h").agg(F.min("words").alias("words")), "compared-paragraphs")
    both = pairs.join(words.select(F.col("h").alias("a"), F.col("words").alias("s")), "a").join(
        words.select(F.col("h").alias("b"), F.col("words").alias("t")), "b"
    )
    return both.select("a", "b", "s", "t").mapInArrow(compare, "a long, b long")


def shingle_rows(members: DataFrame) -> DataFrame:
    """(h, shingle): a hash of every different word shingle of ``members`` (h, words)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            made = [{xxh3_64_intdigest(s) for s in _shingles(words)} for words in batch.column("words").to_pylist()]
            sizes = np.fromiter(map(len, made), np.int64, len(made))
            hashes = np.fromiter((h for own in made for h in own), np.uint64, sizes.sum())
            owner = batch.column("h").take(pa.array(np.repeat(np.arange(len(made)), sizes)))
            yield pa.RecordBatch.from_arrays([owner, pa.array(hashes.view(np.int64))], ["h", "shingle"])

    return members.select("h", "words").mapInArrow(split, "h long, shingle long")


def rare_shingles(members: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """(h, size, common, shingle) and (shingle, typical): the rarest shingles of ``members`` (h, words) that others share.

    Two sets with a Jaccard similarity of at least ``similarity`` share one of
    their rarest shingles: of n shingles, the first n - ceil(similarity * n) + 1
    in any order common to all sets. So no similar pair is lost, and a phrase
    that many paragraphs have makes no pairs. ``common`` counts the shingles of
    a paragraph that any other has. ``typical`` is the paragraph with
    the shingle that has the fewest rare ones: where many vary one sentence,
    the sentence itself.
    """
    parts = stored(shingle_rows(members), "crowded-shingles")
    shared = parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = stored(
        parts.join(shared, "shingle", "left").groupBy("h").agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("set")
        ),
        "ranked-shingles",
    )
    size = F.size("set")
    rarest = F.slice("set", F.lit(1), size - F.ceil(size * similarity - 1e-9).cast("int") + 1)
    common = F.size(F.filter("set", lambda x: x["n"] > 1))
    keys = ranked.select("h", size.alias("size"), common.alias("common"), F.explode(rarest).alias("k")).where("k.n > 1")
    rank = F.struct(F.col("set")[0]["n"].alias("n"), "h")
    typical = ranked.select(rank.alias("rank"), F.explode("set").alias("k")).where("k.n > 1")
    typical = typical.groupBy("k.shingle").agg(F.max("rank")["h"].alias("typical"))
    return stored(keys.select("h", "size", "common", "k.shingle"), "rare-shingles"), stored(typical, "typical-paragraphs")


def pairs_between_groups(keys: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(a, b): all pairs that share a shingle of ``keys`` and can be similar, but are in different ``groups``."""
    named = keys.join(checked_broadcast(groups.withColumnRenamed("s", "h")), "h", "left")
    named = named.withColumn("label", F.coalesce("label", "h"))
    mixed = named.groupBy("shingle").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    named = stored(named.join(mixed.select("shingle"), "shingle"), "shingles-between-groups")
    one, other = (named.select("shingle", *[F.col(c).alias(c + end) for c in ("h", "label", "common", "size")]) for end in "ab")
    # Two paragraphs share at most the shingles that others have.
    near = F.least("commona", "commonb") * (1 + similarity) >= similarity * (F.col("sizea") + F.col("sizeb")) - 1e-9
    met = one.join(other, "shingle").where((F.col("labela") < F.col("labelb")) & near)
    return met.select(F.least("ha", "hb").alias("a"), F.greatest("ha", "hb").alias("b")).distinct()


def similar_groups(table: DataFrame, bands: int, similarity: float) -> DataFrame:
    """(s, label): the paragraphs of ``table`` that are linked to others by similarity, with their group's label.

    Every similar pair that collides in a band ends in one group. Neighbours in
    the buckets are compared first. Paragraphs of buckets too large for that
    are compared with the typical ones that share a rare shingle, which joins
    large groups by few links, and then with all others that share one and are
    still in a different group.
    """
    near = stored(bucket_neighbours(table, bands), "bucket-neighbours")
    pairs = near.select("h", F.explode(F.array("before", "first")).alias("other"))
    links = stored(verified(_ordered(pairs), table, similarity), "paragraph-links")
    crowded = stored(near.where(F.col("size") > SMALL_BUCKET).select("h").distinct(), "crowded-paragraphs")
    if crowded.isEmpty():
        return _grouped(links)
    members = table.join(checked_broadcast(crowded), "h").groupBy("h").agg(F.min("words").alias("words"))
    keys, typical = rare_shingles(members, similarity)
    pairs = keys.join(typical, "shingle").select("h", F.col("typical").alias("other"))
    links = stored(links.union(verified(_ordered(pairs), table, similarity)), "paragraph-links")
    groups = _grouped(links)
    pairs = stored(pairs_between_groups(keys, groups, similarity), "crowded-pairs")
    more = stored(verified(pairs, table, similarity), "crowded-links")
    return groups if more.isEmpty() else _grouped(links.union(more))


def _ordered(pairs: DataFrame) -> DataFrame:
    """(a, b): the different ``pairs`` (h, other), smaller one first."""
    pairs = pairs.where("other != h").select(F.least("h", "other").alias("a"), F.greatest("h", "other").alias("b"))
    return stored(pairs.distinct(), "paragraph-pairs")


def _grouped(links: DataFrame) -> DataFrame:
    """(s, label): every paragraph of ``links`` with the smallest one it is linked to."""
    nodes = links.select(F.col("a").alias("s")).union(links.select("b")).distinct()
    return stored(connected_components(nodes.withColumn("label", F.col("s")), links), "paragraph-groups")


def repeated_paragraphs(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, tag, gone): per document its paragraphs that repeat an earlier one, with that one's document.

    Earlier means a smaller doc_id, or a smaller place in the same document.
    """
    bands = band_count(similarity, recall)
    table = stored(paragraph_table(docs, bands), "paragraphs")
    groups = similar_groups(table, bands, similarity)
    named = table.select("doc_id", "tag", "place", "h").join(
        checked_broadcast(groups.withColumnRenamed("s", "h")), "h", "left"
    ).select("doc_id", "tag", "place", F.coalesce("label", "h").alias("label"))
    here = F.struct("doc_id", "tag", "place")
    firsts = stored(
        named.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min(here).alias("first")).where("n > 1").drop("n"),
        "repeated-paragraphs",
    )
    later = named.join(checked_broadcast(firsts), "label").where(here != F.col("first"))
    return later.groupBy("doc_id", "tag").agg(
        F.collect_set(F.struct("place", F.col("first.doc_id").alias("of"))).alias("gone")
    )


def removed_runs(parts: list[str], gone: list, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """The runs (first, after last) of repeated paragraphs with at least ``min_words`` words in all.

    Parts too short to be compared belong to a run when repeated ones stand on both sides.
    """
    runs: list[tuple[int, int]] = []
    for place in sorted(gone):
        if runs and all(len(p.split()) < SHINGLE_WORDS for p in parts[runs[-1][1]: place]):
            runs[-1] = runs[-1][0], place + 1
        else:
            runs.append((place, place + 1))
    return [(a, b) for a, b in runs if sum(len(p.split()) for p in parts[a:b]) >= min_words]


def _with_gone(docs: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, str]:
    """``docs`` with the repeated paragraphs of each row in one more column, and that column's name."""
    name = unused_name(docs, "gone")
    found = stored(repeated_paragraphs(docs, similarity, recall), "paragraphs-by-document")
    own = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    both = docs.join(checked_broadcast(found), docs["doc_id"].eqNullSafe(found["doc_id"]) & (own == found["tag"]), "left")
    return both.select(*[docs[c] for c in docs.columns], found["gone"].alias(name)), name


def removed_passages(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per passage taken out: doc_id, start and n_chars in its text, n_words, passage, kept_doc_id.

    ``kept_doc_id`` is the document whose copy stays (of the passage's first
    paragraph). Null, empty and short texts have no passages; rows that repeat
    both doc_id and text count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_chars", "n_words", "passage", "kept_doc_id"]
        for batch in slices(batches):
            id_type = batch.column("doc_id").type
            types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.string(), id_type]
            out = []
            for doc_id, text, gone in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "gone"))):
                parts, of = paragraphs(text), {g["place"]: g["of"] for g in gone}
                for a, b in removed_runs(parts, list(of), min_words):
                    passage = "".join(parts[a:b])
                    start = sum(map(len, parts[:a]))
                    out.append((doc_id, start, len(passage), len(passage.split()), passage, of[a]))
            columns = list(zip(*out)) or repeat([], len(names))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows, _ = _with_gone(docs.select("doc_id", "text"), similarity, recall)
    return rows.where("gone IS NOT NULL").mapInArrow(
        cut, f"doc_id {kind}, start long, n_chars long, n_words long, passage string, kept_doc_id {kind}"
    )


def remove_repeated_passages(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with every repeated passage but its first copy cut from ``text``; all rows and columns stay."""

    names = docs.columns
    rows, found = _with_gone(docs, similarity, recall)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = batch.column("text").to_pylist()
            for row, gone in enumerate(batch.column(found).to_pylist()):
                if gone:
                    parts = paragraphs(values[row])
                    for a, b in reversed(removed_runs(parts, [g["place"] for g in gone], min_words)):
                        del parts[a:b]
                    values[row] = "".join(parts)
            columns = {n: batch.column(n) for n in names} | {"text": pa.array(values, batch.column("text").type)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(cut, docs.schema)
