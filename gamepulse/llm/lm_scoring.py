"""Cross-entropy difference of documents under a target and a background model of word pairs.

Both models predict each word of a text, and its end, from the word before. They
share one vocabulary, all words of the corpus, and are matched in size: counts
of the background are scaled to as many words as the target has.

The counts are a Spark table that grows with the corpus. Documents are dealt
into slices of a few megabytes, and every slice asks for the totals of its
distinct pairs and words once. However frequent a word is, it is then one entry
per slice, so no task gets more of the table than others.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from gamepulse.llm.tables import texts
from gamepulse.operators.util import checked_broadcast
from gamepulse.sources.warehouse import stored

# Text handled together by one task.
SLICE_BYTES = 4 * 1024 * 1024
# Weight of the word's own frequency in the prediction from the word before, in observations.
PRIOR = 16.0
# Odd factors that make one number of the hashes of two neighbouring words.
BEFORE, AFTER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def word_pairs(values: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the word before and of the pair at every prediction, and how many predictions each text has.

    A text of n words has n + 1 predictions, the last being its end; one without
    words has none. The start and the end are one mark. Keys of words are odd,
    those of pairs even. ASCII capitals count as small letters.
    """
    words = [v.encode().lower().split() for v in values]
    sizes = np.array([len(w) + 1 if w else 0 for w in words], dtype=np.int64)
    before = np.zeros(sizes.sum(), np.uint64)
    inside = np.ones(len(before), bool)
    inside[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    before[inside] = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64)
    after = np.append(before[1:], np.zeros(min(1, len(before)), np.uint64))
    return before | np.uint64(1), (before * BEFORE + after * AFTER) & ~np.uint64(1), sizes


def packed(counts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``counts``, cut at ``ends``, compressed; most are small, so equal bytes of all numbers of a piece are put together."""
    pack = ZstdCompressor(level=1).compress
    pieces = np.split(counts.astype("<u8"), ends[:-1]) if len(ends) else []
    return pa.array([pack(p.view(np.uint8).reshape(-1, 8).T.tobytes()) for p in pieces], pa.binary())


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """All counts of a column made by ``packed``, in order."""
    unpack = ZstdDecompressor().decompress
    pieces = [np.frombuffer(unpack(v), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel() for v in column.to_pylist()]
    return np.concatenate(pieces) if pieces else np.zeros(0, "<u8")


def _count_slice(parts: int):
    """Counts the keys of one slice; gives a row for each part of the key range, with keys in order."""

    def count(table: pa.Table) -> pa.Table:
        before, pairs, sizes = word_pairs(table["text"].to_pylist())
        target = np.repeat(table["is_target"].to_numpy(), sizes)
        keys, place, n = np.unique(np.append(before, pairs), return_inverse=True, return_counts=True)
        wanted = np.bincount(place, weights=np.append(target, target), minlength=len(keys))
        part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        ends = np.append(np.flatnonzero(np.diff(part)) + 1, len(keys)) if len(keys) else np.zeros(0, int)
        spans = list(zip(np.append(0, ends[:-1]), ends))
        return pa.table({
            "part": pa.array([int(part[a]) for a, _ in spans], pa.int64()),
            "slice": pa.array([table["slice"][0].as_py()] * len(spans), pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            "n": packed(n, ends), "target": packed(wanted, ends),
        })

    return count


def _total_part(table: pa.Table) -> pa.Table:
    """Sums one part of the key range and tells each slice how often its keys occur in all others, in their order.

    Most pairs occur nowhere else, so that these answers are mostly zeros and pack well.
    The first row also tells how many words the part has and how often they occur.
    """
    keys, place = np.unique(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64), return_inverse=True)
    counts = [unpacked(table[c]) for c in ("n", "target")]
    sums = [np.bincount(place, weights=c) for c in counts]
    ends = np.cumsum([len(k) // 8 for k in table["keys"].to_pylist()])
    word = (keys & np.uint64(1)).astype(bool)
    first = lambda value: pa.array([int(value)] + [0] * (table.num_rows - 1), pa.int64())
    answers = [packed(s[place] - c, ends) for s, c in zip(sums, counts)]
    return pa.table({
        "slice": table["slice"], "part": table["part"], "n": answers[0], "target": answers[1],
        "words": first(word.sum()), "n_all": first(sums[0][word].sum()), "target_all": first(sums[1][word].sum()),
    })


def losses(before: np.ndarray, after: np.ndarray, pair: np.ndarray, total: float, words: int) -> np.ndarray:
    """Bits lost at each prediction, from the counts of the word before, the word itself, the pair, and all words."""
    alone = (after + PRIOR / words) / (total + PRIOR)
    return -np.log2((pair + PRIOR * alone) / (before + PRIOR))


def _score_slice(words: int, n_all: int, target_all: int):
    """Scores the documents of one slice with the totals that were gathered for it."""
    scale = target_all / n_all if target_all else 1.0

    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        before, pairs, sizes = word_pairs(docs["text"].to_pylist())
        keys, place = np.unique(np.append(before, pairs), return_inverse=True)
        totals = totals.sort_by("part")
        doc = np.repeat(np.arange(len(sizes)), sizes)
        # A document's own words do not speak for it: both models leave them out.
        _, at, own = np.unique(np.append(doc, doc) * len(keys) + place, return_inverse=True, return_counts=True)
        own = own[at]
        ends = np.cumsum(sizes)
        following = np.arange(1, len(doc) + 1)
        following[ends[sizes > 0] - 1] = (ends - sizes)[sizes > 0]
        size = sizes[doc]
        marked = docs["is_target"].to_numpy()[doc]
        means = []
        for column, mine, factor, total in (("target", marked, 1.0, target_all), ("n", np.ones_like(marked), scale, n_all)):
            others = unpacked(totals[column])
            if len(others) != len(keys):
                raise ValueError("the totals do not belong to these documents")
            counted = np.tile(mine, 2)
            known = others + np.bincount(place, weights=counted, minlength=len(keys))
            rest = (known[place] - own * counted) * factor
            seen, pair = np.split(rest, 2)
            loss = losses(seen, seen[following], pair, (total - size * mine) * factor, words)
            means.append(np.bincount(doc, weights=loss, minlength=len(sizes)) / np.maximum(sizes, 1))
        return pa.table({
            "doc_id": docs["doc_id"], "n_tokens": sizes, "target_loss": means[0], "background_loss": means[1],
            "difference": means[0] - means[1],
        })

    return score


def score_against_target(docs: DataFrame, target_ids: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per document: doc_id, n_tokens, target_loss, background_loss, difference (bits per token).

    The background model is counted over all of ``docs``, the target model over
    those whose doc_id is in ``target_ids``; a document is scored by the counts
    of all others. A lower ``difference`` is closer to the target. Tokens are
    words and the end of the text. Null and empty texts have none and a
    difference of zero. Repeated rows are scored, and counted, as often as they
    occur; repeated target ids count once. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text").cast("long")).alias("n")).first()["n"] or 0
    slices = math.ceil(size / slice_bytes) + 1
    marks = checked_broadcast(target_ids.select(F.col("doc_id").alias("id")).distinct())
    rows = texts(docs).join(marks, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "text", F.col("id").isNotNull().alias("is_target"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).alias("slice"),
    )
    counts = rows.groupBy("slice").applyInArrow(
        _count_slice(math.ceil(slices / 2)), "part long, slice long, keys binary, n binary, target binary"
    )
    totals = stored(
        counts.groupBy("part").applyInArrow(
            _total_part, "slice long, part long, n binary, target binary, words long, n_all long, target_all long"
        ),
        "word-pair-totals",
    )
    known = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("words", "n_all", "target_all")]).first()
    return rows.groupBy("slice").cogroup(totals.select("slice", "part", "n", "target").groupBy("slice")).applyInArrow(
        _score_slice(max(1, known["words"]), known["n_all"], known["target_all"]),
        f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, difference double",
    )
