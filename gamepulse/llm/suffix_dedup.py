"""Removal of long byte strings that occur more than once, by longest previous factors.

The longest previous factor of a position is the longest string starting there
that also starts earlier. In suffix order the earlier match is the nearest
smaller position on either side. Only matches of ``min_bytes`` count here, so
suffixes are ordered on that many bytes, ties by position: the previous smaller
position is then the neighbour before, the next later copy the neighbour after.

No task sees the whole corpus. Each string of ``min_bytes`` is dealt by the
smallest hash among its 16-byte substrings. Equal strings have equal smallest
hashes and so meet in one group; neighbouring strings mostly share theirs and
travel as one fragment. Fragments whose hash occurs once are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.tables import slices, texts
from gamepulse.operators.util import checked_broadcast
from gamepulse.sources.warehouse import stored

MIN_BYTES = 400
SEED_BYTES = 16
# String starts handled at once inside a task, and bytes of fragments ordered at once.
BLOCK_STARTS = 2_000_000
ORDER_BYTES = 1_900_000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, fill, dtype=values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(rows, width)
    ahead = pick.accumulate(grid, axis=1).ravel()
    behind = pick.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(behind[:n], ahead[width - 1: width - 1 + n])


def _words(data: bytes, count: int, kind: str) -> np.ndarray:
    """The eight bytes from each of the first ``count`` positions, as numbers."""
    return np.ndarray((count,), dtype=kind, buffer=data, strides=(1,)).astype(np.uint64)


def fragments(data: bytes, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """(start, strings, seed, seeds) of the fragments of documents that end at ``ends`` in ``data``.

    A fragment is a run of strings with the same smallest hash ``seed``;
    ``seeds`` is how often that hash occurs in it.
    """
    width = min_bytes - SEED_BYTES + 1
    out = []
    for at in range(0, max(0, len(data) - min_bytes + 1), BLOCK_STARTS):
        part = data[at: at + BLOCK_STARTS + min_bytes - 1]
        n = len(part) - SEED_BYTES + 1
        eights = _words(part, n + 8, "<u8")
        hashed = eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        hashed ^= hashed >> np.uint64(29)
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= hashed >> np.uint64(32)
        least = _sliding(hashed, width, np.minimum, np.iinfo(np.uint64).max)
        # A place holds the smallest hash of some string if no string around it has a greater smallest one.
        around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        seeds = np.nonzero(hashed == _sliding(around, width, np.maximum, 0))[0]
        begins = np.append(0, ends[:-1]) - at
        inside = begins[(begins > 0) & (begins < len(least))]
        start = np.union1d(np.append(0, np.nonzero(least[1:] != least[:-1])[0] + 1), inside)
        stop = np.append(start[1:], len(least))
        doc = np.searchsorted(ends, start + at, side="right")
        stop = np.minimum(stop, ends[doc] - at - min_bytes + 1)
        whole = stop > start
        start, stop = start[whole], stop[whole]
        low, high = np.searchsorted(seeds, start), np.searchsorted(seeds, stop + width - 1)
        sizes = high - low
        owner = np.repeat(np.arange(len(start)), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        same = hashed[seeds[place]] == least[start[owner]]
        out.append((start + at, stop - start, least[start], np.bincount(owner[same], minlength=len(start))))
    if not out:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64))
    return tuple(map(np.concatenate, zip(*out)))


def suffix_keys(data: bytes, places: np.ndarray, length: int) -> np.ndarray:
    """Numbers that order the suffixes at ``places`` as their first ``length`` bytes do.

    Prefix multiplying: the rank on three (in large blocks two) times as many
    bytes is that of the ranks of its parts. The last round looks at ``places`` only.
    """
    n = len(data)
    rank = np.unique(_words(data + bytes(8), n, ">u8"), return_inverse=True)[1]
    width, base = 8, n + 1
    parts = 3 if base**3 < 2**63 else 2
    while 2 * width < length:
        step = min(width, (length - width) // (parts - 1))
        key = rank.copy()
        for i in range(1, parts):
            key *= base
            key[: max(0, n - i * step)] += rank[i * step:] + 1
        rank = np.unique(key, return_inverse=True)[1]
        width += (parts - 1) * step
    return rank[places] * base + rank[places + length - width]


def previous_and_next(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the string of each key, in order of position, also starts at an earlier, and at a later place."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    earlier, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = equal
    later[order[:-1]] = equal
    return earlier, later


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    """The runs of true values, as half-open ranges."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"lo": a, "hi": b} for a, b in edges.reshape(-1, 2).tolist()]


def _repeated_in(rows: list[tuple], min_bytes: int, keep_first: bool) -> Iterator[dict]:
    """The repeated strings of whole groups of distinct fragments, which come in corpus order within a group."""
    data = b"".join(r[2] for r in rows)
    sizes = np.array([len(r[2]) for r in rows])
    begins = np.cumsum(sizes) - sizes
    strings = sizes - min_bytes + 1
    firsts = np.cumsum(strings) - strings
    places = np.arange(strings.sum()) - np.repeat(firsts - begins, strings)
    earlier, later = previous_and_next(suffix_keys(data, places, min_bytes))
    for (seed, digest, _, copies, _), first, count in zip(rows, firsts.tolist(), strings.tolist()):
        before = earlier[first: first + count]
        own = before if keep_first else before | later[first: first + count] | (copies > 1)
        yield {"seed": seed, "digest": digest, "own": _runs(own), "strings": count}


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True) -> DataFrame:
    """(doc_id, tag, spans): the byte ranges of each document covered by repeated strings of ``min_bytes``.

    With ``keep_first`` only later copies count, in the order of doc_id and
    position; otherwise every copy does. ``tag`` is a hash of the text, so that
    rows which repeat a doc_id with another text stay apart. Ranges may overlap.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    tagged = texts(docs).withColumn("tag", F.xxhash64("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [t.encode() for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(v) for v in values])
            start, strings, seed, seeds = fragments(b"".join(values), ends, min_bytes)
            doc = np.searchsorted(ends, start, side="right")
            begins = np.append(0, ends[:-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "tag": batch.column("tag").take(pa.array(doc)),
                "start": start - begins[doc], "strings": strings, "seed": seed.view(np.int64), "seeds": seeds,
            })

    found = stored(
        tagged.mapInArrow(find, f"doc_id {kind}, tag long, start long, strings long, seed long, seeds long"),
        "fragments",
    )
    shared = found.groupBy("seed").agg(F.sum("seeds").alias("n")).where("n > 1").select("seed")
    # A document's list is no longer than its text.
    wanted = stored(
        found.join(shared, "seed").groupBy("doc_id", "tag")
        .agg(F.collect_set(F.struct("start", "strings", "seed", "seeds")).alias("parts")),
        "wanted-fragments",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc_id, tag, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "text", "parts"))):
                data = text.encode()
                for p in parts:
                    content = data[p["start"]: p["start"] + p["strings"] + min_bytes - 1]
                    out.append((doc_id, tag, p["start"], p["seed"], p["seeds"], xxhash.xxh3_128_digest(content), content))
            columns = list(zip(*out)) or [[]] * 7
            types = [batch.column("doc_id").type, *[pa.int64()] * 4, pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "tag", "start", "seed", "seeds", "digest", "content"],
            )

    def on_row(table: DataFrame, how: str) -> DataFrame:
        other = checked_broadcast(table.withColumnsRenamed({"doc_id": "id", "tag": "t"}))
        joined = tagged.join(other, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("t")), how)
        return joined.drop("id", "t")

    pieces = stored(
        on_row(wanted, "inner").mapInArrow(
            cut, f"doc_id {kind}, tag long, start long, seed long, seeds long, digest binary, content binary"
        ),
        "fragment-texts",
    )
    # Copies are combined before the shuffle; a group then holds distinct fragments only.
    distinct = pieces.groupBy("seed", "digest", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("seeds").alias("seeds"),
        F.min(F.struct("doc_id", "start", "tag")).alias("first"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("seed", pa.int64()), ("digest", pa.binary()),
            ("own", pa.list_(pa.struct([("lo", pa.int64()), ("hi", pa.int64())]))), ("strings", pa.int64()),
        ])
        group: list[tuple] = []
        kept: list[tuple] = []
        alone: list[dict] = []
        held = 0

        def close() -> None:
            """File the finished group: a lone fragment whose hash it holds once has no repeats inside."""
            nonlocal held
            if len(group) == 1 and group[0][4] == 1:
                seed, digest, content, copies, _ = group[0]
                count = len(content) - min_bytes + 1
                whole = copies > 1 and not keep_first
                alone.append({"seed": seed, "digest": digest, "own": [{"lo": 0, "hi": count}] * whole, "strings": count})
            else:
                kept.extend(group)
                held += sum(len(r[2]) for r in group)
            group.clear()

        def flush() -> pa.RecordBatch:
            nonlocal held
            made = alone + (list(_repeated_in(kept, min_bytes, keep_first)) if kept else [])
            kept.clear()
            alone.clear()
            held = 0
            return pa.RecordBatch.from_pylist(made, schema)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("seed", "digest", "content", "copies", "seeds"))):
                if group and row[0] != group[0][0]:
                    close()
                    if held >= ORDER_BYTES or len(alone) >= 10_000:
                        yield flush()
                group.append(row)
        if group:
            close()
            yield flush()

    matches = stored(
        distinct.repartition("seed").sortWithinPartitions("seed", "first")
        .select("seed", "digest", "content", "copies", "seeds")
        .mapInArrow(compare, "seed long, digest binary, own array<struct<lo:long,hi:long>>, strings long"),
        "repeats",
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("lo"), F.col("strings").alias("hi")))
    here = F.struct("doc_id", "start", "tag")
    owners = pieces.groupBy("seed", "digest").agg(F.min(here).alias("first"))
    places = pieces.drop("content").join(matches, ["seed", "digest"])
    if keep_first:  # copies of a fragment after its first one go whole
        places = places.join(owners, ["seed", "digest"]).withColumn(
            "own", F.when(here.eqNullSafe(F.col("first")), F.col("own")).otherwise(whole)
        )
    spans = places.where(F.size("own") > 0).select("doc_id", "tag", F.expr(
        f"transform(own, r -> struct(start + r.lo AS lo, start + r.hi + {min_bytes - 1} AS hi))"
    ).alias("spans"))
    return spans.groupBy("doc_id", "tag").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def merged(spans: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted((s["lo"], s["hi"]) for s in spans or []):
        if out and lo <= out[-1][1]:
            out[-1] = out[-1][0], max(hi, out[-1][1])
        else:
            out.append((lo, hi))
    return out


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, keep_first: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (removed byte ranges), kept (the remaining bytes).

    A null text is empty. Texts shorter than ``min_bytes`` stay whole. Matches
    never cross documents. A cut may fall inside a character, so ``kept`` is
    binary. Repeated rows are copies of each other like any others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = stored(repeated_spans(docs, min_bytes, keep_first), "repeated-spans")
    other = checked_broadcast(spans.withColumnsRenamed({"doc_id": "id", "tag": "t"}))
    tagged = texts(docs).withColumn("tag", F.xxhash64("text"))
    joined = tagged.join(other, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("t")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, rest = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = text.encode()
                gone = merged(own)
                edges = [0, *(x for r in gone for x in r), len(data)]
                sizes.append(len(data))
                removed.append([{"lo": lo, "hi": hi} for lo, hi in gone])
                rest.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            ranges = pa.list_(pa.struct([("lo", pa.int64()), ("hi", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, ranges), pa.array(rest, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<lo:long,hi:long>>, kept binary"
    )
