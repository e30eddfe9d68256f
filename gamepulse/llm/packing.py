"""Packing documents into training sequences by order-preserving dynamic programming.

Documents keep their order. A sequence may end after any document at no cost,
after a sentence at a small cost, and at every few tokens elsewhere at a higher
one; the cuts chosen minimise padding plus these costs. With cost(i, j) =
length - (b_j - b_i) + penalty_j, the best predecessor of boundary j is the one
with the least f(i) + b_i among those within one sequence length, which a queue
kept in rising order gives in constant time.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gamepulse.llm.bpe import byte_letters
from gamepulse.llm.tables import held, slices, texts

SEQUENCE_LENGTH = 2048
END_ID = 1
# Costs of a cut, in tokens of padding.
SENTENCE_CUT = 4
INNER_CUT = 48
# Distance of the cut points inside long sentences.
INNER_STEP = 64
# Tokens packed together; a worker holds one such block at a time (a longer document comes whole).
BLOCK_TOKENS = 1_500_000
# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000


class Remembered(dict):
    """What ``make`` gives for each key, worked out when the key is first looked up."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.make = make

    def __missing__(self, key: str) -> bytes:
        made = self[key] = self.make(key)
        return made


class WordEncoder:
    """Token ids of texts, from a tokenizer file whose tokens never span white space.

    Ids of words seen before are looked up, so the tokenizer itself only sees
    each distinct word of a worker once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        mark_id = lambda mark: np.array([self.tokenizer.token_to_id(mark + "</w>")], dtype="<u4").tobytes()
        self.marks = {"": b"", ",": mark_id(","), ".": mark_id(".")}
        self.known = Remembered(self._word)
        self.sentence_ends = np.array(
            [i for t in ".!?" for i in [self.tokenizer.token_to_id(t + "</w>")] if i is not None], dtype=np.uint32
        )

    def encode(self, values: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of every text, each followed by ``end_id``."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = Remembered(self._word)
        known, end = self.known.__getitem__, np.array([end_id], dtype="<u4").tobytes()
        return [
            np.frombuffer(b"".join(map(known, v.replace("\n", " ").split(" "))) + end, dtype="<u4") for v in values
        ]

    def _word(self, word: str) -> bytes:
        """The ids of one word. Letters, and a mark after them, go straight to the merge model in its own alphabet."""
        mark = word[-1] if word[-1] in ",." else ""
        plain = word[:-1] if mark else word
        if plain.isascii():
            plain = plain.lower()
        else:
            plain = "".join(map(str.lower, unicodedata.normalize("NFC", plain)))
        if plain.isalpha():
            ids = self.known.get(plain)
            if ids is None:
                found = self.model.tokenize(plain if plain.isascii() else plain.encode().decode("latin-1").translate(self.letters))
                ids = self.known[plain] = array("I", [t.id for t in found]).tobytes()
            return ids + self.marks[mark] if mark else ids
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()


def cut_points(ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, and the cost of each.

    ``ends``: positions after the last token of each document; ``sentences``:
    those after a sentence.
    """
    known = np.union1d(np.append(0, ends), sentences)
    gaps = np.diff(known)
    extra = (gaps - 1) // INNER_STEP
    first = np.repeat(np.cumsum(extra) - extra, extra)
    inner = np.repeat(known[:-1], extra) + (np.arange(extra.sum()) - first + 1) * INNER_STEP
    places = np.union1d(known, inner)
    costs = np.full(len(places), INNER_CUT)
    costs[np.searchsorted(places, sentences)] = SENTENCE_CUT
    costs[np.searchsorted(places, ends)] = 0
    return places, costs


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = SEQUENCE_LENGTH) -> list[int]:
    """The cheapest sequence ends from ``places[0]`` to ``places[-1]``.

    What follows the last full sequence is cut into power-of-two lengths, which
    need no padding; each such piece costs as much as an inner cut.
    """
    at, penalty = places.tolist(), costs.tolist()
    total, n = at[-1], len(at)
    best, back = [0] * n, [0] * n
    queue = deque([0])
    key = [0] * n
    key[0] = at[0]
    for j in range(1, n):
        here = at[j]
        while here - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        back[j] = i
        best[j] = key[i] + length - here + penalty[j]
        k = key[j] = best[j] + here
        while queue and key[queue[-1]] >= k:
            queue.pop()
        queue.append(j)
    tail = [j for j in range(n - 1, -1, -1) if total - at[j] <= length]
    last = min(tail, key=lambda j: best[j] + INNER_CUT * (total - at[j]).bit_count())
    cuts = []
    j = last
    while j:
        cuts.append(at[j])
        j = back[j]
    cuts.reverse()
    here, rest = at[last], total - at[last]
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            here += 1 << bit
            cuts.append(here)
    return cuts


def _pieces(
    ids: list, tokens: list[np.ndarray], sentence_ends: np.ndarray, length: int, first: int, kind: pa.DataType,
    with_ids: bool,
) -> pa.RecordBatch:
    """The pieces of one block of documents; its sequences are numbered from ``first``."""
    stream = np.concatenate(tokens)
    sizes = np.array([len(t) for t in tokens])
    ends = np.cumsum(sizes)
    sentences = np.nonzero(np.isin(stream, sentence_ends))[0] + 1
    cuts = np.array(best_cuts(*cut_points(ends, sentences), length))
    edges = np.union1d(np.append(0, ends), cuts)
    start, stop = edges[:-1], edges[1:]
    doc = np.searchsorted(ends, start, side="right")
    sequence = np.searchsorted(cuts, start, side="right")
    sequence_start = np.append(0, cuts)[sequence]
    parts = [stream[a:b] for a, b in zip(start.tolist(), stop.tolist())]
    columns = {
        "doc_id": pa.array([ids[i] for i in doc.tolist()], kind),
        "start": start - (ends - sizes)[doc],
        "length": stop - start,
        "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
        "doc_tokens": sizes[doc],
        "sequence_id": sequence + first,
        "offset": start - sequence_start,
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            pa.array(np.append(0, stop), pa.int32()), pa.array(stream.view(np.int32))
        )
    return pa.RecordBatch.from_pydict(columns)


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    ``tokenizer``: a tokenizer file readable on every executor. One row per
    piece of a document: doc_id; start, length and doc_tokens within its
    document (whose last token is ``end_id``); sequence_id and offset within
    its sequence; its ids (unless left out), and their CRC-32 as little-endian unsigned 32-bit
    numbers. Sequences are full up to a little padding, or a power of two long.

    A null or empty text is the single token ``end_id``. Documents are packed
    in the order of their partition, without a shuffle; repeated rows are packed
    as often as they occur. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = held(("words", tokenizer), lambda: WordEncoder(tokenizer))
        first = TaskContext.get().partitionId() << 40
        ids, tokens, waiting, id_type = [], [], 0, None
        for batch in slices(batches):
            id_type = batch.column("doc_id").type
            ids += batch.column("doc_id").to_pylist()
            new = made.encode(batch.column("text").to_pylist(), end_id)
            tokens += new
            waiting += sum(map(len, new))
            if waiting >= BLOCK_TOKENS:
                out = _pieces(ids, tokens, made.sentence_ends, length, first, id_type, with_ids)
                first = out.column("sequence_id")[-1].as_py() + 1
                ids, tokens, waiting = [], [], 0
                yield out
        if ids:
            yield _pieces(ids, tokens, made.sentence_ends, length, first, id_type, with_ids)

    return texts(docs).mapInArrow(
        task,
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        + ", ids array<int>" * with_ids,
    )
