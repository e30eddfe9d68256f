"""Byte-level BPE encoding with a segment tree over the byte positions of each piece of text.

A leaf of the tree stands for the pair of tokens whose left one starts at that
byte, and holds the pair's merge rank. Every node keeps the smallest rank below
it and the leftmost place where it occurs, so the root names the next merge. A
merge changes the pairs of two live neighbours at most and takes one pair away:
three point updates, each along one path to the root. Long pieces without a
break therefore cost n log n steps and not n squared.
"""

from __future__ import annotations

import base64
from array import array
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamepulse.llm.bpe import WORDS
from gamepulse.llm.tables import held, map_texts, slices, texts

# Pieces whose ids a worker remembers before it starts afresh.
REMEMBERED_PIECES = 800_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also their id, from lines of base64 and number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the pair of lowest rank is merged first, the leftmost of equals, until none has a rank."""
    n = len(piece)
    width = 1 << max(0, n - 2).bit_length()  # leaves, one for each pair at least
    none = len(ranks) * width * 2
    tree = [none] * (2 * width)
    stop = list(range(1, n + 1))  # by the start of a live token: its end
    left = list(range(-1, n - 1))  # and the start of the token before it
    rank_of = ranks.get

    for start in range(n - 1):
        rank = rank_of(piece[start:start + 2])
        if rank is not None:
            tree[width + start] = rank * width + start
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(start: int, value: int) -> None:
        node = width + start
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            least = value if value < other else other
            if tree[node] == least:
                break
            tree[node] = value = least

    while tree[1] < none:
        start = tree[1] & (width - 1)
        gone = stop[start]
        end = stop[start] = stop[gone]
        if gone < n - 1:
            put(gone, none)
        rank = None
        if end < n:
            left[end] = start
            rank = rank_of(piece[start:stop[end]])
        put(start, none if rank is None else rank * width + start)
        before = left[start]
        if before >= 0:
            rank = rank_of(piece[before:end])
            put(before, none if rank is None else rank * width + before)

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:stop[start]]])
        start = stop[start]
    return ids


class MergeTreeEncoder:
    """Encoder and decoder for a file of token ranks."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.bytes[i] = token
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        The text is cut into pieces by the vocabulary's split pattern first; a
        piece that is a token itself needs no merges. No string is special.
        """
        known, ranks = self.known, self.ranks
        pieces = WORDS.findall(text)
        new = set(pieces).difference(known)
        if len(known) + len(new) > REMEMBERED_PIECES:
            known.clear()
            new = set(pieces)
        for piece in new:
            raw = piece.encode()
            whole = ranks.get(raw)
            known[piece] = array("I", merge_piece(raw, ranks) if whole is None else [whole]).tobytes()
        return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.bytes.__getitem__, ids))


def merge_tree_encoder(path: str) -> MergeTreeEncoder:
    """This worker's encoder for the ranks at ``path``."""
    return held(("merge tree", path), lambda: MergeTreeEncoder(path))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, one row per input row.

    ``ranks``: a file of token ranks readable on every executor. A null or empty
    text has no ids, repeated rows give repeated results, and an empty table
    gives none. Other columns are left out. Work is spread as the table is.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = merge_tree_encoder(ranks).encode
        made = [encode(text) for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in made)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(made), "<i4")))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return map_texts(texts(docs), work, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids, decoded): ``encoded`` with the bytes its ids stand for; null ids give no bytes."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def task(batches):
        decode = merge_tree_encoder(ranks).decode
        for batch in slices(batches, "ids"):
            raw = pa.array([decode(ids or []) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), raw], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(task, f"doc_id {kind}, ids array<int>, decoded binary")


def digest_encoding(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what ``encode_documents`` and ``decode_documents`` give, as digests.

    The ids are hashed as little-endian unsigned 32-bit integers. This compares
    encodings of a whole corpus without storing the ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = merge_tree_encoder(ranks)
        counts, numbers, decoded = [], [], []
        for text in batch.column("text").to_pylist():
            ids = encoder.encode(text)
            counts.append(len(ids) // 4)
            numbers.append(sha256(ids).hexdigest())
            decoded.append(sha256(encoder.decode(np.frombuffer(ids, "<u4").tolist())).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(numbers, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return map_texts(texts(docs), work, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
