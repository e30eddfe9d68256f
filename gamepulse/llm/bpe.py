"""Byte-level BPE encoding by a depth-first walk over a trie of distinct words.

Every prefix of a word has a last token in its own encoding, and the encoding of
the prefix is that token after the encoding of what precedes it. A trie node
therefore only needs its last token: words that share a prefix share its nodes,
and each shared prefix is encoded once. The last token of a node is the one
vocabulary entry ending there that may follow the last token before it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gamepulse.llm.tables import held, map_texts, slices, texts

# How byte-level vocabularies split a text before any merge.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Two white-space characters in a row.
SPACE_RUN = re.compile(r"\s\s")
# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
# Likewise for pairs of tokens.
REMEMBERED_PAIRS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, with its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _words(chunk: str) -> list[str]:
    """The words of ``chunk``. Letters after at most one space, with or without a mark at the end, need no pattern."""
    letters = chunk[1:] if chunk[:1] == " " else chunk
    if letters.isalpha():
        return [chunk]
    if letters[-1:] in (",", ".") and letters[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return WORDS.findall(chunk)


class TrieEncoder:
    """Encoder and decoder for a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocabulary = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.ids = vocabulary
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocabulary.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.sizes = list(map(len, self.bytes))
        self.decimals = [b"%d" % i for i in range(size)]
        self.longest = max(map(len, vocabulary))
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(raw, merge if isinstance(merge, list) else merge.split(" "))
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.split_special = (
            regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        )
        self.follows: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.known: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge (0 left, 1 right) while ``token`` was merged, and when each was used up."""
        found = self.edges.get((token, side))
        if found is None:
            found, used, part = [], float("inf"), token
            while True:
                found.append((part, used))
                if part not in self.parts:
                    break
                used, part = self.parts[part][2], self.parts[part][side]
            self.edges[token, side] = found
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether both tokens survive side by side: no merge across their border comes first.

        Of equal merges the leftmost is made first, so one across the border
        loses to its like inside ``left`` and beats its like inside ``right``.
        """
        known = self.follows.get(left << 20 | right)
        if known is None:
            rank = self.rank
            known = True
            for a, a_used in self.edge(left, 1):
                for b, b_used in self.edge(right, 0):
                    r = rank.get((a, b))
                    if r is not None and r < a_used and r <= b_used:
                        known = False
                        break
                if not known:
                    break
            if len(self.follows) > REMEMBERED_PAIRS:
                self.follows.clear()
            self.follows[left << 20 | right] = known
        return known

    def walk(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each of the sorted ``words``, in a depth-first walk over their trie."""
        ids, longest, follows, may_follow = self.ids, self.longest, self.follows, self.may_follow
        sizes = self.sizes
        last: list[int] = [-1]  # per depth of the current path: the last token of that prefix
        out, before = [], b""
        for word in words:
            depth = len(os.path.commonprefix((before, word)))
            del last[depth + 1:]
            begin = depth - sizes[last[depth]] if depth else 0
            for stop in range(depth + 1, len(word) + 1):
                # Exactly one start is right. Most often the last token grows by a byte or a new one begins.
                for start in (begin, *range(stop - 1, begin, -1), *range(begin - 1, max(-1, stop - longest - 1), -1)):
                    token = ids.get(word[start:stop])
                    if token is not None and (
                        start == 0 or (follows.get(last[start] << 20 | token) or may_follow(last[start], token))
                    ):
                        last.append(token)
                        begin = start
                        break
            made, at = [], len(word)
            while at:
                made.append(last[at])
                at -= sizes[last[at]]
            made.reverse()
            out.append(made)
            before = word
        return out

    def encode(self, values: list[str]) -> list[np.ndarray]:
        """The ids of every text; special tokens are found wherever their string stands."""
        split = [self._chunks(v) for v in values]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {}
            new = set().union(*split)
        known = self.known
        words = {c: [c] if c in self.special else _words(c) for c in new}
        fresh = {w for found in words.values() for w in found} - known.keys()
        plain = sorted(w.encode() for w in fresh if w not in self.special)
        for word, made in zip(plain, self.walk(plain)):
            known[word.decode()] = array("i", made).tobytes()
        for word in fresh & self.special.keys():
            known[word] = array("i", [self.special[word]]).tobytes()
        for chunk, found in words.items():
            if len(found) != 1:
                known[chunk] = b"".join(map(known.__getitem__, found))
        return [np.frombuffer(b"".join(map(known.__getitem__, chunks)), dtype="<i4") for chunks in split]

    def _chunks(self, text: str) -> list[str]:
        """``text`` in parts that split into words the same way alone as together.

        Where no space touches other white space, a cut before each space and
        around each line end is such a split, and a quick one.
        """
        if self.special and any(s in text for s in self.special):
            out: list[str] = []
            for i, part in enumerate(self.split_special.split(text)):
                out += [part] if i % 2 else WORDS.findall(part)
            return out
        if "\0" in text or SPACE_RUN.search(text):
            return WORDS.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def trie_encoder(path: str) -> TrieEncoder:
    """This worker's encoder for the vocabulary at ``path``."""
    return held(("trie", path), lambda: TrieEncoder(path))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, one row per input row.

    ``vocabulary``: a byte-level BPE file readable on every executor. A null or
    empty text has no ids. Work is spread as the table is, without a shuffle.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = trie_encoder(vocabulary).encode(batch.column("text").to_pylist())
        ends = np.cumsum([0, *map(len, made)])
        ids = pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *made]))
        )
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return map_texts(texts(docs), work, f"doc_id {kind}, ids array<int>")


def digest_encoding(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of the ids and of the text they decode to.

    The ids are hashed as decimal numbers joined by commas, the decoded text as
    UTF-8. This compares encodings of a whole corpus without storing the ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = trie_encoder(vocabulary)
        counts, numbers, decoded = [], [], []
        for made in encoder.encode(batch.column("text").to_pylist()):
            ids = made.tolist()
            counts.append(len(ids))
            numbers.append(sha256(b",".join(map(encoder.decimals.__getitem__, ids))).hexdigest())
            decoded.append(sha256(encoder.decode(ids).encode()).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(numbers, pa.string()), pa.array(decoded, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return map_texts(texts(docs), work, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, text): ``encoded`` with the text its ids stand for; null ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def task(batches):
        decode = trie_encoder(vocabulary).decode
        for batch in slices(batches, "ids"):
            text = pa.array([decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(task, f"doc_id {kind}, ids array<int>, text string")
