"""Packing and BPE encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gamepulse.llm import bpe, merge_tree, packing

ODD = ["a  b\n \nc", "don't we'll", "<|endoftext|>x <|endoftext|>", "漢字 😀\x85é", "ΑΣ ΌΣΟΣ", "1234 5,6.", " lead", "tail "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_trie_encoding_equals_the_library(texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    values = [t or "" for t in texts] + ODD
    library = Tokenizer.from_file(path)
    encoder = bpe.TrieEncoder(path)
    for value, got in zip(values, encoder.encode(values)):
        want = library.encode(value, add_special_tokens=False).ids
        assert got.tolist() == want
        assert encoder.decode(want) == library.decode(want, skip_special_tokens=False)


def test_encoded_documents_round_trip(corpus, texts, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    back = bpe.decode_documents(bpe.encode_documents(corpus, path), path).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(texts)}
    digests = {r.doc_id: r for r in bpe.digest_encoding(corpus, path).collect()}
    for r in back:
        assert digests[r.doc_id].n_tokens == len(r.ids)
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()


def test_merge_tree_equals_the_library(texts, folder):
    encoder = merge_tree.MergeTreeEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=split, mergeable_ranks=encoder.ranks, special_tokens={})
    for value in [t or "" for t in texts] + ODD + ["ab" * 3000, "é", "\0\0"]:
        ids = np.frombuffer(encoder.encode(value), "<u4").tolist()
        assert ids == library.encode_ordinary(value)
        assert encoder.decode(ids) == value.encode()


def test_merges_take_the_leftmost_of_equal_pairs():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4}
    assert merge_tree.merge_piece(b"aaa", ranks) == [2, 0]
    assert merge_tree.merge_piece(b"aaab", ranks) == [2, 3]
    assert merge_tree.merge_piece(b"baab", ranks) == [1, 4]
    assert merge_tree.merge_piece(b"a", ranks) == [0]


def test_merge_tree_documents_round_trip(corpus, texts, empty, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    back = merge_tree.decode_documents(merge_tree.encode_documents(corpus, path), path).collect()
    assert {r.doc_id: bytes(r.decoded) for r in back} == {i: (t or "").encode() for i, t in enumerate(texts)}
    digests = {r.doc_id: r for r in merge_tree.digest_encoding(corpus, path).collect()}
    for r in back:
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
        assert digests[r.doc_id].decoded_sha256 == hashlib.sha256(bytes(r.decoded)).hexdigest()
    assert merge_tree.digest_encoding(empty, path).count() == merge_tree.encode_documents(empty, path).count() == 0


def test_packed_pieces_hold_every_token_once(corpus, texts, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(corpus, path).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for i, text in enumerate(texts):
        own = sorted(documents[i], key=lambda p: p.start)
        ids = [t for p in own for t in p.ids]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.doc_tokens == len(ids) for p in own)
    padding = total = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        size = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        assert size <= 2048
        padding += 0 if size.bit_count() == 1 else 2048 - size
        total += size
    assert padding < 0.03 * total


def test_cuts_are_the_cheapest():
    places, costs = np.array([0, 3, 5, 8, 9, 13, 16]), np.array([0, 0, 4, 0, 4, 0, 0])
    best = packing.best_cuts(places, costs, 8)
    assert best == [8, 16]


def test_empty_table(empty, folder):
    assert packing.pack_documents(empty, os.path.join(folder, "word_bpe_49k.json")).count() == 0
    assert bpe.encode_documents(empty, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
