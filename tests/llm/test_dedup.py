"""Deduplication operators against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from gamepulse.llm import exact_dedup, paragraph_dedup, simhash_dedup, suffix_dedup


def test_exact_duplicates_group_equal_normal_forms(corpus, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(corpus, bucket_chains=8).collect()}
    for text, ids in groups.items():
        for i in ids:
            want = (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_directory_splits_overfull_buckets_only(spark):
    hashes = [(h << 48,) for h in range(8)] + [(-1 - (h << 48),) for h in range(2)]
    found = exact_dedup.directory(spark.createDataFrame(hashes, "h long"), bucket_chains=4).collect()
    sizes = Counter(r.bucket for r in found)
    assert sum(sizes.values()) == 10
    assert max(sizes.values()) <= 4
    assert sorted(b.depth for b in sizes)[0] == 1


def test_dropping_copies_keeps_columns(corpus):
    rest = exact_dedup.drop_exact_duplicates(corpus)
    assert rest.columns == corpus.columns
    assert rest.where("doc_id = 60").isEmpty() and not rest.where("doc_id = 0").isEmpty()


def test_simhash_components_match_all_pairs(corpus, texts):
    prints = [simhash_dedup.fingerprint(t or "") for t in texts]
    assert prints[63] == prints[64] == 0
    root = list(range(len(prints)))
    for _ in root:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in simhash_dedup.simhash_groups(corpus).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(root))
    assert all(int(r.fingerprint, 16) == prints[i] for i, r in got.items())


def test_fingerprint_bits_chain_through_pivots(spark):
    prints = spark.createDataFrame([(0,), (3,), (15,), (-1,), (1 << 62,)], "fp long")
    links = {(r.a, r.b) for r in simhash_dedup.linked_fingerprints(prints).collect()}
    assert links == {(0, 3), (3, 15), (0, 1 << 62)}


def brute_repeats(texts, size, keep_first):
    data = [(t or "").encode() for t in texts]
    count = Counter(b[k: k + size] for b in data for k in range(len(b) - size + 1))
    had, out = set(), {}
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            part = b[k: k + size]
            if part in had if keep_first else count[part] > 1:
                gone[k: k + size] = b"\1" * size
            had.add(part)
        out[i] = bytes(c for c, g in zip(b, gone) if not g)
    return out


def test_repeated_strings_match_brute_force(corpus, texts):
    for keep_first in (True, False):
        got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(corpus, 100, keep_first).collect()}
        assert got == brute_repeats(texts, 100, keep_first)


def test_repeated_passages_go_but_for_the_first(corpus):
    found = paragraph_dedup.removed_passages(corpus).collect()
    assert {69, 70, 71} <= {r.doc_id for r in found}
    assert all(r.kept_doc_id == 68 for r in found if r.doc_id in (69, 70, 71))
    rest = paragraph_dedup.remove_repeated_passages(corpus)
    assert rest.columns == corpus.columns
    kept = {r.doc_id: r.text for r in rest.collect()}
    assert "Shared end here." in kept[68]
    assert all(len(kept[i].split()) < 60 < len(kept[68].split()) for i in (69, 70, 71))
    assert kept[64] is None and kept[63] == ""


def test_repeated_passages_of_short_lines_go(spark):
    # Made-up verse: lines of one to four words, without any longer sentence.
    rng = random.Random(5)

    def verse(n):
        return "".join(" ".join(f"v{rng.randrange(10**6)}" for _ in range(rng.randint(1, 4))) + "\n" for _ in range(n))

    passage = verse(60)
    values = [verse(9) + passage + verse(7), verse(4) + passage + verse(12), passage, verse(60)]
    for text in (*values, "a\n", "\n\n a\n b", "", "la\n" * 50):
        assert "".join(paragraph_dedup.paragraphs(text)) == text
    assert all(len(p.split()) >= 5 for v in values for p in paragraph_dedup.paragraphs(v))
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    found = {r.doc_id: r for r in paragraph_dedup.removed_passages(docs).collect()}
    assert set(found) == {1, 2} and all(r.kept_doc_id == 0 for r in found.values())
    assert all(r.passage in passage and r.n_words > 0.7 * len(passage.split()) for r in found.values())


def test_similar_paragraphs_of_a_crowded_bucket_are_all_linked(spark):
    # Made-up sentences: all hold one phrase, and each has one similar partner with another last word.
    rng = random.Random(3)
    phrase = "at the end of the day"
    rows = []
    for i in range(300):
        own = [f"w{rng.randrange(10**6)}" for _ in range(12)]
        rows += [" ".join([*own, phrase, last]) for last in (f"x{i}", f"y{i}")]
    sets = [{tuple(w[k: k + 5]) for k in range(len(w) - 4)} for w in map(str.split, rows)]
    assert all(len(a & b) >= 0.8 * len(a | b) for a, b in zip(sets[::2], sets[1::2]))
    # All in one bucket of the first band; the other bands do not bring partners together.
    table = spark.createDataFrame(
        [(i, [0, rng.getrandbits(60), rng.getrandbits(60)], t) for i, t in enumerate(rows)],
        "h long, bands array<long>, words string",
    )
    got = {r.s: r.label for r in paragraph_dedup.similar_groups(table, 3, 0.8).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_empty_tables(empty):
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash_dedup.simhash_groups(empty).count() == 0
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert paragraph_dedup.removed_passages(empty).count() == 0
