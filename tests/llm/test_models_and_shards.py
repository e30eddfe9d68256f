"""Sharding, line labels, toxicity and language-model scores on rows made up for the tests."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np

from gamepulse.llm import line_quality, lm_scoring, sharding, toxicity


def test_shards_are_even_and_numbered(spark):
    rows = [(i, "x" * (i % 97) if i % 3 else "the same text", "en", f"s{i % 5}") for i in range(4000)] + [(4000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = sharding.shard_documents(docs, shards=5).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        text = rows[r.doc_id][1] or ""
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text.encode()))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and sorted(size) == [0, 1, 2, 3, 4]
    assert max(size.values()) - min(size.values()) < 0.02 * max(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard_where_they_fit(spark):
    groups = {"a": 700, "b": 600, "c": 150, "d": 40, "e": 2}
    texts = [k * 50 for k, n in groups.items() for _ in range(n)] + [f"{i:050d}" for i in range(2508)]
    docs = spark.createDataFrame([(i, t, f"l{i % 4}", f"s{i % 7}") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    shards, size = defaultdict(set), Counter()
    for r in sharding.shard_documents(docs, shards=6).collect():
        shards[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
    assert len(shards["a" * 50]) > 1  # 700 of 4,000 rows are more than a sixth
    assert all(len(found) == 1 for text, found in shards.items() if text != "a" * 50)
    assert sum(size.values()) == 51 * 4000 and max(size.values()) - min(size.values()) < 0.03 * max(size.values())


def test_no_documents_no_shards(empty):
    assert sharding.shard_documents(empty).isEmpty()


def test_kernel_counts_shared_triples():
    def slow(a, b):
        total = 0.0
        for i, j in product(combinations(range(len(a)), 3), combinations(range(len(b)), 3)):
            if all(a[x] == b[y] for x, y in zip(i, j)):
                total += float(toxicity.GAP) ** (i[2] - i[0] - 2 + j[2] - j[0] - 2)
        return total

    for a, b in (("idiot", "id-iot"), ("trash", "hash"), ("abc", "xyz"), ("aaaa", "aaa")):
        fast = toxicity.subsequence_kernel(toxicity._letters([a], 16), toxicity._letters([b], 12))[0]
        assert np.isclose(fast, slow(a, b), rtol=1e-4)


def test_toxicity_finds_insults_held_out(spark):
    # Invented sentences; the insults are mild stand-ins.
    clean = [f"the {a} river runs past {b} gardens" for a in ("long", "calm", "wide", "cold") for b in ("green", "old", "small", "tidy")]
    toxic = [f"{t} {w}" for t in clean for w in ("blockhead", "numbskull")]
    values = clean * 2 + toxic
    model = toxicity.train(values, np.array([0] * 2 * len(clean) + [1] * len(toxic)))
    docs = spark.createDataFrame([(0, "a quiet river"), (1, "go home blockhead"), (2, "go home b.lockheead"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert scores[1] > 0.5 and scores[2] > scores[0] and scores[0] < 0.3 and scores[3] < 0.3


def test_models_in_turn_keep_their_own_scores(spark):
    """Workers remember models; one must never answer for another that took its place in memory."""
    docs = spark.createDataFrame([(0, "any text")], "doc_id long, text string").coalesce(1)
    for i in range(30):
        offset = -1.0 if i % 2 else 1.0
        score = toxicity.score_documents(docs, toxicity.Model([], offset=offset)).first().score
        assert np.isclose(score, 1 / (1 + np.exp(-offset)))


def test_toxicity_without_labels_is_flat():
    assert 0 < toxicity.train([], np.zeros(0, np.int64)).score(["any"])[0] < 1


def test_viterbi_equals_trying_all_labels():
    rng = np.random.default_rng(1)
    text = "\n".join(["short.", "A line of many plain words that says something useful today, really.", "BUY NOW!!!! $$$ |||", "short."] * 2)
    lines, sizes = line_quality.line_features(text)
    for _ in range(20):
        field = line_quality.Field(rng.normal(size=line_quality.FEATURES), rng.normal(size=(2, 2)))
        value = lambda labels: sum(field.weights[f].sum() for f, y in zip(lines, labels) if y) + sum(
            field.follow[a, b] for a, b in zip(labels, labels[1:])
        )
        best = max(product((0, 1), repeat=len(lines)), key=value)
        assert line_quality.content_words(text, field) == (sum(n for n, y in zip(sizes, best) if y), sum(sizes))


def test_measures_of_odd_texts():
    assert line_quality.measure("") == (0, 0, 0, 0, 0)
    assert line_quality.measure("a b\na b\n\n\n#") == (5, 5, 1, 1, 0)
    assert line_quality.measure("a b c d e a b c d e") == (10, 10, 0, 0, 10)
    many = " ".join(f"w{i}" for i in range(9000))
    assert line_quality.measure(many + " " + " ".join(f"w{i}" for i in range(5)))[4] == 10


def test_language_model_prefers_the_target(spark):
    rows = [(i, "the cat sat on the mat" if i % 2 else "zqx wvk jjq xzz") for i in range(40)] + [(40, None), (41, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in lm_scoring.score_against_target(docs, docs.where("doc_id % 2 = 1 AND doc_id < 40").select("doc_id")).collect()}
    assert scores[1].difference < 0 < scores[0].difference
    assert scores[40].n_tokens == scores[41].n_tokens == 0 and scores[40].difference == 0


def _bits(text, others, scale, words):
    """Mean loss of ``text`` under the word pairs of ``others``, counted plainly."""
    tokens = lambda t: ["", *t.lower().split(), ""] if (t or "").split() else [""]
    pairs = Counter(p for t in others for p in zip(tokens(t), tokens(t)[1:]))
    before = Counter()
    for (a, _), n in pairs.items():
        before[a] += n
    total, prior = scale * sum(before.values()), lm_scoring.PRIOR
    loss = 0
    for a, b in zip(tokens(text), tokens(text)[1:]):
        alone = (scale * before[b] + prior / words) / (total + prior)
        loss -= math.log2((scale * pairs[a, b] + prior * alone) / (scale * before[a] + prior))
    return loss / max(1, len(tokens(text)) - 1)


def test_language_models_equal_plain_counts_of_all_other_documents(corpus, texts):
    wanted = {i for i in range(len(texts)) if i % 3 == 0}
    ids = corpus.select("doc_id").where("doc_id % 3 = 0")
    found = {r.doc_id: r for r in lm_scoring.score_against_target(corpus, ids.union(ids), slice_bytes=20_000).collect()}
    assert len(found) == len(texts)
    sizes = [len((t or "").split()) + 1 if (t or "").split() else 0 for t in texts]
    words = len({w for t in texts for w in (t or "").lower().split()}) + 1
    scale = sum(sizes[i] for i in wanted) / sum(sizes)
    for i, text in enumerate(texts):
        target = _bits(text or "", [texts[j] for j in wanted - {i}], 1, words)
        background = _bits(text or "", texts[:i] + texts[i + 1:], scale, words)
        assert found[i].n_tokens == sizes[i]
        assert np.allclose([found[i].target_loss, found[i].background_loss], [target, background])
        assert np.isclose(found[i].difference, target - background)


def test_language_models_tell_word_choice_from_spelling(spark):
    rows = [(i, "stone tone one" if i % 2 else "one stone tone") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.difference for r in lm_scoring.score_against_target(docs, docs.where("doc_id % 2 = 1").select("doc_id")).collect()}
    assert found[1] < found[0]


def test_language_models_without_target_or_documents(corpus, empty):
    assert lm_scoring.score_against_target(empty, empty).isEmpty()
    assert lm_scoring.score_against_target(corpus, empty).count() == corpus.count()
