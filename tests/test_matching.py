"""The fuzzy matcher: published scores, exhaustive cross-checks and clusters."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gamepulse.functions import similarity
from gamepulse.functions.similarity import lcs_length, ratio
from gamepulse.functions.text import sorted_title
from gamepulse.operators import matching, title_join
from gamepulse.plans import jobs
from gamepulse.sources.landed import Landed


def lcs_table(a: str, b: str) -> int:
    """Plain dynamic-programming LCS, the reference for the bit-parallel one."""
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@given(st.text(alphabet="abcé 12", max_size=30), st.text(alphabet="abcé 12", max_size=30))
@settings(max_examples=300, deadline=None)
def test_bit_parallel_lcs_equals_table(a, b):
    assert lcs_length(a, b) == lcs_table(a, b)


def test_long_strings_lcs():
    rng = random.Random(7)
    a = "".join(rng.choice("abcd") for _ in range(300))
    b = "".join(rng.choice("abcd") for _ in range(250))
    assert lcs_length(a, b) == lcs_table(a, b)


PUBLISHED = [
    ("Counter-Strike", "Counter-Strike 2", 93.33),
    ("Overwatch", "Overwatch 2", 90.00),
    ("VALORANT", "Valorant", 100.00),
    ("The Witcher 3", "The Witcher 3: Wild Hunt", 64.29),
    ("Dota", "Dota 2", 80.00),
    ("Grand Theft Auto V", "Grand Theft Auto IV", 94.44),
    ("Ring Elden", "Elden Ring", 100.00),
]


@pytest.mark.parametrize("category,title,score", PUBLISHED)
def test_published_scores(spark, category, title, score):
    names = spark.createDataFrame([(category,)], "name string")
    catalog = spark.createDataFrame([(1, title)], "rawg_id long, name string")
    row = matching.fuzzy_best_match(names, catalog).first()
    assert round(row["score"], 2) == score
    assert row["matched"] == (score >= 85)
    assert row["best_id"] == 1


def _brute_best(probes, cands):
    out = {}
    for p in probes:
        best = None
        for cid, s in cands:
            sc = ratio(p, s)
            key = (-sc, cid)
            if best is None or key < best[0]:
                best = (key, cid, sc)
        if best is not None:
            out[p] = (best[1], best[2])
    return out


@given(
    st.lists(st.text(alphabet="abcde xy", max_size=12), min_size=1, max_size=12),
    st.lists(st.text(alphabet="abcde xy", max_size=12), min_size=1, max_size=20),
)
@settings(max_examples=12, deadline=None)
def test_pruned_top1_equals_exhaustive(spark, probes, cand_strings):
    cands = list(enumerate(cand_strings, start=1))
    pdf = spark.createDataFrame([(p,) for p in probes], "probe string")
    cdf = spark.createDataFrame([(s, i, f"n{i}") for i, s in cands], "cand string, cand_id long, cand_name string")
    got = {r["probe"]: (r["best_id"], r["score"]) for r in matching.best_matches(pdf, cdf).collect()}
    want = _brute_best(set(probes), cands)
    assert set(got) == set(want)
    for p, (cid, sc) in want.items():
        assert got[p][0] == cid and abs(got[p][1] - sc) < 1e-9


def test_best_match_of_a_game_with_several_names(spark):
    """A game that changed its name is one row per name, and a miss names the closest of them once."""
    catalog = spark.createDataFrame([(1, "alpha centauri"), (1, "quite another"), (2, "zzz")], "rawg_id long, name string")
    names = spark.createDataFrame([("quite far away",), ("alpha centaurs",)], "name string")
    got = {r["category_name"]: (r["best_id"], r["best_name"], r["matched"]) for r in matching.fuzzy_best_match(names, catalog).collect()}
    assert got == {"quite far away": (1, "quite another", False), "alpha centaurs": (1, "alpha centauri", True)}


@pytest.mark.parametrize("threshold", [50.0, 68.0, 80.0, 85.0, 100.0])
def test_no_similar_pair_is_lost(spark, threshold):
    """Short and repetitive strings around the length where pairs need not share a bigram."""
    rng = random.Random(int(threshold))
    strings = sorted({"".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)} | {"a", "b", "ab", "axb", "x" * 40, "x" * 45})
    got = {(r["a"], r["b"]): r["score"] for r in matching.similar_pairs(spark.createDataFrame([(s,) for s in strings], "s string"), threshold).collect()}
    want = {(a, b): ratio(a, b) for a in strings for b in strings if a < b and ratio(a, b) >= threshold}
    assert got.keys() == want.keys() and all(abs(got[p] - want[p]) < 1e-9 for p in want)


@given(st.lists(st.text(alphabet="abcd e", min_size=1, max_size=10), min_size=1, max_size=15))
@settings(max_examples=10, deadline=None)
def test_similar_pairs_equals_exhaustive(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = {(r["a"], r["b"]) for r in matching.similar_pairs(df, 80.0).collect()}
    uniq = sorted({s for s in strings if s})
    want = {(a, b) for a in uniq for b in uniq if a < b and 200 * lcs_table(a, b) >= 80 * (len(a) + len(b))}
    assert got == want


def test_title_clusters_match_union_find(spark, small_dir):
    got = {r["rawg_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.title_clusters_job(spark, small_dir).collect()}
    pages = Landed(spark, small_dir).game_pages
    from gamepulse.operators.catalog import catalog_table

    rows = catalog_table(pages).select("rawg_id", sorted_title(F.col("name")).alias("s")).where(F.col("s") != "").collect()
    parent = {r["rawg_id"]: r["rawg_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if 200 * lcs_table(a["s"], b["s"]) >= 80 * (len(a["s"]) + len(b["s"])):
                ra, rb = find(a["rawg_id"]), find(b["rawg_id"])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for k in parent:
        comps.setdefault(find(k), []).append(k)
    want = {k: (min(v), len(v)) for v in comps.values() for k in v}
    assert got == want


def test_approximate_candidates_are_true_and_recall_well(spark, odd_dir):
    approx = {r["category_name"]: r for r in jobs.approx_title_candidates_job(spark, odd_dir).collect()}
    exact = {r["category_name"]: r for r in jobs.fuzzy_best_match_job(spark, odd_dir).collect()}
    wanted = {n for n, r in exact.items() if r["score"] >= 80}
    for name, r in approx.items():
        assert r["score"] >= 80
        assert r["score"] >= 0.98 * exact[name]["score"]
    assert len(wanted & set(approx)) >= 0.95 * len(wanted)


def test_blocks_of_titles_are_compared_exactly(monkeypatch):
    """Long, repetitive, empty and many-lettered strings in several tiles; ties go to the smallest id."""
    monkeypatch.setattr(similarity, "TILE", 7)
    rng = random.Random(3)
    for letters, longest in (("ab", 20), ("abcdé 12", 150), ("a\0" + "".join(map(chr, range(0x4E00, 0x4EC8))), 9)):
        left, right = (["".join(rng.choices(letters, k=rng.randint(0, longest))) for _ in range(30)] for _ in range(2))
        left.append(right[0])
        ids = np.array(rng.sample(range(1000), len(right)))
        got = {(i, j): s for part in similarity.similar_places(left, right, 60.0) for i, j, s in zip(*part)}
        assert got == {(i, j): ratio(a, b) for i, a in enumerate(left) for j, b in enumerate(right) if ratio(a, b) >= 60}
        best, scores = similarity.best_places(left, right, ids)
        want = [min((-ratio(a, b), ids[j]) for j, b in enumerate(right)) for a in left]
        assert [(-s, ids[b]) for b, s in zip(best, scores)] == want


def test_titles_in_several_blocks(spark, monkeypatch):
    """No pair is lost or doubled between blocks."""
    monkeypatch.setattr(title_join, "BLOCK_STRINGS", 15)
    rng = random.Random(4)
    strings = sorted({"".join(rng.choices("abc", k=rng.randint(3, 9))) for _ in range(50)})
    got = [(r["a"], r["b"]) for r in matching.similar_pairs(spark.createDataFrame([(s,) for s in strings], "s string"), 80.0).collect()]
    assert sorted(got) == [(a, b) for a in strings for b in strings if a < b and ratio(a, b) >= 80]


def test_equal_titles_are_not_compared_with_the_catalog(spark, monkeypatch):
    compared = []

    def similar(left, right, threshold):
        compared.extend(r[0] for r in left.collect())
        return title_join.similar_strings(left, right, threshold)

    monkeypatch.setattr(matching, "similar_strings", similar)
    cands = spark.createDataFrame([("azure harbor", 7, "Azure Harbor"), ("azure harbor", 3, "Harbor Azure"), ("azure harbors", 1, "Azure Harbors")], "cand string, cand_id long, cand_name string")
    probes = spark.createDataFrame([("azure harbor",), ("azure harbr",), ("",)], "probe string")
    got = {r["probe"]: (r["best_id"], r["score"]) for r in matching.candidate_matches(probes, cands).collect()}
    assert compared == ["azure harbr"]
    assert got == {"azure harbor": (3, 100.0), "azure harbr": (3, 200.0 * 11 / 23)}


def test_pairs_of_blocks_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(title_join, "BLOCK_STRINGS", 5)
    strings = spark.createDataFrame([(f"title {i:02}",) for i in range(40)], "s string")
    plan = title_join.similar_strings(strings, strings, 90.0)._jdf.queryExecution().toString()
    assert "hashpartitioning(a" in plan and ", 64), REPARTITION_BY_NUM" in plan
