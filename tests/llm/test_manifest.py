"""The Merkle manifest against trees built whole in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gamepulse.llm import manifest

DIGEST = lambda text: sha256(text.encode()).hexdigest()
FIELD = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"


def leaf(row):
    return DIGEST("".join(FIELD(row[c]) for c in manifest.ROW_FIELDS))


def build(rows):
    return manifest.build_manifest(rows, manifest.row_digest(*[F.col(c) for c in manifest.ROW_FIELDS]))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [DIGEST("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("size", [1, 2, 3, 256, 257, 700])
def test_every_proof_leads_to_the_root(spark, size):
    # Null and repeated keys, a null group, and repeated rows.
    rows = [(None if i % 50 == 7 else i // 2 * 2, f"text {i // 4}", None if i % 5 == 0 else "é" if i % 5 == 1 else "z", "s", i // 4) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(5)
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.lang, []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    key = lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))
    subroots = {g: root_of([leaf(r) for r in sorted(groups[g], key=key)]) for g in order}
    built = build(docs)
    assert built.root() == root_of([subroots[g] for g in order])
    proofs = built.proofs().withColumn("folded", manifest.folded(F.col("leaf"), F.col("before"), F.col("after"))).collect()
    assert sorted(p.leaf for p in proofs) == sorted(leaf(r) for rs in groups.values() for r in rs)
    assert {p.folded for p in proofs} == {p.root for p in proofs} == {built.root()}
    assert {p.subroot for p in proofs} == set(subroots.values())
    assert len({(tuple(p.before), tuple(p.after)) for p in proofs}) == len(proofs) or size < 4 or any(len(rs) != len({leaf(r) for r in rs}) for rs in groups.values())


def test_a_changed_row_does_not_verify(corpus):
    built = build(corpus.select(*manifest.ROW_FIELDS))
    folded = manifest.folded(F.sha2(F.col("leaf"), 256), F.col("before"), F.col("after"))
    assert built.proofs().where(folded == F.col("root")).count() == 0


def test_empty_table_has_no_root(empty):
    built = build(empty)
    assert built.root() is None and built.proofs().count() == 0
