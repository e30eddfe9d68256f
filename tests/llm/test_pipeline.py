"""The whole corpus pipeline on odd rows: repeated ids, repeated rows, clashing columns and an empty table."""

from __future__ import annotations

import corpus_pipeline
import pytest

from gamepulse.llm import paragraph_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _gone string, gone string, _id string, tag string"


def landed(spark, folder, rows, labels):
    full = [(i, t, "en", "s", len(t or ""), "a", "b", "c", "d") for i, t in rows]
    spark.createDataFrame(full, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def prose(texts):
    return [t for t in texts[:8]]


def test_stages_drop_rows_and_not_ids(spark, tmp_path, prose):
    # Id 2 has a copy of text 0 and a text of its own; id 3 and a null id repeat whole rows.
    rows = [(1, prose[0]), (2, prose[0]), (2, prose[1]), (3, prose[2]), (3, prose[2]), (None, prose[3]), (None, prose[3]), (4, None)]
    folder = landed(spark, tmp_path, rows, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
    kept = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert kept == sorted([(1, prose[0]), (2, prose[1]), (3, prose[2]), (None, prose[3]), (4, None)], key=str)


def test_toxic_texts_go_and_their_ids_stay(spark, tmp_path):
    # Invented sentences; the insults are mild stand-ins.
    clean = [f"the {a} river runs past {b} gardens" for a in ("long", "calm", "wide", "cold") for b in ("green", "old", "small", "tidy")]
    rows = list(enumerate(clean + [f"{t} blockhead" for t in clean]))
    folder = landed(spark, tmp_path, rows, [(i, 1, int(i >= len(clean))) for i, _ in rows])
    docs = spark.createDataFrame([(1, clean[0]), (1, "go home blockhead")], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.drop_toxic(spark, docs, folder).collect()] == [clean[0]]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, landed(spark, tmp_path, [], [])).count() == 0


def test_passages_with_clashing_columns(spark, texts):
    shared = [t for t in texts if t and "Shared start here." in t]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(shared)], "doc_id long, text string, gone string, _gone string")
    rest = paragraph_dedup.remove_repeated_passages(docs).collect()
    assert sum(len(r.text.split()) > 100 for r in rest) == 1 < len(shared)
    assert {(r.gone, r._gone) for r in rest} == {("x", "y")}
