"""From landed documents to packed training sequences, in five stages.

Each stage is a function (spark, docs, folder) -> DataFrame over everything its
predecessor kept. All but the last return the columns of the documents; the last
returns the pieces of documents that make up the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import queries, toxicity
from gamepulse.llm.exact_dedup import drop_exact_duplicates
from gamepulse.llm.packing import pack_documents
from gamepulse.llm.paragraph_dedup import remove_repeated_passages
from gamepulse.llm.simhash_dedup import drop_near_duplicates
from gamepulse.llm.tables import named_by_text, without
from gamepulse.sources.warehouse import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity model, trained on the labels in ``folder``, does not reject."""
    scores = toxicity.score_documents(named_by_text(docs), queries.toxicity_model(spark, folder))
    return without(docs, scores.where(F.col("score") >= toxicity.TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passages that repeat an earlier document's cut out and ``n_chars`` (if there) brought up to date."""
    rest = remove_repeated_passages(docs)
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rest


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens: every piece with its token ids."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written to shared storage and read back."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
