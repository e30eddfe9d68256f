"""The corpus jobs over a folder of landed tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import line_quality, lm_scoring, merge_tree, toxicity
from gamepulse.llm.bpe import digest_encoding
from gamepulse.llm.exact_dedup import exact_duplicates
from gamepulse.llm.packing import pack_documents
from gamepulse.llm.paragraph_dedup import removed_passages
from gamepulse.llm.sharding import shard_documents
from gamepulse.llm.simhash_dedup import simhash_groups
from gamepulse.llm.suffix_dedup import remove_repeats
from gamepulse.llm.tables import documents


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """The human labels of some documents."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id; models never learn from their labels."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return digest_encoding(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(documents(spark, folder))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash_groups(documents(spark, folder))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there; eight shards of nearly equal bytes."""
    placed = shard_documents(documents(spark, folder))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are mostly content, with the measures behind the decision."""
    docs = documents(spark, folder)
    return line_quality.judge_documents(docs, line_quality.train_on(docs, labels(spark, folder)))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that repeats one of an earlier document, with the document whose copy stays."""
    return removed_passages(documents(spark, folder))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to the documents labelled good than to the corpus as a whole."""
    good = labels(spark, folder).where("quality = 1").select("doc_id")
    return lm_scoring.score_against_target(documents(spark, folder), good)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The scorer learnt from the labels of the documents that are not held out."""
    return toxicity.train_on(documents(spark, folder), labels(spark, folder).where(~held_out()))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it is taken for toxic."""
    return toxicity.score_documents(documents(spark, folder), toxicity_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    rest = remove_repeats(documents(spark, folder), keep_first=False)
    return rest.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under a vocabulary given as ranks, with digests of its ids and of the decoded bytes."""
    return merge_tree.digest_encoding(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
