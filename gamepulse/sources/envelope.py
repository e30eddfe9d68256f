"""Envelope JSON documents: records wrapped with their extraction time and count.

Records are grouped into shards of bounded size by a hash of their key, so an
envelope never holds more than about ``shard_rows`` records and no task or
document gathers a whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampNTZType

SHARD_ROWS = 10000
# Timestamps are written and read with microseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_envelope(
    records: DataFrame,
    path: str,
    key: list[str],
    data_type: str | None = None,
    extracted_at: Column | None = None,
    shard_rows: int = SHARD_ROWS,
    field: str = "data",
    header: list[str] | None = None,
) -> tuple[int, int]:
    """Write ``records`` as envelope documents under ``path``; returns the numbers of records and documents.

    ``field`` names the record array (``games`` or ``data``). Columns in
    ``header`` have one value per document and also stand beside the array.
    """
    shards = max(1, math.ceil(records.count() / shard_rows))
    shard = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(shards))
    header = header or []
    envelopes = records.select(F.struct(*records.columns).alias("_record"), shard.alias("_shard"), *header).groupBy(
        "_shard", *header
    ).agg(F.count(F.lit(1)).alias("count"), F.collect_list("_record").alias(field))
    about = [F.lit(data_type).alias("data_type")] if data_type else []
    time = F.lit(None).cast("timestamp_ntz") if extracted_at is None else extracted_at
    envelopes.select(time.alias("extracted_at"), *about, *header, "count", field).write.mode(
        "errorifexists"
    ).options(**JSON_OPTIONS).json(path)
    documents = records.sparkSession.read.schema("count bigint").json(path)
    found = documents.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("d")).first()
    return found["n"], found["d"]


def read_envelope(spark: SparkSession, path: str, record_schema: StructType) -> DataFrame:
    """The records of every envelope under ``path``, from ``games`` or ``data``.

    Records lacking a snapshot_time take that of their document. An empty or
    absent record array loads nothing.
    """
    timed = "snapshot_time" in record_schema.fieldNames()
    fields = [StructField("extracted_at", TimestampNTZType())]
    fields += [StructField("snapshot_time", TimestampNTZType())] * timed
    fields += [StructField(name, ArrayType(record_schema)) for name in ("games", "data")]
    docs = spark.read.schema(StructType(fields)).options(**JSON_OPTIONS).json(path)
    rows = docs.withColumn("r", F.explode(F.coalesce("games", "data")))
    columns = [F.col("r")[c].alias(c) for c in record_schema.fieldNames() if c != "snapshot_time"]
    if timed:
        columns.append(F.coalesce("r.snapshot_time", "snapshot_time").alias("snapshot_time"))
    return rows.select("extracted_at", *columns)
