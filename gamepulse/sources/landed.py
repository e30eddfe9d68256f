"""Readers for the landed input tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse import schemas


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.LANDED[table]).parquet(
        f"{folder.rstrip('/')}/{table}.parquet"
    )


class Landed:
    """The landed tables of one input folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, table: str) -> DataFrame:
        if table in schemas.LANDED:
            return read_landed(self.spark, self.folder, table)
        raise AttributeError(table)
