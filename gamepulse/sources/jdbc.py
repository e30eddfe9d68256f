"""Bulk export of warehouse tables to a SQL database for BI tools, and partitioned reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Replace each named table in the database with the DataFrame's rows (parallel batched inserts)."""
    for name, df in tables.items():
        (
            df.write.mode("overwrite")
            .option("batchsize", str(batch_size))
            .option("truncate", "true")
            .jdbc(url, name, properties=properties)
        )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int = 0,
    upper: int = 0,
    partitions: int = 1,
) -> DataFrame:
    """Read a database table, split into ``partitions`` ranges of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)
