"""Relational store access over JDBC (any database with a driver on the classpath)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load a table, or a query when the text starts with SELECT. A numeric
    partition column with bounds splits the read across tasks."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str,
               properties: Mapping[str, str] | None = None,
               column_types: str | None = None) -> None:
    """Replace ``table`` with ``df``. ``column_types`` (``"name VARCHAR(64), ..."``)
    fixes the created column types, for example to keep Chinese text columns wide."""
    writer = df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
