"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """An input lacks columns a job needs."""


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, naming the columns, when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; optionally check required columns.

    Column pruning and filters applied later reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if required is not None:
        require_columns(df, required, name)
    return df
