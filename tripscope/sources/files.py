"""CSV and TSV files as crawlers and loaders exchange them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.text import replace_line_breaks
from tripscope.sources.tables import require_columns

# Column order of the clean review TSV (no header).
REVIEW_TSV_COLUMNS = ("rowkey", "scenic_name", "comment_time", "year", "month", "day", "star", "comment")


def read_header_csv(spark: SparkSession, path: str | list[str],
                    required: Iterable[str] = ()) -> DataFrame:
    """A CSV with a header row, every column as string. A leading byte-order mark
    is dropped by the reader; names may be Chinese. Fails when a required column
    is absent."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return require_columns(df, list(required), str(path))


def read_multiline_csv(spark: SparkSession, path: str | list[str],
                       required: Iterable[str] = ()) -> DataFrame:
    """A header CSV whose quoted fields may hold line breaks and doubled quotes."""
    df = (spark.read.option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"').csv(path))
    return require_columns(df, list(required), str(path))


def read_review_tsv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The headerless clean-review TSV, typed: time as timestamp_ntz, year, day
    and star as int; month stays a zero-padded string. Unreadable values become NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_TSV_COLUMNS])
    raw = spark.read.schema(schema).option("sep", "\t").option("quote", "\u0000").csv(path)
    return raw.select(
        "rowkey", "scenic_name",
        F.col("comment_time").try_cast("timestamp_ntz").alias("comment_time"),
        F.col("year").try_cast("int").alias("year"),
        "month",
        F.col("day").try_cast("int").alias("day"),
        F.col("star").try_cast("int").alias("star"),
        "comment",
    )


def read_tagged_files(spark: SparkSession, paths_by_tag: Mapping[str, str], tag_col: str,
                      required: Iterable[str] = ()) -> tuple[DataFrame | None, list[str]]:
    """Read one header CSV per tag (say, one ranking file per country), add the
    tag as a column and stack them. An input that is missing or cannot be read to
    its end is skipped and returned in the second element so the caller can report it; a file that
    lacks a required column still fails."""
    frames: list[DataFrame] = []
    skipped: list[str] = []
    for tag, path in paths_by_tag.items():
        try:
            df = spark.read.option("header", True).csv(path)
            df.count()  # damage further on in a file shows only when all of it is read
        except (PySparkException, Py4JJavaError):
            skipped.append(path)
            continue
        require_columns(df, list(required), path)
        frames.append(df.withColumn(tag_col, F.lit(tag)))
    if not frames:
        return None, skipped
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out, skipped


def write_report_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header. ``single_file`` folds
    the output into one part file and is meant for small reports only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def bulk_lines(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One tab-separated text line per row: NULL as empty, tabs and line breaks
    inside values turned into spaces, nothing quoted."""
    cols = [replace_line_breaks(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns]
    return df.select(F.concat_ws("\t", *cols).alias("value"))


def write_bulk_tsv(df: DataFrame, path: str, columns: Iterable[str]) -> None:
    """Overwrite ``path`` with headerless TSV lines in the given column order
    (row key first), one record per line."""
    bulk_lines(df, columns).write.mode("overwrite").text(path)
