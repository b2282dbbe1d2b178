"""Cleaning crawled reviews.

A raw review has four strings: ``scenic_name``, ``date``, ``star`` and
``comment``, plus a ``source_id`` that is unique and stable for the input row
(for a Parquet feed the file and row position, for an extracted page the page
and item position). Cleaning keeps a row when its time parses, its star text
is present, and its name and text are non-empty. Repeated rows stay; removing
them is a separate, explicit step (:func:`distinct_reviews`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numbers import PARSE_DECIMAL
from tripscope.functions.text import py_strip
from tripscope.functions.times import parse_compact_time, strip_time_text

CLEAN_COLUMNS = ("rowkey", "scenic_name", "comment_time", "year", "month", "day", "star", "comment")


def feed_as_raw_reviews(feed: DataFrame) -> DataFrame:
    """Rename a review feed (spot_name, review_time, star, review_text) to the raw
    review layout and give every row a stable id from its file and row position."""
    file_tag = F.lpad(F.hex(F.xxhash64(F.col("_metadata.file_path"))), 16, "0")
    return feed.select(
        F.col("spot_name").alias("scenic_name"),
        F.col("review_time").alias("date"),
        F.col("star"),
        F.col("review_text").alias("comment"),
        F.concat(file_tag, F.col("_metadata.row_index").cast("string")).alias("source_id"),
    )


def star_value(star_text: Column) -> Column:
    """The star text trimmed, read as a decimal number and truncated toward zero;
    NULL when it is not a number."""
    text = py_strip(star_text)
    # Digits behind the point are cut off as text, since a cast to decimal would round them.
    whole = F.when(text.rlike(r"^[+-]?[0-9]+[.][0-9]*$"), F.regexp_extract(text, "^[+-]?[0-9]+", 0)).otherwise(text)
    return whole.try_cast(PARSE_DECIMAL).try_cast("int")


def parse_review_times(raw: DataFrame) -> DataFrame:
    """Add ``time_text`` (the date with spaces, tabs, CR and LF removed) and
    ``comment_time`` (its wall-clock time, NULL unless it is exactly
    ``yyyy-MM-ddHH:mm:ss`` naming a real calendar time)."""
    stripped = strip_time_text(F.col("date"))
    return (raw.withColumn("time_text", stripped)
               .withColumn("comment_time", parse_compact_time(F.col("time_text"))))


def rejection_reason(parsed: DataFrame) -> Column:
    """The first failing check of a parsed raw review, or NULL when it is kept."""
    name, text = F.col("scenic_name"), F.col("comment")
    return (F.when(F.col("comment_time").isNull(), F.lit("time"))
             .when(F.col("star").isNull(), F.lit("star"))
             .when(name.isNull() | (name == ""), F.lit("name"))
             .when(text.isNull() | (text == ""), F.lit("text")))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Raw reviews to clean keyed rows (one per kept input row).

    ``rowkey`` joins name, year, month, day, star (empty when unreadable) and the
    row's stable source id with ``_``, so keys are unique and equal across runs.
    """
    parsed = parse_review_times(raw)
    kept = parsed.where(rejection_reason(parsed).isNull())
    t = F.col("comment_time")
    star = star_value(F.col("star"))
    year, month, day = (F.date_format(t, "yyyy"), F.date_format(t, "MM"), F.date_format(t, "dd"))
    rowkey = F.concat_ws("_", F.col("scenic_name"), year, month, day,
                         F.coalesce(star.cast("string"), F.lit("")), F.col("source_id"))
    return kept.select(
        rowkey.alias("rowkey"),
        F.col("scenic_name"),
        t.alias("comment_time"),
        year.alias("year"), month.alias("month"), day.alias("day"),
        star.alias("star"),
        F.col("comment"),
    )


def quarantined_reviews(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning drops, with the first failing check as ``reason``
    and the four raw columns unchanged."""
    parsed = parse_review_times(raw)
    return (parsed.withColumn("reason", rejection_reason(parsed))
                  .where(F.col("reason").isNotNull())
                  .select("reason", "scenic_name", "date", "star", "comment"))


def parse_audit(raw: DataFrame) -> DataFrame:
    """One row: total rows, rows whose time parsed, rows whose time did not."""
    parsed = parse_review_times(raw)
    ok = F.col("comment_time").isNotNull()
    return parsed.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(ok).alias("parsed"),
                      F.count_if(~ok).alias("unparsed"))


def rejected_sample(raw: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows whose time did not parse: name and stripped date text,
    the first ones by source id so the sample is the same on every run."""
    parsed = parse_review_times(raw)
    return (parsed.where(F.col("comment_time").isNull())
                  .orderBy("source_id").limit(n)
                  .select("scenic_name", F.col("time_text").alias("date")))


def distinct_reviews(clean: DataFrame) -> DataFrame:
    """Collapse repeated crawls: one row per (scenic_name, comment_time, star,
    comment), NULL stars equal, with ``copies`` = clean rows it stood for.

    A grouping aggregate: copies of one review combine map-side before the
    shuffle, so even a review repeated millions of times costs one row per task.
    """
    return (clean.groupBy("scenic_name", "comment_time", "star", "comment")
                 .agg(F.count(F.lit(1)).alias("copies")))
