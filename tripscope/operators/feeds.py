"""Cleaning the destination feeds into keyed tables.

Crawlers revisit the same city, hotel or attraction many times. Keyed feeds
collapse to one row per key with the latest crawl winning (see
:func:`latest_per_key`); notes and comments have no natural key and keep every
row. Numbers arrive as text with units, and the parsing rules below keep the
loaders' long-standing behaviour (for example ``1,200人去过`` reads as 0).
Values are kept as exact decimals internally so summary means are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numbers import (
    PARSE_DECIMAL,
    digits_long_or_zero,
    kept_number_or_zero,
    whole_number_or_zero,
)
from tripscope.functions.text import py_strip
from tripscope.operators.relate import latest_per_key
from tripscope.sources.tables import require_columns

UNKNOWN_CITY = "未知"
UNKNOWN_REGION = "Unknown"

CITY_RANK_COLUMNS = ("country", "city", "peopleNum", "hotSpot", "crawled_at")
HOTEL_COLUMNS = ("title", "region", "price", "score", "crawled_at")
# What a coordinate looks like; a cast alone would also take "116.4d" and "NaN".
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
ATTRACTION_COLUMNS = ("city", "spot_name", "star", "lng", "lat", "crawled_at")
TICKET_COLUMNS = ("ticket_name", "region", "ticket_price", "sold_count", "crawled_at")
GUIDE_COLUMNS = ("city_name", "spot_name", "guide_count", "crawled_at")
NOTE_COLUMNS = ("title", "destination", "cost_per_person", "trip_days")


def decimal_or_zero(text) -> F.Column:
    return F.coalesce(text.try_cast(PARSE_DECIMAL), F.lit(0).cast(PARSE_DECIMAL))


def clean_city_ranks(feed: DataFrame) -> DataFrame:
    """One row per (country, city), raw text keys: visitors from ``peopleNum``
    without 人去过 (0 when not a whole number), latest crawl winning, then most
    visitors, then greatest hot-spot text."""
    require_columns(feed, CITY_RANK_COLUMNS, "city rank feed")
    rows = feed.where(F.col("city").isNotNull()).select(
        "country", "city",
        whole_number_or_zero(F.replace(F.col("peopleNum"), F.lit("人去过"), F.lit(""))).alias("visitors"),
        F.col("hotSpot").alias("hot_spots"),
        "crawled_at",
    )
    best = latest_per_key(rows, ["country", "city"], ["crawled_at", "visitors", "hot_spots"])
    return best.select("country", "city", "visitors", "hot_spots", "crawled_at")


def clean_hotels_exact(feed: DataFrame) -> DataFrame:
    """Hotels keyed by (region, name) with decimal price and score."""
    require_columns(feed, HOTEL_COLUMNS, "hotel feed")
    rows = feed.where(F.col("title").isNotNull()).select(
        F.coalesce(F.col("region"), F.lit(UNKNOWN_REGION)).alias("region"),
        F.col("title").alias("name"),
        decimal_or_zero(F.replace(F.col("price"), F.lit("¥"), F.lit(""))).alias("price"),
        decimal_or_zero(F.col("score")).alias("score"),
        "crawled_at",
    )
    best = latest_per_key(rows, ["region", "name"], ["crawled_at", "price", "score"])
    return best.select("region", "name", "price", "score", "crawled_at")


def clean_hotels(feed: DataFrame) -> DataFrame:
    """One row per (region, name): region ``Unknown`` when missing, price without
    ``¥`` and score read as numbers (0 when unreadable), latest crawl winning."""
    exact = clean_hotels_exact(feed)
    return exact.select("region", "name", F.col("price").cast("double").alias("price"),
                        F.col("score").cast("double").alias("score"), "crawled_at")


def attraction_details(feed: DataFrame) -> DataFrame:
    """Attraction list entries keyed by (city, name): score is the digits of the
    star style divided by 20 when it is a ``width`` style with digits, else 0."""
    require_columns(feed, ATTRACTION_COLUMNS, "attraction feed")
    digits = F.regexp_replace(F.col("star"), "[^0-9]", "")
    score = F.when(F.col("star").contains("width") & (digits != ""),
                   digits.try_cast("decimal(38,0)") / F.lit(20)).cast(PARSE_DECIMAL)
    rows = feed.where(F.col("spot_name").isNotNull()).select(
        F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)).alias("city"),
        F.col("spot_name").alias("name"),
        F.coalesce(score, F.lit(0).cast(PARSE_DECIMAL)).alias("score"),
        *[F.when(F.col(c).rlike(PLAIN_NUMBER), F.col(c).try_cast("double")).alias(c) for c in ("lng", "lat")],
        "crawled_at",
    )
    best = latest_per_key(rows, ["city", "name"], ["crawled_at", "score", "lng", "lat"])
    return best.select("city", "name", "score", "lng", "lat")


def ticket_sales(feed: DataFrame) -> DataFrame:
    """Ticket sales keyed by (city, name): price keeps digits and dots, sales are
    the digits of the sold text (``已售1.2万`` gives 12), 0 when missing."""
    require_columns(feed, TICKET_COLUMNS, "ticket feed")
    rows = feed.where(F.col("ticket_name").isNotNull()).select(
        F.coalesce(F.col("region"), F.lit(UNKNOWN_CITY)).alias("city"),
        F.col("ticket_name").alias("name"),
        kept_number_or_zero(F.col("ticket_price")).alias("price"),
        digits_long_or_zero(F.col("sold_count")).alias("sales"),
        "crawled_at",
    )
    best = latest_per_key(rows, ["city", "name"], ["crawled_at", "sales", "price"])
    return best.select("city", "name", "price", "sales")


def guide_counts(feed: DataFrame) -> DataFrame:
    """Guide counts keyed by (city, name): the digits of the count, 0 if none."""
    require_columns(feed, GUIDE_COLUMNS, "guide feed")
    rows = feed.where(F.col("spot_name").isNotNull()).select(
        F.coalesce(F.col("city_name"), F.lit(UNKNOWN_CITY)).alias("city"),
        F.col("spot_name").alias("name"),
        digits_long_or_zero(F.col("guide_count")).alias("strategies"),
        "crawled_at",
    )
    best = latest_per_key(rows, ["city", "name"], ["crawled_at", "strategies"])
    return best.select("city", "name", "strategies")


def merge_attraction_sources_exact(details: DataFrame, sales: DataFrame, guides: DataFrame) -> DataFrame:
    """Full outer merge of the three keyed feeds on (city, name), decimals kept."""
    merged = details.join(sales, ["city", "name"], "full").join(guides, ["city", "name"], "full")
    return merged.select("city", "name", "score", "lng", "lat", "price", "sales", "strategies")


def merge_attraction_sources(details: DataFrame, sales: DataFrame, guides: DataFrame) -> DataFrame:
    """One row per (city, name) present in any feed; a feed's columns are NULL
    where it lacks the key."""
    exact = merge_attraction_sources_exact(details, sales, guides)
    return exact.select("city", "name", F.col("score").cast("double").alias("score"), "lng", "lat",
                        F.col("price").cast("double").alias("price"), "sales", "strategies")


def clean_travel_notes_exact(feed: DataFrame) -> DataFrame:
    """Notes with a title: destination ``Unknown`` when missing (multi-stop values
    not split), cost and days from their digits and dots, 0 when unreadable."""
    require_columns(feed, NOTE_COLUMNS, "note feed")
    return feed.where(F.col("title").isNotNull()).select(
        "title",
        F.coalesce(F.col("destination"), F.lit(UNKNOWN_REGION)).alias("destination"),
        kept_number_or_zero(F.col("cost_per_person")).alias("cost"),
        kept_number_or_zero(F.col("trip_days")).alias("days"),
    )


def clean_travel_notes(feed: DataFrame) -> DataFrame:
    exact = clean_travel_notes_exact(feed)
    return exact.select("title", "destination", F.col("cost").cast("double").alias("cost"),
                        F.col("days").cast("double").alias("days"))


def union_comments(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Stack comment texts from several feeds, ``{source: (df, text_column)}``,
    dropping NULL texts and tagging each row with its source. Repeats stay.

    Each row also gets ``comment_id``: the source, a short hash of its file and its
    row position, unique and equal across runs."""
    frames = []
    for source, (df, text_col) in feeds.items():
        require_columns(df, [text_col], source)
        file_tag = F.lpad(F.hex(F.xxhash64(F.col("_metadata.file_path"))), 16, "0")
        frames.append(df.where(F.col(text_col).isNotNull()).select(
            F.lit(source).alias("source"),
            F.col(text_col).alias("content"),
            F.concat_ws(":", F.lit(source), file_tag,
                        F.col("_metadata.row_index").cast("string")).alias("comment_id"),
        ))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def coerce_columns(df: DataFrame, texts: Sequence[str] = (), longs: Sequence[str] = (),
                   doubles: Sequence[str] = (), unknown: str = UNKNOWN_CITY) -> DataFrame:
    """Repair columns of a dirty table: texts are trimmed, and NULL or blank ones become
    ``unknown``; whole numbers keep their digits, others digits and dots, and what is
    then no number becomes 0. Other columns stay as they are."""
    fixed = {c: F.coalesce(F.nullif(py_strip(F.col(c)), F.lit("")), F.lit(unknown)) for c in texts}
    fixed |= {c: digits_long_or_zero(F.col(c)) for c in longs}
    fixed |= {c: kept_number_or_zero(F.col(c)).cast("double") for c in doubles}
    return df.withColumns(fixed) if fixed else df
