"""Destination jobs: crawled feeds -> keyed tables -> five summary tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripscope.operators import feeds, measures, summaries
from tripscope.operators.keyed import upsert_keyed
from tripscope.session import scratch_path
from tripscope.sources.files import read_tagged_files
from tripscope.sources.jdbc import write_jdbc
from tripscope.sources.tables import read_table

log = logging.getLogger(__name__)


def city_rank_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """City ranks, one row per (country, city), latest crawl winning."""
    return feeds.clean_city_ranks(read_table(spark, data_dir, "city_rank_feed"))


def hotels_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.clean_hotels_exact(read_table(spark, data_dir, "hotel_feed"))


def hotel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels, one row per (region, name), latest crawl winning."""
    return feeds.clean_hotels(read_table(spark, data_dir, "hotel_feed"))


def attraction_sources_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    details = feeds.attraction_details(read_table(spark, data_dir, "attraction_feed"))
    sales = feeds.ticket_sales(read_table(spark, data_dir, "ticket_feed"))
    guides = feeds.guide_counts(read_table(spark, data_dir, "guide_feed"))
    return feeds.merge_attraction_sources_exact(details, sales, guides)


def attraction_sources_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attraction details, ticket sales and guide counts merged per (city, name)."""
    details = feeds.attraction_details(read_table(spark, data_dir, "attraction_feed"))
    sales = feeds.ticket_sales(read_table(spark, data_dir, "ticket_feed"))
    guides = feeds.guide_counts(read_table(spark, data_dir, "guide_feed"))
    return feeds.merge_attraction_sources(details, sales, guides)


def comments_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.union_comments({
        "review_feed": (read_table(spark, data_dir, "review_feed"), "review_text"),
        "city_comment_feed": (read_table(spark, data_dir, "city_comment_feed"), "comment"),
    })


def comment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review and city comment texts stacked into one tagged table, repeats kept."""
    return comments_with_ids(spark, data_dir).select("source", "content")


def travel_notes_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.clean_travel_notes_exact(read_table(spark, data_dir, "note_feed"))


def travel_note_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed travel notes: destination, cost per person and days, repeats kept."""
    return feeds.clean_travel_notes(read_table(spark, data_dir, "note_feed"))


def country_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: most visited valid city, total and mean visitors."""
    return summaries.country_stats(city_rank_load(spark, data_dir))


def hotel_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel region: mean price, mean score and hotel count."""
    return summaries.hotel_stats(hotels_exact(spark, data_dir))


def city_attraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: attraction count, mean score and price, total sales and guides."""
    return summaries.city_attraction_stats(attraction_sources_exact(spark, data_dir))


def destination_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: mean cost per person, mean days and note count."""
    return summaries.travel_consumption(travel_notes_exact(spark, data_dir))


def global_word_cloud(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent Chinese word runs over all comments."""
    return summaries.global_word_cloud(comment_load(spark, data_dir), k)


def unit_aware_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures of the destination summaries with units and signs read as meant."""
    return measures.measured_summaries(*[read_table(spark, data_dir, name) for name in (
        "city_rank_feed", "hotel_feed", "attraction_feed", "ticket_feed", "guide_feed", "note_feed")])


SUMMARIES = {
    "global": country_city_stats,
    "hotel": hotel_region_stats,
    "scenic": city_attraction_stats,
    "consumption": destination_consumption,
    "word_cloud": global_word_cloud,
}

# Relational table each summary is published to.
SUMMARY_TABLES = {
    "global": "ads_global_stats",
    "hotel": "ads_hotel_stats",
    "scenic": "ads_scenic_stats",
    "consumption": "ads_travel_consumption",
    "word_cloud": "ads_word_cloud",
}


def run_destination_summaries(spark: SparkSession, data_dir: str, out_dir: str,
                              jdbc_url: str | None = None,
                              jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Build the five summaries, replace each under ``out_dir/<summary>`` (Parquet)
    and, when ``jdbc_url`` is given, replace its relational table too.

    A summary that fails is logged and reported with a NULL count; the others
    still run. Returns ``(summary, row_count)`` with counts read back from what
    was written.
    """
    rows = []
    for name, build in SUMMARIES.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            build(spark, data_dir).write.mode("overwrite").parquet(path)
            written = spark.read.parquet(path)
            if jdbc_url:
                write_jdbc(written, jdbc_url, SUMMARY_TABLES[name], jdbc_properties)
            rows.append((name, written.count()))
        except Exception:
            log.exception("summary %s failed", name)
            rows.append((name, None))
    schema = T.StructType([T.StructField("summary", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def destination_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job into a fresh folder below the shared work folder."""
    return run_destination_summaries(spark, data_dir, scratch_path(spark, "destination_summaries"))


def run_city_rank_load(spark: SparkSession, inputs_by_country: dict[str, str], out_path: str) -> list[str]:
    """Load one crawled rank CSV per country (skipping inputs that cannot be
    read), clean them into the keyed rank snapshot and write it as Parquet.
    Fails when a read input lacks a required column. Returns the skipped paths."""
    frames, skipped = read_tagged_files(spark, inputs_by_country, "country",
                                        ["city", "peopleNum", "hotSpot", "crawled_at"])
    for path in skipped:
        log.warning("skipped unreadable rank input %s", path)
    if frames is not None:
        typed = frames.withColumn("crawled_at", frames["crawled_at"].try_cast("timestamp_ntz"))
        feeds.clean_city_ranks(typed).write.mode("overwrite").parquet(out_path)
    return skipped


def run_hotel_load(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the keyed hotel snapshot."""
    hotel_load(spark, data_dir).write.mode("overwrite").parquet(out_path)


def run_attraction_sources_merge(spark: SparkSession, data_dir: str, out_path: str,
                                 previous_path: str | None = None) -> None:
    """Write the merged attraction snapshot. With a previous snapshot, the new
    merge is applied as an upsert: columns of keys the new feeds do not carry
    are kept from the previous snapshot."""
    merged = attraction_sources_merge(spark, data_dir)
    if previous_path is not None:
        merged = upsert_keyed(spark.read.parquet(previous_path), merged, ["city", "name"])
    merged.write.mode("overwrite").parquet(out_path)


def run_comment_load(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the tagged comment table with a stable unique ``comment_id`` per row."""
    comments_with_ids(spark, data_dir).write.mode("overwrite").parquet(out_path)


def run_travel_note_load(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the typed travel note table."""
    travel_note_load(spark, data_dir).write.mode("overwrite").parquet(out_path)
