"""Hotels and attractions in a wide-column store: encoding, decoding, upserts and keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.numbers import digits_long_or_zero, kept_double
from tripscope.operators import feeds, keyed
from tripscope.sources.tables import read_table

HOTEL_CELLS = {("info", "name"): "name", ("price", "val"): "price", ("price", "score"): "score"}
DEFAULT_CUTOFF = dt.datetime(2025, 1, 1)


def hotel_cells(loaded: DataFrame) -> DataFrame:
    """Cells of loaded hotel rows: row key region_name, name, price and score."""
    return keyed.rows_to_cells(loaded, ["region", "name"], [
        ("info", "name", F.col("name")),
        ("price", "val", keyed.number_text(F.col("price"))),
        ("price", "score", keyed.number_text(F.col("score"))),
    ])


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded hotel snapshot encoded as text cells, three per hotel."""
    return hotel_cells(feeds.clean_hotels(read_table(spark, data_dir, "hotel_feed")))


def raw_hotel_cells(feed: DataFrame) -> DataFrame:
    """Cells straight from the hotel feed as a crawler writes them: raw texts,
    NULL as empty, the crawl time as the version."""
    rows = feed.where(F.col("title").isNotNull()).select(
        F.concat_ws("_", F.coalesce(F.col("region"), F.lit("Unknown")), F.col("title")).alias("rowkey"),
        F.col("crawled_at").alias("version"),
        F.array(
            F.struct(F.lit("info").alias("family"), F.lit("name").alias("qualifier"),
                     F.coalesce(F.col("title"), F.lit("")).alias("value")),
            F.struct(F.lit("price").alias("family"), F.lit("val").alias("qualifier"),
                     F.coalesce(F.col("price"), F.lit("")).alias("value")),
            F.struct(F.lit("price").alias("family"), F.lit("score").alias("qualifier"),
                     F.coalesce(F.col("score"), F.lit("")).alias("value")),
        ).alias("cells"))
    return rows.select("rowkey", "version", F.explode("cells").alias("c")).select(
        "rowkey", "c.family", "c.qualifier", "c.value", "version")


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel cells decoded back into one row per row key, newest version winning."""
    cells = raw_hotel_cells(read_table(spark, data_dir, "hotel_feed"))
    return keyed.cells_to_rows(cells, HOTEL_CELLS).select("rowkey", "name", "price", "score")


#: Feeds of attractions: where the place and the name stand, and the columns that become cells.
ATTRACTION_FEEDS = {
    "attraction_feed": ("city", "spot_name", ("city", "star")),
    "ticket_feed": ("region", "ticket_name", ("ticket_price", "sold_count")),
    "guide_feed": ("city_name", "spot_name", ("guide_count",)),
}


def raw_attraction_cells(feeds_by_name: dict[str, DataFrame]) -> DataFrame:
    """Cells of the attraction feeds as crawlers write them: row key place_name, raw texts, NULL as
    empty, the feed as family and the crawl time as version."""
    stacked = None
    for family, feed in feeds_by_name.items():
        place, name, columns = ATTRACTION_FEEDS[family]
        cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.coalesce(F.col(c), F.lit("")).alias("value"))
                          for c in columns])
        rows = feed.where(F.col(name).isNotNull()).select(
            F.concat_ws("_", F.coalesce(F.col(place), F.lit(feeds.UNKNOWN_CITY)), F.col(name)).alias("rowkey"),
            F.lit(family).alias("family"), F.explode(cells).alias("c"), F.col("crawled_at").alias("version"))
        rows = rows.select("rowkey", "family", "c.*", "version")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def stored_attractions(cells: DataFrame) -> DataFrame:
    """Typed attraction rows from stored cells, one for each row key.

    A city that is missing, blank or unknown is taken from the row key. A star style such as
    ``width:90%`` is out of 100 and becomes a score out of 5. Numbers that are missing or can't be
    read are 0."""
    raw = keyed.cells_to_rows(cells, {(family, c): c for family, (_, _, columns) in ATTRACTION_FEEDS.items() for c in columns})
    city = F.btrim(F.col("city"), F.lit("".join(map(chr, range(33)))))
    placed = keyed.fill_place_from_key(raw.withColumn("city", F.nullif(city, F.lit(""))), "city")
    zero = F.lit(0.0)
    width = F.regexp_replace("star", "[^0-9]", "").try_cast("double") / 20
    return placed.select(
        "rowkey", "city",
        F.coalesce(F.when(F.col("star").contains("width"), width).otherwise(kept_double(F.col("star"))), zero).alias("score"),
        F.coalesce(kept_double(F.col("ticket_price")), zero).alias("price"),
        digits_long_or_zero(F.col("sold_count")).alias("sales"),
        digits_long_or_zero(F.col("guide_count")).alias("strategies"))


def stored_attraction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of all attraction feeds read back into one repaired row for each attraction."""
    return stored_attractions(raw_attraction_cells({name: read_table(spark, data_dir, name) for name in ATTRACTION_FEEDS}))


def hotel_upsert(feed: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Snapshot of hotels crawled before ``cutoff`` with the later crawl applied as
    a batch carrying only region, name, price and crawl time."""
    # As text, the cutoff is a wall-clock time like the crawl times, whatever the session zone.
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    current = feeds.clean_hotels(feed.where(F.col("crawled_at") < limit))
    later = feeds.clean_hotels(feed.where(F.col("crawled_at") >= limit).withColumn("score", F.lit(None)))
    batch = later.select("region", "name", "price", "crawled_at")
    return keyed.upsert_keyed(current, batch, ["region", "name"])


def keyed_upsert(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Upsert of the later hotel crawl into the earlier snapshot."""
    return hotel_upsert(read_table(spark, data_dir, "hotel_feed"), cutoff)


def run_keyed_upsert(current: DataFrame, batch: DataFrame, keys: list[str], out_path: str) -> DataFrame:
    """Write the upserted snapshot to a new path; the old snapshot stays readable
    until readers switch to the new one. Returns the new snapshot."""
    keyed.upsert_keyed(current, batch, keys).write.mode("errorifexists").parquet(out_path)
    return current.sparkSession.read.parquet(out_path)


def dimension_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel region recovered from each distinct stored row key."""
    keys = rows_to_cells(spark, data_dir).select("rowkey").distinct()
    return keyed.region_from_key(keys)
