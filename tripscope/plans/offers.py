"""Jobs on hotel and ticket offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import offers
from tripscope.sources.tables import read_table


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each price of every hotel and ticket held."""
    hotels = read_table(spark, data_dir, "hotel_feed").select(F.lit("hotel").alias("kind"), "region", F.col("title").alias("name"), "price", "crawled_at")
    tickets = read_table(spark, data_dir, "ticket_feed").select(
        F.lit("ticket").alias("kind"), "region", F.col("ticket_name").alias("name"), F.col("ticket_price").alias("price"), "crawled_at")
    return offers.price_history(hotels.union(tickets))


def ticket_attraction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known attraction that each ticket is for, whatever is added to its name."""
    attractions = offers.named_attractions(read_table(spark, data_dir, "scenic_spot"), read_table(spark, data_dir, "city"))
    return offers.ticket_links(read_table(spark, data_dir, "ticket_feed"), attractions)


def run_ticket_attraction_links(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the links, replacing earlier ones, and return how many tickets found no attraction."""
    ticket_attraction_links(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).where("scenic_id IS NULL").count()
