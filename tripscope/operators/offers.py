"""Prices over repeated crawls, and the attractions that tickets belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numbers import amount
from tripscope.operators.timelines import with_earlier


def price_history(offers: DataFrame) -> DataFrame:
    """From when to when each price of an offer held.

    ``offers`` has ``kind``, ``region``, ``name``, ``price`` as text and ``crawled_at``; a row without
    a number as its price is skipped, and of several at one time the greatest price counts. A row
    for each longest run of crawls with one price: ``valid_from`` is its first crawl, ``valid_to`` the
    first one of the next price (NULL: it still holds), ``crawls`` their number.
    """
    known = ["kind", "region", "name"]
    crawls = offers.where("name IS NOT NULL").withColumn("price", amount(F.col("price"))).where("price IS NOT NULL") \
        .groupBy(F.struct(*known).alias("offer"), F.col("crawled_at").alias("at")).agg(F.max("price").alias("price"))
    # A stretch begins where the price isn't that of the crawl before.
    compared = with_earlier(crawls, "offer", ["at"], F.col("price"), "was") \
        .withColumn("begins", F.when(~F.col("price").eqNullSafe(F.col("was")), F.col("at")))
    dated = with_earlier(compared, "offer", ["at"], F.col("begins"), "earlier")
    stretches = dated.groupBy("offer", F.coalesce("begins", "earlier").alias("valid_from")).agg(
        F.first("price").alias("price"), F.count("*").alias("crawls"))
    return with_earlier(stretches, "offer", ["valid_from"], F.col("valid_from"), "valid_to", later=True) \
        .select(*[F.col(f"offer.{c}").alias(c) for c in known], "valid_from", "valid_to", "price", "crawls")


def named_attractions(spots: DataFrame, cities: DataFrame) -> DataFrame:
    """``region``, ``scenic_name`` and the greatest ``scenic_id`` of each name in the cities of that name."""
    return spots.where("scenic_name != ''").join(cities.select("city_id", F.col("city_name").alias("region")), "city_id") \
        .groupBy("region", "scenic_name").agg(F.max("scenic_id").alias("scenic_id"))


def ticket_links(tickets: DataFrame, attractions: DataFrame) -> DataFrame:
    """The attraction of each distinct ``region`` and ``ticket_name``: the one in that region with the
    longest name that the ticket's name begins with. ``suffix`` is the rest of the ticket's name.
    Both are NULL if no attraction fits.

    Every beginning of a ticket's name, up to the length of the longest attraction name, is looked
    up as a whole, so tickets are never compared with all attractions of their region.
    """
    names = tickets.where("ticket_name IS NOT NULL").select("region", "ticket_name").distinct()
    longest: Column = attractions.agg(F.coalesce(F.max(F.char_length("scenic_name")), F.lit(0)).alias("n")).scalar()
    lengths = F.sequence(F.lit(1), F.least(F.char_length("ticket_name"), longest))
    starts = names.where(F.col("region").isNotNull() & (F.char_length("ticket_name") > 0) & (longest > 0)) \
        .select("region", "ticket_name", F.explode(lengths).alias("length")) \
        .withColumn("scenic_name", F.expr("left(ticket_name, length)"))
    best = starts.join(attractions, ["region", "scenic_name"]).groupBy("region", "ticket_name") \
        .agg(F.max(F.struct("length", "scenic_id")).alias("best"))
    return names.join(best, ["region", "ticket_name"], "left").select(
        "region", "ticket_name", F.col("best.scenic_id").alias("scenic_id"),
        F.expr("substring(ticket_name, best.length + 1)").alias("suffix"))
