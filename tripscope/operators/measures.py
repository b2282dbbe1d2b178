"""Destination summaries from numbers as they are meant.

The other summaries read ``1.2万`` as 1.2 or 12 and count what can't be read as zero. Here units,
signs and fractions count, and an entry without a number has no part in a mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.numbers import PARSE_DECIMAL, PARSE_SCALE, amount, mean_half_up
from tripscope.operators.feeds import UNKNOWN_CITY, UNKNOWN_REGION
from tripscope.operators.summaries import filter_labels, valid_city_names

#: Measures that are added up; of all others the mean is taken.
TOTALS = ("visitors", "sales", "strategies")
ATTRACTION_MEASURES = ("score", "price", "sales", "strategies")


def _number(text: Column, divisor: Column) -> Column:
    """A text's number, as double and, if it fits, as an exact decimal."""
    return F.struct((amount(text) / divisor).alias("number"),
                    (amount(text, PARSE_DECIMAL) / divisor).cast(PARSE_DECIMAL).alias("exact"))


def readings(rows: DataFrame, summary: str, label: str, texts: dict[str, str], name: str | None = None,
             measures: tuple[str, ...] = ()) -> DataFrame:
    """One row for each row and measure: what the text column of the measure says, and when it was crawled.

    ``texts`` maps measures to columns. Those of ``measures`` that it lacks get a reading without a time,
    which any other reading replaces. A star style such as ``width:90%`` is out of 100 and becomes one out of 5."""
    time = F.col("crawled_at") if name else F.lit(None).cast("timestamp_ntz")
    nothing = F.lit(None).cast("string")
    cells = []
    for measure in measures or tuple(texts):
        text = F.col(texts[measure]) if measure in texts else nothing
        divisor = F.when(text.contains("width"), 20).otherwise(1) if texts.get(measure) == "star" else F.lit(1)
        cells.append(F.struct(F.lit(measure).alias("measure"), F.struct(
            F.when(F.lit(measure in texts), time).alias("time"), _number(text, divisor).alias("value")).alias("reading")))
    return rows.select(F.lit(summary).alias("summary"), F.col(label).alias("label"),
                       (F.col(name) if name else nothing).alias("name"), F.explode(F.array(*cells)).alias("cell")) \
        .select("summary", "label", "name", "cell.*")


def measured_summaries(city_ranks: DataFrame, hotels: DataFrame, attractions: DataFrame, tickets: DataFrame,
                       guides: DataFrame, notes: DataFrame) -> DataFrame:
    """Each measure of countries, hotel regions, cities and destinations: ``known``, how many entries have a
    number, and ``value``, their sum or mean to 2 places, NULL if none has.

    Cities, hotels and attractions count once, with the latest crawl of each measure and its greatest number
    if rows tie; travel notes count each. Labels are filtered as in the other summaries."""
    def placed(feed, place, name, unknown):
        return feed.where(F.col(name).isNotNull()).withColumn(place, F.coalesce(F.col(place), F.lit(unknown)))

    def of_city(feed, place, name, texts):
        kept = filter_labels(placed(feed, place, name, UNKNOWN_CITY), place, 2, 7, (UNKNOWN_CITY,))
        return readings(kept, "scenic", place, texts, name, ATTRACTION_MEASURES)

    regions = filter_labels(placed(hotels, "region", "title", UNKNOWN_REGION), "region", 0, 9, (UNKNOWN_REGION,))
    crawled = reduce(DataFrame.unionByName, [
        readings(valid_city_names(city_ranks), "global", "country", {"visitors": "peopleNum"}, "city"),
        readings(regions, "hotel", "region", {"price": "price", "score": "score"}, "title"),
        of_city(attractions, "city", "spot_name", {"score": "star"}),
        of_city(tickets, "region", "ticket_name", {"price": "ticket_price", "sales": "sold_count"}),
        of_city(guides, "city_name", "spot_name", {"strategies": "guide_count"}),
    ])
    latest = crawled.groupBy("summary", "label", "name", "measure").agg(F.max("reading").alias("reading"))
    trips = filter_labels(placed(notes, "destination", "title", UNKNOWN_REGION), "destination", 2, 9, (UNKNOWN_CITY,))
    each = readings(trips, "consumption", "destination", {"cost": "cost_per_person", "days": "trip_days"})

    number, exact = F.col("reading.value.number"), F.col("reading.value.exact")
    sums = latest.unionByName(each).groupBy("summary", "label", "measure").agg(
        F.count(number).alias("known"), F.count(exact).alias("fitting"),
        F.sum(number).alias("total"), F.try_sum(exact).alias("exact_total"))
    parts = F.when(F.col("measure").isin(*TOTALS), F.lit(1).cast("long")).otherwise(F.col("known"))
    fits = (F.col("fitting") == F.col("known")) & (F.abs("exact_total") < F.lit(1e24).cast(PARSE_DECIMAL))
    value = F.when(fits, mean_half_up(F.col("exact_total"), parts, 2, PARSE_SCALE)) \
        .otherwise(F.round(F.try_divide("total", parts), 2))
    return sums.select("summary", "label", "measure", "known", value.alias("value"))
