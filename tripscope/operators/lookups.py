"""Lookups behind a dashboard: top-k lists, rankings, keyword search and trends.

Top-k lists keep the sort and the limit adjacent so Spark plans a per-partition
top-k (``TakeOrderedAndProject``); ranks are numbered only after the limit, over
at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.text import contains_literal_ci
from tripscope.operators.relate import number_rows

SPOT_COLUMNS = ("scenic_id", "scenic_name", "city_id", "category", "avg_price", "avg_score",
                "review_count", "address")


def ranked_top(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None) with
    ``rank`` 1..n as the first column. ``order`` must be a total order."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns)


def hot_attractions(spots: DataFrame, k: int = 10) -> DataFrame:
    """Attractions with the highest stored review count (NULL lowest), ties by id."""
    return ranked_top(spots.select(*SPOT_COLUMNS),
                      [F.col("review_count").desc_nulls_last(), F.col("scenic_id").asc()], k)


SORT_COLUMNS = {"price": "avg_price", "rating": "avg_score"}


def regional_ranking(spots: DataFrame, city_id: int | None, sort: str = "price",
                     direction: str = "DESC") -> DataFrame:
    """One city's attractions ordered by price, rating, or else by id; ``ASC``
    (exactly) sorts ascending, anything else descending; NULLs count as lowest;
    ties by id. No limit. A NULL city gives no rows."""
    col = F.col(SORT_COLUMNS.get(sort, "scenic_id"))
    primary = col.asc_nulls_first() if direction == "ASC" else col.desc_nulls_last()
    rows = spots.select(*SPOT_COLUMNS).where(F.col("city_id") == F.lit(city_id)) \
        if city_id is not None else spots.select(*SPOT_COLUMNS).limit(0)
    ranked = number_rows(rows, [primary, F.col("scenic_id").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), *rows.columns)


def country_overview(stats: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` country summaries in country order."""
    return ranked_top(stats, [F.col("country").asc()], k)


def city_leaderboard(city_stats: DataFrame, cities: DataFrame, k: int = 20) -> DataFrame:
    """City summaries with ``city_id`` attached by exact name (a repeated name
    yields a row per id, no match a NULL id), top ``k`` by ticket sales."""
    ids = cities.select(F.col("city_name").alias("city"), "city_id")
    joined = city_stats.join(ids, "city", "left").select(
        "city", "city_id", "spot_count", "avg_score", "avg_price", "total_sales", "total_strategies")
    order = [F.col("total_sales").desc(), F.col("city").asc(), F.col("city_id").asc_nulls_last()]
    return ranked_top(joined, order, k)


def rerank_cities(leaderboard: DataFrame, by: str = "score", k: int = 15) -> DataFrame:
    """Re-sort an already cut leaderboard by score or sales and keep ``k``."""
    measure = "avg_score" if by == "score" else "total_sales"
    rows = leaderboard.drop("rank") if "rank" in leaderboard.columns else leaderboard
    order = [F.col(measure).desc(), F.col("city").asc(), F.col("city_id").asc_nulls_last()]
    return ranked_top(rows, order, k)


def hotel_leaderboard(hotel_stats: DataFrame, k: int = 20) -> DataFrame:
    return ranked_top(hotel_stats, [F.col("hotel_count").desc(), F.col("region").asc()], k)


def destination_leaderboard(consumption: DataFrame, k: int = 20) -> DataFrame:
    return ranked_top(consumption, [F.col("note_count").desc(), F.col("destination").asc()], k)


def word_weights(cloud: DataFrame) -> DataFrame:
    """A word cloud as display pairs ``(name, value)``; accepts ``(keyword, cnt)``
    or ``(word, frequency)`` columns."""
    if "keyword" in cloud.columns:
        return cloud.select(F.col("keyword").alias("name"), F.col("cnt").cast("long").alias("value"))
    return cloud.select(F.col("word").alias("name"), F.col("frequency").cast("long").alias("value"))


def search_attractions(spots: DataFrame, keyword: str) -> DataFrame:
    """Attractions whose name, address or category contains ``keyword`` as a
    literal, case-insensitive substring; NULL columns never match."""
    hit = (contains_literal_ci(F.col("scenic_name"), keyword)
           | contains_literal_ci(F.col("address"), keyword)
           | contains_literal_ci(F.col("category"), keyword))
    return spots.select(*SPOT_COLUMNS).where(F.coalesce(hit, F.lit(False)))


def search_column(df: DataFrame, col: str, keyword: str) -> DataFrame:
    """Rows whose ``col`` contains ``keyword`` (literal, case-insensitive)."""
    return df.where(F.coalesce(contains_literal_ci(F.col(col), keyword), F.lit(False)))


def federated_search(spots: DataFrame, consumption: DataFrame, city_stats: DataFrame, keyword: str,
                     destination_category: str = "热门目的地", destination_score: float = 4.5,
                     city_category: str = "城市", placeholder_city_id: int = 999) -> DataFrame:
    """One keyword over attractions (source 1), destinations (2) and cities (3),
    all shaped as attraction rows and stacked in that order, no deduplication."""
    def shaped(df, source, name, category, price, score):
        return df.select(
            F.lit(source).cast("int").alias("source"),
            F.lit(None).cast("long").alias("scenic_id"),
            F.col(name).alias("scenic_name"),
            F.lit(placeholder_city_id).cast("long").alias("city_id"),
            F.lit(category).alias("category"),
            price.cast("double").alias("avg_price"),
            score.cast("double").alias("avg_score"),
            F.lit(None).cast("int").alias("review_count"),
            F.lit(None).cast("string").alias("address"),
        )
    spots_hit = search_attractions(spots, keyword).select(
        F.lit(1).alias("source"), "scenic_id", "scenic_name", F.col("city_id").cast("long"), "category",
        F.col("avg_price").cast("double").alias("avg_price"),
        F.col("avg_score").cast("double").alias("avg_score"), "review_count", "address")
    dest_hit = shaped(search_column(consumption, "destination", keyword), 2, "destination",
                      destination_category, F.col("avg_cost"), F.lit(destination_score))
    city_hit = shaped(search_column(city_stats, "city", keyword), 3, "city", city_category,
                      F.col("avg_price"), F.col("avg_score"))
    return spots_hit.unionByName(dest_hit).unionByName(city_hit)


def attraction_trend(review_fact: DataFrame, scenic_id: int, months: int = 36) -> DataFrame:
    """Monthly review counts of one attraction, ascending; the earliest
    ``months`` months with reviews."""
    rows = review_fact.where(F.col("scenic_id") == F.lit(scenic_id))
    per_month = rows.groupBy(F.date_format("comment_time", "yyyy-MM").alias("timeStr")) \
        .agg(F.count(F.lit(1)).alias("count"))
    return per_month.orderBy("timeStr").limit(months)


def chart_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fold ordered ``(x, y)`` rows into one row of aligned ``xAxis`` and
    ``series`` arrays (empty arrays for no rows). Meant for short series."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))))
    return df.agg(pairs.alias("_p")).select(
        F.transform("_p", lambda p: p["x"]).alias("xAxis"),
        F.transform("_p", lambda p: p["y"]).alias("series"))
