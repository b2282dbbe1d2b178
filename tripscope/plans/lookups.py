"""Lookup jobs over the attraction table and the destination summaries."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import lookups, relational, search_index
from tripscope.plans import destinations
from tripscope.sources.tables import read_table

DEFAULT_KEYWORD = "湖"


def hot_attractions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` attractions with the highest stored review count."""
    return lookups.hot_attractions(read_table(spark, data_dir, "scenic_spot"), k)


def regional_ranking(spark: SparkSession, data_dir: str, city_id: int | None = 1,
                     sort: str = "price", direction: str = "DESC") -> DataFrame:
    """One city's attractions ranked by price, rating or id."""
    return lookups.regional_ranking(read_table(spark, data_dir, "scenic_spot"), city_id, sort, direction)


def country_overview(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first country summaries in country order."""
    return lookups.country_overview(destinations.country_city_stats(spark, data_dir), k)


def city_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top city attraction summaries by ticket sales, with city ids."""
    return lookups.city_leaderboard(destinations.city_attraction_stats(spark, data_dir),
                                    read_table(spark, data_dir, "city"), k)


def city_rerank(spark: SparkSession, data_dir: str, by: str = "score", k: int = 15) -> DataFrame:
    """The city leaderboard re-sorted by score or sales, cut to ``k``."""
    return lookups.rerank_cities(city_leaderboard(spark, data_dir), by, k)


def hotel_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Hotel regions with the most hotels."""
    return lookups.hotel_leaderboard(destinations.hotel_region_stats(spark, data_dir), k)


def destination_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Destinations with the most travel notes."""
    return lookups.destination_leaderboard(destinations.destination_consumption(spark, data_dir), k)


def word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global word cloud as display pairs."""
    return lookups.word_weights(destinations.global_word_cloud(spark, data_dir))


def attraction_search(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Attractions whose name, address or category contains the keyword."""
    return lookups.search_attractions(read_table(spark, data_dir, "scenic_spot"), keyword)


def destination_search(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Destination summaries whose destination contains the keyword."""
    return lookups.search_column(destinations.destination_consumption(spark, data_dir), "destination", keyword)


def city_search(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """City attraction summaries whose city contains the keyword."""
    return lookups.search_column(destinations.city_attraction_stats(spark, data_dir), "city", keyword)


def federated_search(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """One keyword over attractions, destinations and cities."""
    return lookups.federated_search(*_searched(spark, data_dir), keyword)


def _searched(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "scenic_spot"), destinations.destination_consumption(spark, data_dir),
            destinations.city_attraction_stats(spark, data_dir))


def federated_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms of everything that the keyword search can return."""
    return search_index.postings(search_index.search_entries(*_searched(spark, data_dir)))


def run_search_index(spark: SparkSession, data_dir: str, out_dir: str, previous_dir: str | None = None) -> None:
    """Write the search index: ``postings``, and ``entries`` with a version of each.

    ``previous_dir`` is the ``out_dir`` of an earlier run; then only entries that are new or have
    changed are taken apart again. It can't be the folder that is written."""
    out = out_dir.rstrip("/")
    entries = search_index.with_version(search_index.search_entries(*_searched(spark, data_dir)))
    if previous_dir is None:
        rows = search_index.postings(entries)
    else:
        stored = [spark.read.parquet(f"{previous_dir.rstrip('/')}/{part}") for part in ("postings", "entries")]
        rows = search_index.updated_postings(*stored, entries)
    search_index.in_term_order(rows).write.mode("errorifexists").parquet(f"{out}/postings")
    entries.drop("terms").write.mode("errorifexists").parquet(f"{out}/entries")


def indexed_search(spark: SparkSession, data_dir: str, index_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The same rows as ``federated_search``, found by the index that ``run_search_index`` wrote."""
    postings = spark.read.parquet(f"{index_dir.rstrip('/')}/postings")
    return search_index.indexed_search(postings, *_searched(spark, data_dir), keyword)


def attraction_trend_months(spark: SparkSession, data_dir: str, scenic_id: int = 1,
                            months: int = 36) -> DataFrame:
    """Monthly review counts of one attraction, earliest months first."""
    return lookups.attraction_trend(read_table(spark, data_dir, "review_fact"), scenic_id, months)


def trend_chart_series(spark: SparkSession, data_dir: str, scenic_id: int = 1) -> DataFrame:
    """An attraction's monthly trend as aligned chart arrays."""
    return lookups.chart_series(attraction_trend_months(spark, data_dir, scenic_id), "timeStr", "count")


def _store(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "review_fact"), read_table(spark, data_dir, "scenic_spot"),
            read_table(spark, data_dir, "city"))


def attach_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and province ids of every review through its attraction."""
    return relational.reviews_with_geography(*_store(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each declared rule of the review store."""
    return relational.constraint_violations(*_store(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and least key of each relational table."""
    names = ("review_fact", "scenic_spot", "city", "page_store")
    return relational.table_profile({n: read_table(spark, data_dir, n) for n in names})


def province_monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean star and attractions reviewed per province and month."""
    return relational.province_monthly_reviews(*_store(spark, data_dir))


def attraction_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attractions with review count, mean score and price recomputed."""
    fact, spots, _ = _store(spark, data_dir)
    return relational.refresh_attraction_metrics(spots, fact)


def run_attraction_metrics_refresh(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the refreshed attraction table as a new Parquet snapshot."""
    attraction_metrics_refresh(spark, data_dir).write.mode("overwrite").parquet(out_path)


def approx_attraction_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per attraction."""
    return relational.approx_reviewers(read_table(spark, data_dir, "review_fact"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of review price per attraction."""
    return relational.approx_price_quantiles(read_table(spark, data_dir, "review_fact"))
