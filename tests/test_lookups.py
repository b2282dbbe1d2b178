"""Lookups, review-store checks and approximate aggregates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_rows
from tripscope.operators import lookups
from tripscope.plans import lookups as plan
from tripscope.plans import lookups_sql as sql


@pytest.mark.parametrize("fn, statement", [
    (plan.hot_attractions, sql.HOT_ATTRACTIONS_SQL),
    (plan.regional_ranking, sql.REGIONAL_RANKING_SQL),
    (plan.country_overview, sql.COUNTRY_OVERVIEW_SQL),
    (plan.city_leaderboard, sql.CITY_LEADERBOARD_SQL),
    (plan.city_rerank, sql.CITY_RERANK_SQL),
    (plan.hotel_leaderboard, sql.HOTEL_LEADERBOARD_SQL),
    (plan.destination_leaderboard, sql.DESTINATION_LEADERBOARD_SQL),
    (plan.word_weights, sql.WORD_WEIGHTS_SQL),
    (plan.attraction_search, sql.ATTRACTION_SEARCH_SQL),
    (plan.destination_search, sql.DESTINATION_SEARCH_SQL),
    (plan.city_search, sql.CITY_SEARCH_SQL),
    (plan.federated_search, sql.FEDERATED_SEARCH_SQL),
    (plan.attraction_trend_months, sql.ATTRACTION_TREND_SQL),
    (plan.attach_geography, sql.GEOGRAPHY_SQL),
    (plan.constraint_violations, sql.CONSTRAINT_VIOLATIONS_SQL),
    (plan.table_profile, sql.TABLE_PROFILE_SQL),
    (plan.province_monthly_reviews, sql.PROVINCE_MONTHLY_SQL),
    (plan.attraction_metrics_refresh, sql.METRICS_REFRESH_SQL),
])
def test_matches_sql(spark, sf_dir, fn, statement):
    assert_same(fn(spark, sf_dir), sf_dir, statement)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(plan.constraint_violations(spark, odd), odd, sql.CONSTRAINT_VIOLATIONS_SQL)
    assert_same(plan.attraction_metrics_refresh(spark, odd), odd, sql.METRICS_REFRESH_SQL)
    assert_same(plan.hot_attractions(spark, odd), odd, sql.HOT_ATTRACTIONS_SQL)


def spots(spark, rows):
    return spark.createDataFrame(rows, "scenic_id long, scenic_name string, city_id long, category string, "
                                       "avg_price decimal(10,2), avg_score decimal(3,2), review_count int, "
                                       "address string")


def test_hot_attractions_at_most_k(spark):
    from decimal import Decimal
    df = spots(spark, [(i, f"s{i}", 1, "c", Decimal("100.00"), Decimal("4.50"), None, "a") for i in range(15)])
    rows = lookups.hot_attractions(df).collect()
    assert len(rows) == 10 and [r["rank"] for r in rows] == list(range(1, 11))


def test_regional_ranking_price_and_rating(spark):
    from decimal import Decimal
    df = spots(spark, [(1, "cheap", 7, "c", Decimal("10.00"), Decimal("3.0"), 0, "a"),
                       (2, "dear", 7, "c", Decimal("1000.00"), Decimal("5.0"), 0, "a"),
                       (3, "elsewhere", 8, "c", Decimal("5.00"), Decimal("1.0"), 0, "a")])
    for sort in ("price", "rating"):
        rows = lookups.regional_ranking(df, 7, sort).collect()
        assert [r["scenic_name"] for r in rows] == ["dear", "cheap"]
    assert [r["scenic_id"] for r in lookups.regional_ranking(df, 7, "x", "asc").collect()] == [2, 1]
    assert [r["scenic_id"] for r in lookups.regional_ranking(df, 7, "x", "ASC").collect()] == [1, 2]
    assert lookups.regional_ranking(df, None).count() == 0


def test_search_literal_and_case(spark):
    df = spots(spark, [(1, "West Lake", 1, None, None, None, None, None),
                       (2, "100%_fun", 1, None, None, None, None, "road"),
                       (3, None, 1, None, None, None, None, None)])
    assert [r["scenic_id"] for r in lookups.search_attractions(df, "LAKE").collect()] == [1]
    assert [r["scenic_id"] for r in lookups.search_attractions(df, "%_").collect()] == [2]
    assert sorted(r["scenic_id"] for r in lookups.search_attractions(df, "").collect()) == [1, 2]


def test_chart_series(spark, sf_dir):
    row = plan.trend_chart_series(spark, sf_dir).first()
    trend = [(r["timeStr"], r["count"]) for r in plan.attraction_trend_months(spark, sf_dir).collect()]
    assert list(zip(row["xAxis"], row["series"])) == sorted(trend)
    empty = plan.trend_chart_series(spark, sf_dir, scenic_id=-5).first()
    assert empty["xAxis"] == [] and empty["series"] == []


def test_trend_keeps_earliest_36(spark):
    import datetime as dt
    rows = [(1, dt.datetime(2020 + m // 12, m % 12 + 1, 1)) for m in range(40)]
    df = spark.createDataFrame(rows, "scenic_id long, comment_time timestamp_ntz")
    got = [r["timeStr"] for r in lookups.attraction_trend(df, 1).collect()]
    assert len(got) == 36 and got[0] == "2020-01" and got[-1] == "2022-12"


def test_approx_reviewers_within_tolerance(spark, sf_dir):
    got = {r["scenic_id"]: r["reviewers"] for r in plan.approx_attraction_reviewers(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, "SELECT scenic_id, count(DISTINCT user_id) FROM review_fact GROUP BY 1")
    assert set(got) == {r[0] for r in exact}
    for sid, n in exact:
        assert abs(got[sid] - n) <= 0.05 * n


def test_price_quantiles_rank_rule(spark, sf_dir):
    got = {r["scenic_id"]: (r["p50"], r["p90"]) for r in plan.approx_price_quantiles(spark, sf_dir).collect()}
    _, rows = duckdb_rows(sf_dir, "SELECT scenic_id, list(price::DOUBLE ORDER BY price) FROM review_fact "
                                  "WHERE price IS NOT NULL GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for sid, prices in rows:
        n = len(prices)
        for q, value in zip((0.5, 0.9), got[sid]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
            if n <= 100:
                assert value == prices[target - 1]


def test_geography_keeps_every_review(spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/review_fact.parquet").count()
    df = plan.attach_geography(spark, sf_dir)
    assert df.count() == n and df.where(F.col("review_id").isNull()).count() == 0
