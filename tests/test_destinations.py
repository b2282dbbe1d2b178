"""Destination loaders and summaries against their SQL statements, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same
from tripscope.operators import feeds, summaries
from tripscope.plans import destinations as plan
from tripscope.plans import destinations_sql as sql
from tripscope.sources.tables import MissingColumnsError

T0 = dt.datetime(2024, 11, 1)
T1 = dt.datetime(2024, 11, 2)


@pytest.mark.parametrize("fn, statement", [
    (plan.city_rank_load, sql.CITY_RANKS_SQL),
    (plan.hotel_load, sql.HOTELS_SQL),
    (plan.attraction_sources_merge, sql.ATTRACTION_SOURCES_SQL),
    (plan.comment_load, sql.COMMENTS_SQL),
    (plan.travel_note_load, sql.NOTES_SQL),
    (plan.country_city_stats, sql.COUNTRY_STATS_SQL),
    (plan.hotel_region_stats, sql.HOTEL_STATS_SQL),
    (plan.city_attraction_stats, sql.CITY_ATTRACTION_STATS_SQL),
    (plan.destination_consumption, sql.TRAVEL_CONSUMPTION_SQL),
    (plan.global_word_cloud, sql.GLOBAL_WORD_CLOUD_SQL),
])
def test_matches_sql(spark, sf_dir, fn, statement):
    assert_same(fn(spark, sf_dir), sf_dir, statement)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(plan.hotel_region_stats(spark, odd), odd, sql.HOTEL_STATS_SQL)
    assert_same(plan.city_attraction_stats(spark, odd), odd, sql.CITY_ATTRACTION_STATS_SQL)
    assert_same(plan.country_city_stats(spark, odd), odd, sql.COUNTRY_STATS_SQL)


def test_city_rank_visitors_and_latest(spark):
    feed = spark.createDataFrame([
        ("中国", "西安", "820人去过", "a", T0),
        ("中国", "西安", "900人去过", "b", T1),
        ("中国", "成都", "1,200人去过", None, T0),
        ("中国", None, "5人去过", None, T0),
    ], "country string, city string, peopleNum string, hotSpot string, crawled_at timestamp_ntz")
    got = {r["city"]: (r["visitors"], r["hot_spots"]) for r in feeds.clean_city_ranks(feed).collect()}
    assert got == {"西安": (900, "b"), "成都": (0, None)}


def test_hotel_numbers(spark):
    feed = spark.createDataFrame([
        ("H", "R", "¥100", "4.7", T0), ("H", "R", "¥300", "4.7分", T1),
        ("G", "R", None, "暂无评分", T0), ("K", None, "¥10000000", "5", T0),
        ("L", "R", "¥288起", "", T0),
    ], "title string, region string, price string, score string, crawled_at timestamp_ntz")
    got = {r["name"]: (r["region"], r["price"], r["score"]) for r in feeds.clean_hotels(feed).collect()}
    assert got == {"H": ("R", 300.0, 0.0), "G": ("R", 0.0, 0.0), "K": ("Unknown", 1e7, 5.0),
                   "L": ("R", 0.0, 0.0)}
    stats = summaries.hotel_stats(feeds.clean_hotels_exact(feed)).collect()
    assert [(r["region"], r["avg_price"], r["hotel_count"]) for r in stats] == [("R", 100.0, 3)]


def test_attraction_merge_edge_cases(spark):
    att = spark.createDataFrame([
        ("C1", "A", "width: 80%", "1.5", "x", T0),
        ("C1", "B", "width:92.5%", None, None, T0),
        (None, "D", "4.5", None, None, T0),
    ], "city string, spot_name string, star string, lng string, lat string, crawled_at timestamp_ntz")
    tick = spark.createDataFrame([("E", "C1", "50", "已售7", T0), ("A", "C1", "免费", "已售1.2万", T0)],
                                 "ticket_name string, region string, ticket_price string, "
                                 "sold_count string, crawled_at timestamp_ntz")
    guide = spark.createDataFrame([("C1", "A", "12篇", T0)],
                                  "city_name string, spot_name string, guide_count string, "
                                  "crawled_at timestamp_ntz")
    merged = feeds.merge_attraction_sources(feeds.attraction_details(att), feeds.ticket_sales(tick),
                                            feeds.guide_counts(guide))
    got = {(r["city"], r["name"]): r for r in merged.collect()}
    assert got[("C1", "A")]["score"] == 4.0 and got[("C1", "A")]["lng"] == 1.5
    assert got[("C1", "A")]["lat"] is None and got[("C1", "A")]["sales"] == 12
    assert got[("C1", "A")]["strategies"] == 12
    assert got[("C1", "B")]["score"] == 46.25 and got[("C1", "B")]["price"] is None
    assert got[("未知", "D")]["score"] == 0.0
    assert got[("C1", "E")]["score"] is None and got[("C1", "E")]["price"] == 50.0


def test_note_numbers(spark):
    feed = spark.createDataFrame([
        ("t", None, "人均1500元", "3天2晚"), ("t", "西安", "-3.5", "一周"), ("t", "西安", "1.2.3", None),
        (None, "西安", "1", "1"),
    ], "title string, destination string, cost_per_person string, trip_days string")
    got = sorted((r["destination"], r["cost"], r["days"]) for r in feeds.clean_travel_notes(feed).collect())
    assert got == [("Unknown", 1500.0, 32.0), ("西安", 0.0, 0.0), ("西安", 3.5, 0.0)]


def test_city_name_rule(spark):
    df = spark.createDataFrame([(n,) for n in ["西安", "Paris", "New York", "京", "西安攻略", "Unknown市"]],
                               "city string")
    assert sorted(r["city"] for r in summaries.valid_city_names(df).collect()) == ["Paris", "西安"]


def test_script_runs(spark):
    df = spark.createDataFrame([("风景很好,我们 排队时间太长了ok夜景",)], "content string")
    assert [r["keyword"] for r in summaries.script_runs(df).orderBy("pos").collect()] == ["风景很好", "夜景"]


def test_missing_column_fails(spark):
    feed = spark.createDataFrame([("x",)], "title string")
    with pytest.raises(MissingColumnsError):
        feeds.clean_hotels(feed)


def test_summary_job(spark, sf_dir, out_dir):
    result = {r["summary"]: r["row_count"] for r in
              plan.run_destination_summaries(spark, sf_dir, out_dir).collect()}
    assert result["global"] == plan.country_city_stats(spark, sf_dir).count()
    assert result["word_cloud"] == plan.global_word_cloud(spark, sf_dir).count()
    assert len(result) == 5 and all(v is not None for v in result.values())


def test_top_per_group(spark):
    from tripscope.operators.relate import top_per_group
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("c", "x", 5), ("c", "a", 5), ("c", "b", 1), ("d", "z", 2)],
                               "country string, city string, visitors long")
    got = {r["country"]: r["city"] for r in top_per_group(df, ["country"], [F.desc("visitors"), "city"]).collect()}
    assert got == {"c": "a", "d": "z"}


def test_coerce_columns(spark):
    df = spark.createDataFrame([(" a\u3000", "1,200人", "¥3.5起", "k"), ("\t", "x", None, None), (None, None, "1.2.3", "")],
                               "name string, n string, price string, other string")
    got = [tuple(r) for r in feeds.coerce_columns(df, ["name"], ["n"], ["price"]).collect()]
    assert got == [("a", 1200, 3.5, "k"), ("未知", 0, 0.0, None), ("未知", 0, 0.0, "")]


def test_huge_values_stop_no_summary(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, columns)
    when = "crawled_at timestamp_ntz"
    ranks = feeds.clean_city_ranks(table(
        [("A", "Paris", f"{2**63 - 1}人去过", "", None), ("A", "Lyon", "5人去过", "", None), ("B", "Rome", "7", "", None)],
        f"country string, city string, peopleNum string, hotSpot string, {when}"))
    got = {r.country: tuple(r)[1:] for r in summaries.country_stats(ranks).collect()}
    assert got == {"A": ("Paris", None, float((2**63 + 4) // 2)), "B": ("Rome", 7, 7.0)}
    hotels = feeds.clean_hotels_exact(table(
        [("a", "京", "9" * 29, "4", None), ("b", "京", "9" * 29, "5", None), ("c", "沪", "10.005", "4", None), ("d", "沪", "10", "4.5", None)],
        f"title string, region string, price string, score string, {when}"))
    got = {r.region: tuple(r)[1:] for r in summaries.hotel_stats(hotels).collect()}
    assert got == {"京": (pytest.approx(1e29), 4.5, 2), "沪": (10.0, 4.3, 2)}
    notes = feeds.clean_travel_notes_exact(table(
        [("a", "北京", "8" * 30, "3"), ("b", "北京", "8" * 30, "4"), ("c", "上海", "1500", "2")], "title string, destination string, cost_per_person string, trip_days string"))
    got = {r.destination: tuple(r)[1:] for r in summaries.travel_consumption(notes).collect()}
    assert got == {"北京": (pytest.approx(8.8888888e29), 3.5, 2), "上海": (1500.0, 2.0, 1)}
    sales = feeds.ticket_sales(table(
        [(n, "北京", "8" * 30, str(2**63 - 1), None) for n in "ab"] + [("c", "上海", "88", "12", None)],
        f"ticket_name string, region string, ticket_price string, sold_count string, {when}"))
    merged = sales.selectExpr("city", "cast(4 as decimal(38,8)) AS score", "price", "sales", "sales AS strategies")
    got = {r.city: tuple(r)[1:] for r in summaries.city_attraction_stats(merged).collect()}
    assert got == {"北京": (2, 4.0, pytest.approx(8.8888888e29), None, None), "上海": (1, 4.0, 88.0, 12, 12)}
