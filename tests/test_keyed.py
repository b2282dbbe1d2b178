"""Wide-column encoding, decoding, upserts and row-key parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripscope.operators import keyed
from tripscope.plans import keyed as plan
from tripscope.plans import keyed_sql as sql


@pytest.mark.parametrize("fn, statement", [
    (plan.rows_to_cells, sql.HOTEL_CELLS_SQL),
    (plan.cells_to_rows, sql.RAW_CELLS_TO_ROWS_SQL),
    (plan.keyed_upsert, sql.HOTEL_UPSERT_SQL),
    (plan.dimension_from_key, sql.REGION_FROM_KEY_SQL),
])
def test_matches_sql(spark, sf_dir, fn, statement):
    assert_same(fn(spark, sf_dir), sf_dir, statement)


def test_number_text(spark):
    values = [1e7, 288.0, 4.7, 1.5e-7, 0.1 + 0.2, 1.2345e25, None, -3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(keyed.number_text(F.col("x"))).collect()]
    assert got == ["10000000.0", "288.0", "4.7", "0.00000015", "0.30000000000000004",
                   "12345000000000000000000000.0", None, "-3.0"]
    for text, value in zip(got, values):
        if value is not None:
            assert float(text) == value and "e" not in text.lower()


def test_round_trip(spark, sf_dir):
    loaded = plan.feeds.clean_hotels(spark.read.parquet(f"{sf_dir}/hotel_feed.parquet"))
    cells = plan.hotel_cells(loaded).withColumn("version", F.lit(1))
    rows = keyed.cells_to_rows(cells, plan.HOTEL_CELLS)
    back = rows.select("rowkey", "name", F.col("price").cast("double").alias("price"),
                       F.col("score").cast("double").alias("score"))
    want = loaded.select(F.concat_ws("_", "region", "name").alias("rowkey"), "name", "price", "score")
    # keys that collide through "_" merge in the store; compare only unambiguous keys
    unique = want.groupBy("rowkey").count().where("count = 1").select("rowkey")
    assert want.join(unique, "rowkey").exceptAll(back.join(unique, "rowkey")).count() == 0
    assert back.join(unique, "rowkey").count() == unique.count()


def test_upsert_is_idempotent_and_keeps_columns(spark):
    t0, t1 = dt.datetime(2024, 11, 1), dt.datetime(2025, 1, 2)
    current = spark.createDataFrame([("R", "A", 100.0, 4.5, t0), ("R", "B", 50.0, 3.0, t0)],
                                    "region string, name string, price double, score double, "
                                    "crawled_at timestamp_ntz")
    batch = spark.createDataFrame([("R", "A", 120.0, t1), ("R", "C", 80.0, t1)],
                                  "region string, name string, price double, crawled_at timestamp_ntz")
    once = keyed.upsert_keyed(current, batch, ["region", "name"])
    got = {r["name"]: (r["price"], r["score"], r["crawled_at"]) for r in once.collect()}
    assert got == {"A": (120.0, 4.5, t1), "B": (50.0, 3.0, t0), "C": (80.0, None, t1)}
    twice = keyed.upsert_keyed(once, batch, ["region", "name"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_region_from_key(spark):
    df = spark.createDataFrame([("东_西区_店",), ("noseparator",), ("Unknown_A",)], "rowkey string")
    got = {r["rowkey"]: r["region"] for r in keyed.region_from_key(df).collect()}
    assert got == {"东_西区_店": "东", "noseparator": "其他", "Unknown_A": "Unknown"}
    last = {r["rowkey"]: r["region"] for r in keyed.region_from_key(df, last=True).collect()}
    assert last["东_西区_店"] == "东_西区" and last["noseparator"] == "其他"


def test_snapshot_written_to_new_path(spark, out_dir):
    t0 = dt.datetime(2024, 11, 1)
    current = spark.createDataFrame([("R", "A", 1.0, 2.0, t0)],
                                    "region string, name string, price double, score double, "
                                    "crawled_at timestamp_ntz")
    current.write.parquet(f"{out_dir}/v1")
    batch = spark.createDataFrame([("R", "A", 3.0, t0)],
                                  "region string, name string, price double, crawled_at timestamp_ntz")
    new = plan.run_keyed_upsert(spark.read.parquet(f"{out_dir}/v1"), batch, ["region", "name"], f"{out_dir}/v2")
    assert new.first()["price"] == 3.0
    assert spark.read.parquet(f"{out_dir}/v1").first()["price"] == 1.0


def test_known_places_stay(spark):
    df = spark.createDataFrame([("成都_宽窄巷子", "未知"), ("成都_武侯祠", "西安"), ("x", "未知"), ("杭州_西湖", None)],
                               "rowkey string, city string")
    got = {r["rowkey"]: r["city"] for r in keyed.fill_place_from_key(df, "city").collect()}
    assert got == {"成都_宽窄巷子": "成都", "成都_武侯祠": "西安", "x": "未知", "杭州_西湖": "杭州"}


def test_cutoff_is_wall_clock(spark):
    feed = spark.createDataFrame([("A", "r", "¥1", "4", dt.datetime(2024, 12, 31, 20)),
                                  ("A", "r", "¥2", "4", dt.datetime(2025, 1, 1, 0))],
                                 "title string, region string, price string, score string, crawled_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = plan.hotel_upsert(feed, plan.DEFAULT_CUTOFF).first()
            assert (row["price"], row["score"]) == (2.0, 4.0), zone  # the score is from the earlier crawl
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
