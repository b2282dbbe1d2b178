"""Jobs that write their outputs: what they write reads back and agrees with
the queries they are built from."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripscope.plans import destinations, text


def csv(spark, path):
    return spark.read.option("header", True).csv(path)


def test_star_profile_job(spark, sf_dir, out_dir):
    day = dt.date(2025, 1, 31)
    text.run_star_profile_job(spark, sf_dir, out_dir, as_of=day)
    cloud = csv(spark, f"{out_dir}/scenic_word_cloud")
    assert cloud.count() == text.star_profile_text_job(spark, sf_dir).count()
    assert cloud.select("create_time").distinct().collect()[0][0] == "2025-01-31"
    assert csv(spark, f"{out_dir}/scenic_aspect_analysis").count() == \
        text.aspect_scores_by_stars(spark, sf_dir).count()
    assert csv(spark, f"{out_dir}/scenic_list").columns[0] == "scenic_id"


def test_occurrence_and_review_jobs(spark, sf_dir, out_dir):
    misses = text.run_occurrence_profile_job(spark, sf_dir, f"{out_dir}/occ")
    assert misses > 0
    assert csv(spark, f"{out_dir}/occ/scenic_word_cloud").count() == \
        text.occurrence_profile_text_job(spark, sf_dir).count()
    text.run_review_profile_job(spark, sf_dir, f"{out_dir}/rev")
    assert csv(spark, f"{out_dir}/rev/scenic_aspect_analysis").columns[0] == "id"


def test_bulk_load_files(spark, sf_dir, out_dir):
    text.run_bulk_load_files(spark, sf_dir, out_dir)
    for name, fields in (("reviews", 8), ("aspects", 5), ("words", 6)):
        lines = spark.read.text(f"{out_dir}/{name}")
        assert lines.count() > 0
        assert lines.where(F.size(F.split("value", "\t")) != fields).count() == 0
    keys = spark.read.text(f"{out_dir}/aspects").select(F.split("value", "\t")[0].alias("k"))
    assert keys.where(~F.col("k").rlike("^[0-9]+_")).count() == 0


def test_feed_snapshot_jobs(spark, sf_dir, out_dir):
    destinations.run_hotel_load(spark, sf_dir, f"{out_dir}/hotels")
    assert spark.read.parquet(f"{out_dir}/hotels").count() == destinations.hotel_load(spark, sf_dir).count()
    destinations.run_comment_load(spark, sf_dir, f"{out_dir}/comments")
    comments = spark.read.parquet(f"{out_dir}/comments")
    assert comments.count() == comments.select("comment_id").distinct().count()
    destinations.run_travel_note_load(spark, sf_dir, f"{out_dir}/notes")
    destinations.run_attraction_sources_merge(spark, sf_dir, f"{out_dir}/merged")
    again = f"{out_dir}/merged2"
    destinations.run_attraction_sources_merge(spark, sf_dir, again, previous_path=f"{out_dir}/merged")
    a, b = spark.read.parquet(f"{out_dir}/merged"), spark.read.parquet(again)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_city_rank_job_from_files(spark, out_dir):
    # made-up rank files, one per country; the third input does not exist
    for name, rows in (("cn", "西安,820人去过,a | b,2024-11-01 00:00:00\n西安,900人去过,c,2024-11-02 00:00:00\n"),
                       ("jp", "大阪,10人去过,,2024-11-01 00:00:00\n")):
        with open(os.path.join(out_dir, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write("city,peopleNum,hotSpot,crawled_at\n" + rows)
    skipped = destinations.run_city_rank_load(spark, {
        "中国": os.path.join(out_dir, "cn.csv"), "日本": os.path.join(out_dir, "jp.csv"),
        "法国": os.path.join(out_dir, "fr.csv")}, f"{out_dir}/ranks")
    assert skipped == [os.path.join(out_dir, "fr.csv")]
    got = {(r["country"], r["city"]): r["visitors"] for r in spark.read.parquet(f"{out_dir}/ranks").collect()}
    assert got == {("中国", "西安"): 900, ("日本", "大阪"): 10}
    with open(os.path.join(out_dir, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("town,peopleNum\nx,1\n")
    with pytest.raises(ValueError):
        destinations.run_city_rank_load(spark, {"x": os.path.join(out_dir, "bad.csv")}, f"{out_dir}/r2")
